"""The burst detector as a stateful streaming operator.

Records are grouped by topic partition; each group's state holds the last
``n - 1`` records of its sequence (time and alert fields), whether a burst
is in progress and how many bursts have started.  Each micro-batch's rows of
a group are sorted by offset and folded through the detector; changes come
out in append mode.  There is no watermark and no timeout: late records are
queued like any other and silence never closes a burst, so the output equals
the batch detector for any split into micro-batches and across restarts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trendspark.operators.bursts import DEFAULT_END_GAP_MS, DEFAULT_N, DEFAULT_START_GAP_MS

CHANGES_SCHEMA = ("partition int, burst_id long, kind string, offset long, event_time timestamp, "
                  "gap_ms long, n int, start_time timestamp, video_id string, title string, "
                  "channel_title string")
STATE_SCHEMA = ("times array<long>, video_ids array<string>, titles array<string>, "
                "channels array<string>, in_burst boolean, bursts long")


def fold(times: list, ids: list, titles: list, channels: list, in_burst: bool, bursts: int,
         rows: pd.DataFrame, n: int, start_gap_ms: int, end_gap_ms: int) -> tuple[list, tuple]:
    """Run the detector over ``rows`` (sorted by offset) from the given state.

    Returns the changes and the new state.
    """
    out = []
    for off, ms, vid, title, channel in zip(rows["offset"], rows["ms"], rows["video_id"],
                                            rows["title"], rows["channel_title"]):
        times.append(int(ms))
        ids.append(vid)
        titles.append(title)
        channels.append(channel)
        if len(times) >= n:
            gap = times[-1] - times[-n]
            first = (times[-n], ids[-n], titles[-n], channels[-n])
            if not in_burst and gap <= start_gap_ms:
                in_burst = True
                bursts += 1
                out.append((bursts, "START", int(off), int(ms), gap, first))
            elif in_burst and gap >= end_gap_ms:
                in_burst = False
                out.append((bursts, "END", int(off), int(ms), gap, None))
        keep = max(n - 1, 0)
        if len(times) > keep:
            del times[:len(times) - keep]
            del ids[:len(ids) - keep]
            del titles[:len(titles) - keep]
            del channels[:len(channels) - keep]
    return out, (times, ids, titles, channels, in_burst, bursts)


def detector(n: int = DEFAULT_N, start_gap_ms: int = DEFAULT_START_GAP_MS,
             end_gap_ms: int = DEFAULT_END_GAP_MS, group: Sequence[str] = ("partition",)):
    """The per-group function for ``applyInPandasWithState``.

    Its output has the ``group`` columns, then the change columns; a payload
    column that is also a group column is not repeated.
    """
    group = list(group)

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values("offset", kind="stable")
        if state.exists:
            times, ids, titles, channels, in_burst, bursts = state.get
            times, ids, titles, channels = list(times), list(ids), list(titles), list(channels)
        else:
            times, ids, titles, channels, in_burst, bursts = [], [], [], [], False, 0
        changes, new_state = fold(times, ids, titles, channels, bool(in_burst), int(bursts), rows,
                                  n, start_gap_ms, end_gap_ms)
        state.update(new_state)
        out = {g: [key[i]] * len(changes) for i, g in enumerate(group)}
        out.update({
            "burst_id": [c[0] for c in changes],
            "kind": [c[1] for c in changes],
            "offset": [c[2] for c in changes],
            "event_time": pd.to_datetime([c[3] for c in changes], unit="ms", utc=True),
            "gap_ms": [c[4] for c in changes],
            "n": [n] * len(changes),
            "start_time": pd.to_datetime([c[5][0] if c[5] else None for c in changes], unit="ms", utc=True),
        })
        for j, name in enumerate(("video_id", "title", "channel_title"), start=1):
            if name not in group:
                out[name] = [c[5][j] if c[5] else None for c in changes]
        yield pd.DataFrame(out)

    return step


def changes_schema(group: Sequence[str]) -> str:
    """Output schema of the streaming detector for a grouping."""
    types = {"partition": "int", "channel_title": "string", "keyword": "string"}
    cols = [f"{g} {types.get(g, 'string')}" for g in group]
    cols += ["burst_id long", "kind string", "offset long", "event_time timestamp", "gap_ms long",
             "n int", "start_time timestamp"]
    cols += [f"{c} string" for c in ("video_id", "title", "channel_title") if c not in group]
    return ", ".join(cols)


def detect_bursts_stream(seq: DataFrame, n: int = DEFAULT_N, start_gap_ms: int = DEFAULT_START_GAP_MS,
                         end_gap_ms: int = DEFAULT_END_GAP_MS,
                         group: Sequence[str] = ("partition",)) -> DataFrame:
    """Streaming START/END changes per ``group`` (a topic partition by default).

    ``seq`` has ``partition, offset, event_time, video_id, title,
    channel_title``; only these narrow rows cross to the Python worker.  The
    group must keep each sequence inside one topic partition, whose offsets
    order it.
    """
    group = list(group)
    narrowed = seq.select(*[g for g in group if g not in ("partition", "channel_title")],
                          "partition", "offset", F.unix_millis("event_time").alias("ms"),
                          "video_id", "title", "channel_title")
    return narrowed.groupBy(*group).applyInPandasWithState(
        detector(n, start_gap_ms, end_gap_ms, group), changes_schema(group), STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
