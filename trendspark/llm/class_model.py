"""Language-model scores from a class-based bigram model.

Words belong to classes; a text's probability is the product of class
transitions and of each word's share in its class, smoothed with its plain
frequency.  Classes are found by exchange: round by round, a part of the words
is tried in every class against the counts of all training texts, and each
word moves to the class that makes the texts most likely.  This starts with words hashed to
a fixed number of buckets, which settles the frequent words and the class transitions.  Then every
distinct word (told apart by a 64-bit hash) chooses its own class by its own neighbours in all
texts; these choices are made on the executors and stored by chunk.

Texts are stored once as chunks of word numbers with a dictionary of their words in the order of their hashes.
Word totals are found by a shuffle of these dictionaries, not of the tokens: each chunk deals its words
to parts, every part adds up its own words, and the totals return to their chunks for scoring.  A part is a range
of hashes, so what returns to a chunk from its parts, put end to end, is in the order of its words.

Defined cases: a missing or empty text is its end token alone; all unseen words are one event,
with the share that words seen once have in the training texts; without training texts this event
has probability one, and the word after an unseen one is judged by its plain frequency; repeated rows count and score each; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.shuffles import shuffles_end_with_their_query
from trendspark.llm.words import Numbering, map_batches, sum_counts, text_bytes
from trendspark.plans.common import write_table
from trendspark.session import scratch_path

END = b"\n"  # no word holds a line end
CHUNK_BYTES = 4 << 20
BUCKETS = 1 << 16
PARTS = 4  # a round tries a quarter of the words
WORD_PARTS = 64  # parts of the distinct words for each 1000 chunks


def pack_numbers(ids: np.ndarray) -> bytes:
    """Word numbers compressed byte by byte of their places; they cross the network in every sweep."""
    return pa.compress(ids.astype("<u4").view("u1").reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unpack_numbers(data: bytes, sizes: list[int]) -> np.ndarray:
    """The word numbers of a chunk whose texts have the given ``sizes``."""
    places = np.frombuffer(pa.decompress(data, decompressed_size=4 * sum(sizes), codec="zstd"), "u1").reshape(4, -1)
    return np.ascontiguousarray(places.T).view("<u4").ravel()


def number_words(docs: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Chunks of texts as word numbers, with each chunk's words and their training counts."""
    def chunk(texts: list[tuple[int, bytes]]):
        number = Numbering()
        seen = [number([*text.lower().split(), END]) for _, text in texts]
        sizes = [len(x) for x in seen]
        held = [zlib.crc32(str(doc_id).encode()) % folds == held_out for doc_id, _ in texts]
        words = list(number.table)
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], "<u8")
        order = np.argsort(hashes, kind="stable")
        ids = np.argsort(order)[np.concatenate(seen)]
        return ([d for d, _ in texts], sizes, held, pack_numbers(ids), hashes[order].tobytes(),
                [words[k] for k in order], np.bincount(ids[~np.repeat(held, sizes)], minlength=len(words)))

    def split(batch):
        rows, texts, size = [], [], 0
        for doc in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            texts.append(doc)
            size += len(doc[1])
            if size > CHUNK_BYTES:
                rows.append(chunk(texts))
                texts, size = [], 0
        if texts:
            rows.append(chunk(texts))
        return dict(zip(("doc_ids", "sizes", "held", "ids", "hashes", "words", "counts"), map(list, zip(*rows))))

    return map_batches(docs, split, "doc_ids array<long>, sizes array<int>, held array<boolean>, ids binary, hashes binary, "
                       "words array<binary>, counts array<long>").withColumn("chunk", F.monotonically_increasing_id())


def word_parts(chunks: DataFrame) -> int:
    """Parts into which the distinct words are dealt, so that one part's words fit into a task."""
    return WORD_PARTS * (1 + chunks.count() // 1000)


def part_starts(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each part's words start among a chunk's words, and where the last part ends."""
    part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))


def join_parts(found: list[dict], column: str, kind: str) -> np.ndarray:
    """The values of all words of a chunk, from those of its parts."""
    return np.frombuffer(b"".join(x[column] for x in sorted(found, key=lambda x: x["part"])), kind)


def word_totals(chunks: DataFrame, parts: int) -> DataFrame:
    """For each chunk and part: the counts of the chunk's words in all training texts.

    One row of each part also has the part's numbers of training tokens, of words in them and of words seen once.
    """
    def deal(batches):
        for batch in batches:
            for chunk, hashes, words, counts in zip(*(batch[c] for c in ("chunk", "hashes", "words", "counts"))):
                starts = part_starts(np.frombuffer(hashes.as_py(), "<u8"), parts)
                numbers = np.flatnonzero(np.diff(starts))
                ends = pa.array(np.append(starts[numbers], starts[-1]), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array(numbers, pa.int32()), pa.array([chunk.as_py()] * len(numbers), pa.int64()),
                    *(pa.ListArray.from_arrays(ends, x.values) for x in (words, counts))],
                    ["part", "chunk", "words", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        words = rows["words"].combine_chunks()
        ends = np.cumsum(pc.list_value_length(words).to_numpy())[:-1]
        number = words.flatten().dictionary_encode().indices.to_numpy()
        totals = np.bincount(number, rows["counts"].combine_chunks().flatten().to_numpy()).astype("<i8")
        sums = [[n] + [0] * (len(ends)) for n in (totals.sum(), (totals > 0).sum(), (totals == 1).sum())]
        return pa.table([rows["chunk"], rows["part"], pa.array([x.tobytes() for x in np.split(totals[number], ends)], pa.binary()),
                         *(pa.array(x, pa.int64()) for x in sums)], ["chunk", "part", "totals", "tokens", "known", "once"])

    return (chunks.select("chunk", "hashes", "words", "counts")
            .mapInArrow(deal, "part int, chunk long, words array<binary>, counts array<long>")
            .groupBy("part").applyInArrow(add, "chunk long, part int, totals binary, tokens long, known long, once long"))


def _training_buckets(batches):
    """Each chunk's training tokens as buckets; every text starts after an end token."""
    for batch in batches:
        for ids, hashes, sizes, held in ([x.as_py() for x in row] for row in zip(*(batch[c] for c in ("ids", "hashes", "sizes", "held")))):
            tokens = (np.frombuffer(hashes, "<u8") % BUCKETS).astype(np.int64)[unpack_numbers(ids, sizes)]
            yield tokens[~np.repeat(held, sizes)]


def exchange_classes(chunks: DataFrame, classes: int, sweeps: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each bucket, and the counts of class transitions."""
    texts = chunks.select("ids", "hashes", "sizes", "held")
    end = xxhash.xxh3_64_intdigest(END) % BUCKETS

    def frequency(batches):
        return sum((np.bincount(t, minlength=BUCKETS) for t in _training_buckets(batches)), np.zeros(BUCKETS, np.int64))

    counts = sum_counts(texts, frequency, BUCKETS)
    assigned = np.full(BUCKETS, classes - 1, np.int64)  # the most frequent words start alone
    assigned[np.argsort(-counts, kind="stable")[: classes - 1]] = np.arange(classes - 1)
    share = BUCKETS // PARTS * classes

    def profile(part: int | None, assigned: np.ndarray):
        def run(batches):
            after, before, steps = np.zeros(share, np.int64), np.zeros(share, np.int64), np.zeros(classes * classes, np.int64)
            for tokens in _training_buckets(batches):
                previous = np.concatenate([[end], tokens[:-1]])
                here, there = assigned[tokens], assigned[previous]
                steps += np.bincount(there * classes + here, minlength=classes * classes)
                if part is not None:
                    mine = tokens % PARTS == part
                    before += np.bincount(tokens[mine] // PARTS * classes + there[mine], minlength=share)
                    mine = previous % PARTS == part
                    after += np.bincount(previous[mine] // PARTS * classes + here[mine], minlength=share)
            return steps if part is None else np.concatenate([after, before, steps])
        return run

    for k in range(sweeps * PARTS):
        part = k % PARTS
        found = sum_counts(texts, profile(part, assigned), 2 * share + classes * classes)
        after, before = found[:share].reshape(-1, classes), found[share : 2 * share].reshape(-1, classes)
        steps = found[2 * share :].reshape(classes, classes) + 0.1
        onward = np.log(steps / steps.sum(1, keepdims=True))
        fit = after @ onward.T + before @ onward - before.sum(1, keepdims=True) * np.log(steps.sum(0))
        assigned[part::PARTS] = np.where(before.any(1) | after.any(1), fit.argmax(1), assigned[part::PARTS])
    return assigned, sum_counts(texts, profile(None, assigned), classes * classes).reshape(classes, classes)


def _training_places(batches, start: np.ndarray | None):
    """Each chunk with its word hashes, its words' present classes, and its training tokens with the token before each."""
    for batch in batches:
        for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
            hashes, ids = np.frombuffer(row["hashes"], "<u8"), unpack_numbers(row["ids"], row["sizes"]).astype(np.int64)
            own = join_parts(row["chosen"], "classes", "u1").astype(np.int64) if start is None else start[hashes % BUCKETS]
            tokens = ids[~np.repeat(row["held"], row["sizes"])]
            yield row["chunk"], hashes, own, tokens, np.concatenate([ids[-1:], tokens[:-1]])[: len(tokens)]  # texts end with END


def choose_classes(chunks: DataFrame, assigned: np.ndarray, steps: np.ndarray, sweeps: int) -> tuple[DataFrame, np.ndarray]:
    """Each chunk's words with classes of their own, and the counts of class transitions.

    A word that no training text holds gets the number after the last class.
    """
    spark, classes = chunks.sparkSession, len(steps)
    width, parts = 2 * classes, word_parts(chunks)
    slim = chunks.select("chunk", "hashes", "ids", "sizes", "held")

    def neighbours(start: np.ndarray | None):
        def run(batches):
            for chunk, hashes, own, tokens, previous in _training_places(batches, start):
                keys, counts = np.unique(np.concatenate([tokens * width + own[previous], previous * width + classes + own[tokens]]), return_counts=True)
                place, columns = keys // width, (keys % width).astype(np.uint8)
                sizes = np.bincount(place, minlength=len(hashes)).astype(np.uint8)
                words = part_starts(hashes, parts)
                entries = np.searchsorted(place, words)
                rows = [(k, chunk, hashes[a:b].tobytes(), sizes[a:b].tobytes(), columns[c:d].tobytes(), counts[c:d].astype("<u4").tobytes())
                        for k, (a, b, c, d) in enumerate(zip(words, words[1:], entries, entries[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), *[pa.binary()] * 4])],
                                                 ["part", "chunk", "hashes", "sizes", "columns", "counts"])
        return run

    def choose(steps: np.ndarray):
        steps = steps + 0.1
        onward, members = np.log(steps / steps.sum(1, keepdims=True)), np.log(steps.sum(0))

        def best(rows: list[dict]) -> pa.RecordBatch:
            def whole(column: str, kind: str) -> np.ndarray:
                return np.frombuffer(b"".join(r[column] for r in rows), kind)

            words, number = np.unique(whole("hashes", "<u8"), return_inverse=True)
            found = np.bincount(np.repeat(number, whole("sizes", "u1")) * width + whole("columns", "u1"), whole("counts", "<u4"),
                                len(words) * width).reshape(-1, width)
            before, after = found[:, :classes], found[:, classes:]
            fit = after @ onward.T + before @ onward - before.sum(1, keepdims=True) * members
            chosen = np.where(found.any(1), fit.argmax(1), classes).astype(np.uint8)[number]
            ends = np.cumsum([len(r["sizes"]) for r in rows])
            return pa.RecordBatch.from_pydict({
                "chunk": pa.array([r["chunk"] for r in rows], pa.int64()), "part": pa.array([r["part"] for r in rows], pa.int32()),
                "classes": pa.array([x.tobytes() for x in np.split(chosen, ends[:-1])], pa.binary())})

        def run(batches):
            rows = (row for batch in batches for row in batch.to_pylist())
            for _, same in groupby(rows, key=lambda r: r["part"]):
                yield best(list(same))
        return run

    def transitions(batches):
        total = np.zeros(classes * classes, np.int64)
        for _, _, own, tokens, previous in _training_places(batches, None):
            if len(tokens):
                total += np.bincount(np.minimum(own[previous], classes - 1) * classes + own[tokens], minlength=classes * classes)
        return total

    texts, start = slim, assigned
    for _ in range(sweeps):
        votes = texts.mapInArrow(neighbours(start), "part int, chunk long, hashes binary, sizes binary, columns binary, counts binary")
        chosen = (votes.repartition("part").sortWithinPartitions("part").mapInArrow(choose(steps), "chunk long, part int, classes binary")
                  .groupBy("chunk").agg(F.collect_list(F.struct("part", "classes")).alias("chosen")))
        own = write_table(chosen, scratch_path(spark, "word-classes"))
        texts, start = slim.join(own, "chunk"), None
        steps = sum_counts(texts, transitions, classes * classes).reshape(classes, classes)
    return own, steps


def score(docs: DataFrame, folds: int = 7, held_out: int = 2, classes: int = 32, sweeps: int = 2, weight: float = 0.95) -> DataFrame:
    """Score every text with a model learned from all but one fold of the documents.

    ``weight`` is the class model's share against plain word frequencies.
    """
    spark = docs.sparkSession
    texts = text_bytes(docs, F.col("doc_id").cast("long").alias("doc_id"))
    with shuffles_end_with_their_query(spark):
        chunks = write_table(number_words(texts, folds, held_out), scratch_path(spark, "chunks"))

        totals = write_table(word_totals(chunks, word_parts(chunks)), scratch_path(spark, "totals"))
        tokens, known, once = totals.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "known", "once"))).first()

        own, steps = choose_classes(chunks, *exchange_classes(chunks, classes, sweeps), sweeps)

    members = np.maximum(steps.sum(0), 1)
    moves = (steps + 0.1) / (steps + 0.1).sum(1, keepdims=True) * weight / members
    moves = np.vstack([moves, np.full(classes, weight / max(tokens, 1))])  # after an unseen word
    moves = np.hstack([moves, np.zeros((classes + 1, 1))])
    unseen = (once + 1) / (tokens + 1)

    def rate(batch):
        out = {c: [] for c in ("doc_id", "held_out", "n_tokens", "n_known", "base_score", "score")}
        for doc_ids, sizes, held, ids, chosen, found in zip(*(batch[c].to_pylist() for c in ("doc_ids", "sizes", "held", "ids", "chosen", "found"))):
            totals = join_parts(found, "totals", "<i8")
            ids = unpack_numbers(ids, sizes)
            group = join_parts(chosen, "classes", "u1").astype(np.int64)[ids]
            count = totals[ids]
            before = np.concatenate([group[-1:], group[:-1]])  # texts end with END
            chance = (1 - unseen) * count * (moves[before, group] + (1 - weight) / max(tokens, 1))
            starts = np.cumsum(sizes) - sizes
            out["doc_id"] += doc_ids
            out["held_out"] += held
            out["n_tokens"] += sizes
            out["n_known"] += np.add.reduceat(count > 0, starts, dtype=np.int64).tolist()
            out["base_score"] += np.add.reduceat(np.log10((count + 1) / (tokens + known + 1)), starts).tolist()
            out["score"] += np.add.reduceat(np.log10(np.where(count > 0, chance, unseen)), starts).tolist()
        return out

    found = totals.groupBy("chunk").agg(F.collect_list(F.struct("part", "totals")).alias("found"))
    scored = map_batches(chunks.select("chunk", "doc_ids", "sizes", "held", "ids").join(found, "chunk").join(own, "chunk"), rate,
                         "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double", rows=1)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
