"""Similarity join of documents on word n-grams with a token-group matrix.

A document is the set of its distinct word n-grams.  Two documents link when
their sets' Jaccard similarity reaches a threshold.  The join is exact:

1. Sets are ordered from rare to frequent n-grams.  A set's head is its first
   ``n - ceil(t * n) + SHARED`` n-grams.  The heads of two sets that link have
   ``SHARED`` n-grams in common (all that must be shared, if that is fewer).
2. Equal sets are joined into one.  Similar sets (equal smallest hash) form
   groups of bounded size.  The matrix lists, for each n-gram, the groups whose
   union of heads holds it, with the range of their set sizes.
3. A set whose head meets a group's union of heads in fewer n-grams overlaps
   every member too little to link, so only the other groups are opened.  Of two groups, the
   sets of the smaller one probe the larger one, so that a large group of near copies does not
   probe every small group beside it.  Only the sets of opened groups are built again from
   their texts, and compared block by block.
4. A block returns a spanning forest of its links; connected components follow.

The frequency order comes from a counting sketch of fixed size over all documents; its
errors cost time, never links.

Defined cases: a text without words has no n-grams and links with nothing; one with
fewer words than an n-gram is a single n-gram; a document without an id is in no
component; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.shuffles import shuffles_end_with_their_query
from trendspark.llm.words import WordHashes, map_batches, sum_counts, text_bytes, window_keys
from trendspark.operators.graph import components
from trendspark.plans.common import write_table
from trendspark.session import scratch_path

SKETCH = 1 << 22  # counters of the frequency sketch
SHARED = 4  # n-grams that the heads of linked sets have in common
GROUP = 1024  # sets in a group, and in a block of those that probe it


def ngram_set(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit keys of a text's word n-grams."""
    words = text.lower().split()
    if 0 < len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    return np.unique(window_keys(hashes(words), width))


def frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """For each counter of the sketch, the binary logarithm of its n-grams' documents."""
    def count(batches):
        hashes, found = WordHashes(), np.zeros(SKETCH, np.int64)
        for batch in batches:
            sets = [ngram_set(text, width, hashes) for text in batch["text"].to_pylist()]
            found += np.bincount((np.concatenate(sets) % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH)
        return found

    return np.log2(sum_counts(docs, count, SKETCH) + 1).astype(np.uint8)


def _heads(docs: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document: set size, digest, smallest key and the head of the set."""
    def head(batch):
        hashes = WordHashes()
        sizes, digests, lows, heads = [], [], [], []
        for text in batch["text"].to_pylist():
            keys = ngram_set(text, width, hashes)
            n = len(keys)
            sizes.append(n)
            digests.append(xxhash.xxh3_128_digest(keys.tobytes()) if n else None)
            lows.append(int(keys[0].astype(np.int64)) if n else None)
            ranks = (levels[keys % np.uint64(SKETCH)].astype(np.uint64) << np.uint64(57)) | (keys >> np.uint64(7))
            most = n - -(-percent * n // 100) + SHARED
            heads.append(np.sort(ranks)[: most if n else 0].astype(np.int64))
        return {"doc_id": batch["doc_id"], "n": sizes, "digest": digests, "low": lows, "head": heads}

    return map_batches(docs, head, "doc_id long, n long, digest binary, low long, head array<long>")


def _forest(ids: list[int], probes: list[np.ndarray], others: list[int], members: list[np.ndarray],
            percent: int) -> tuple[list[int], list[int]]:
    """Links between probing sets and a group's members, as pairs of a spanning forest."""
    sizes = np.array([len(x) for x in probes])[:, None] + np.array([len(x) for x in members])
    shared = np.intersect1d(np.concatenate(probes), np.concatenate(members))
    common = np.zeros(sizes.shape, np.float32)
    for at in range(0, len(shared), 4096):
        some = shared[at : at + 4096]
        sides = []
        for sets in (probes, members):
            keys, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            place = np.searchsorted(some, keys).clip(max=len(some) - 1)
            hit = some[place] == keys
            side = np.zeros((len(sets), len(some)), np.float32)
            side[owner[hit], place[hit]] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    linked = 100 * common.astype(np.int64) >= percent * (sizes - common.astype(np.int64))
    left, right = np.array(ids, np.int64), np.array(others, np.int64)
    top = np.iinfo(np.int64).max
    while True:  # the smallest id spreads along links
        new_left = np.minimum(left, np.where(linked, right, top).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], top).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    pairs = {(a, b) for a, b in zip([*ids, *others], [*left.tolist(), *right.tolist()]) if a != b}
    return [a for a, _ in pairs], [b for _, b in pairs]


def _compare(percent: int):
    """Reads blocks (sorted by group and block) and compares the two roles in each."""
    def finish(key, block):
        probes, members = block
        if key and key[1] == 0:  # a group's own members are compared in its first block
            probes = probes + members
        if probes and len(probes) + len(members) > 2 - bool(block[0]):
            (ids, probes), (others, members) = zip(*probes), zip(*members)
            src, dst = _forest(list(ids), list(probes), list(others), list(members), percent)
            if src:
                yield pa.RecordBatch.from_pydict({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    def run(batches):
        current, block = None, ([], [])
        for batch in batches:
            for key, part, role, doc_id, keys in zip(*(batch[c].to_pylist() for c in ("group", "block", "role", "doc_id", "keys"))):
                if (key, part) != current:
                    yield from finish(current, block)
                    current, block = (key, part), ([], [])
                block[role].append((doc_id, np.frombuffer(keys, np.uint64)))
        yield from finish(current, block)

    return run


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    ``width`` is the number of words in an n-gram, ``percent`` the least
    Jaccard similarity of linked documents.
    """
    with shuffles_end_with_their_query(docs.sparkSession):
        return _link(docs, width, percent)


def _link(docs: DataFrame, width: int, percent: int) -> DataFrame:
    spark = docs.sparkSession
    texts = text_bytes(docs, F.col("doc_id").cast("long").alias("doc_id"))
    heads = write_table(_heads(texts, width, percent, frequency_levels(texts, width)), scratch_path(spark, "heads"))
    classes = heads.where("digest is not null").groupBy("digest").agg(F.min_by(F.struct("doc_id", "n", "low"), "doc_id").alias("first"))
    classes = write_table(classes.select("digest", "first.*"), scratch_path(spark, "classes"))

    in_group = classes.groupBy("low").agg(F.count("*").alias("similar"))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("similar") / GROUP))
    # Group numbers rise with the group's size, so that the smaller of two groups probes.
    group = F.shiftleft(F.log2("similar").cast("long"), 57) + F.shiftrightunsigned(F.xxhash64("low", part), 7)
    sets = write_table(classes.join(in_group, "low").select("doc_id", "n", group.alias("group")), scratch_path(spark, "sets"))

    entries = (heads.select("doc_id", "head").join(sets, "doc_id")
               .select("doc_id", "n", "group", F.explode("head").alias("gram")).repartition("gram"))
    matrix = entries.groupBy("gram", "group").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    opened = (entries.alias("p").join(matrix.alias("m"), (F.col("p.gram") == F.col("m.gram"))
                                      & (F.col("m.group") > F.col("p.group"))
                                      & (F.col("m.least") * percent <= F.col("p.n") * 100)
                                      & (F.col("p.n") * percent <= F.col("m.most") * 100))
              .groupBy("p.doc_id", "m.group").agg(F.count("*").alias("shared"), F.first("p.n").alias("n"))
              .where(F.col("shared") >= F.least(F.lit(SHARED), F.ceil(F.col("n") * percent / 100)))
              .select("doc_id", "group"))
    opened = write_table(opened, scratch_path(spark, "opened"))

    probing = opened.groupBy("group").agg(F.count("*").alias("probing"))
    blocks = (sets.groupBy("group").agg(F.count("*").alias("members")).join(probing, "group", "left")
              .where("probing is not null or members > 1")
              .select("group", F.ceil(F.coalesce("probing", F.lit(1)) / GROUP).cast("int").alias("blocks")))
    probes = opened.join(blocks, "group").select(
        "doc_id", "group", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"), F.lit(0).alias("role"))
    members = sets.join(blocks, "group").select(
        "doc_id", "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("role"))
    places = write_table(probes.unionByName(members), scratch_path(spark, "places"))

    # A bitmap of fixed size keeps most other texts from being built; the join below is exact.
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(SKETCH)).cast("int")
    wanted = np.zeros(SKETCH, bool)
    wanted[places.select(bit.alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True

    def build(batch):
        hashes = WordHashes()
        rows = [(d, ngram_set(t, width, hashes).tobytes()) for d, t, b in
                zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "bit"))) if b is not None and wanted[b]]
        return {"doc_id": [d for d, _ in rows], "keys": [k for _, k in rows]}

    contents = map_batches(texts.withColumn("bit", bit), build, "doc_id long, keys binary")
    links = (places.join(contents, "doc_id").repartition("group", "block").sortWithinPartitions("group", "block")
             .mapInArrow(_compare(percent), "src long, dst long").distinct())
    links = write_table(links, scratch_path(spark, "links"))
    found = components(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                       .unionByName(links.select("src", F.col("src").alias("dst"))))
    return (heads.select("doc_id", "n", "digest").join(classes.select("digest", F.col("doc_id").alias("first_id")), "digest", "left")
            .join(found.select(F.col("tag").alias("first_id"), "component"), "first_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first_id", "doc_id").alias("component_id")))
