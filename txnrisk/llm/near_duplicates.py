"""Near-duplicate documents: an exact join on the Jaccard similarity of word n-grams.

1. Every text becomes a set of n-gram hashes, and texts with equal sets become one.
2. Blocking. Hash space is cut into more segments than two similar sets can differ in
   members, so such sets agree on all members of some segments. Sets that agree on as many
   segments with others as similar sets do at least are tied into blocks.
3. Grouped prefix join within a block. Members are ordered by how many sets have them, rare
   ones first. Two similar sets share a member of their prefixes. Sets with the same size
   and prefix form a group, groups are paired by the members of their prefixes and filtered
   by size, and the sets of the remaining pairs are verified.
4. Components of the links name the classes of documents.

No step lists all pairs of a group of copies: a block's task returns at most one link for
each set. Blocks above BLOCK_MEMBERS are cut, and each pair of cuts is joined by its own task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import id_and_text, read_table, small_batches
from txnrisk.llm.components import connected_components
from txnrisk.llm.hashing import word_keys
from txnrisk.sinks.staging import stage

WORDS = 4
PERCENT = 85
BLOCK_MEMBERS = 4_000_000
# Ids up to this number are broadcast to pick documents (16 bytes each); more are joined by shuffle.
BROADCAST_IDS = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (xor-shift and multiply)."""
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return (x ^ (x >> np.uint64(29))) * _ODD


def ngram_set(text: str | None, n: int = WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct word n-grams. A text with fewer words has its whole
    sequence as the only one, and a text without words none. Words are parted by ASCII white
    space; A to Z are read in lower case."""
    hashes = word_keys([text or ""])[0][:-1]
    if not len(hashes):
        return hashes
    size = min(n, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mixed(total + hashes[i:len(hashes) - size + 1 + i])
    return np.unique(total)


def _tops(percent: int) -> list[int]:
    """Largest set size of each level. Similar sets are on one level or on neighbouring ones."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(tops[-1] * 100 // percent + 1)
    return tops


def segment_keys(members: np.ndarray, percent: int, tops: list[int]) -> tuple[np.ndarray, list[int]]:
    """Hashes of a set's segments on its own level and the next, with the level's parity in the
    last bit; and by parity, how many of them every set of a similarity of `percent` or more has too.

    On a level with sizes up to `top`, such sets differ in `most` members at most. There are
    more segments than that by one and a spare number, so these many agree at least. Empty
    segments are left out where a set has no more of them than the spare number.
    """
    keys, common = [], [1, 1]
    level = int(np.searchsorted(tops, len(members)))
    for at in (level, level + 1):
        most = 2 * tops[at] * (100 - percent) // (100 + percent)
        spare = most // 8
        segments = most + 1 + spare
        place = (((members >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)).astype(np.int64)
        filled, starts = np.unique(place, return_index=True)  # members are sorted, and so are places
        sums = np.zeros(segments, np.uint64)
        sums[filled] = np.add.reduceat(_mixed(members), starts)
        own = _mixed(sums + _mixed(np.arange(segments, dtype=np.uint64) + np.uint64(at << 40)))
        own = own >> np.uint64(1) << np.uint64(1) | np.uint64(at & 1)
        empty = segments - len(filled)
        keys.append(own[filled] if empty <= spare else own)
        common[at & 1] = max(1, 1 + spare - empty)
    return np.concatenate(keys), common


def similar_sets(ids: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets whose similarity is `percent` or more, by grouped prefix join.
    Pairs that earlier links connect already are not verified again."""
    members, place, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(members), np.int64)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(members))
    alone = int((frequency == 1).sum())  # ranks below this are in one set only
    bounds = np.cumsum([0, *map(len, sets)])
    ranked = [np.sort(rank[place[a:b]]) for a, b in zip(bounds, bounds[1:], strict=False)]
    groups: dict[tuple[int, bytes], list[int]] = defaultdict(list)
    for i in sorted(range(len(ranked)), key=lambda i: len(ranked[i])):
        size = len(ranked[i])
        prefix = ranked[i][:size - -(-percent * size // 100) + 1]
        groups[size, prefix[prefix >= alone].tobytes() if len(prefix) < size else ranked[i].tobytes()].append(i)
    root = np.arange(len(sets))
    holders: dict[int, list[int]] = defaultdict(list)
    contents = list(groups.values())
    marked = np.zeros(len(members), bool)
    for number, group in enumerate(contents):
        size = len(ranked[group[0]])
        prefix = ranked[group[0]][:size - -(-percent * size // 100) + 1]
        near = {number}
        for member in prefix[prefix >= alone].tolist():
            near.update(holders[member])
            holders[member].append(number)
        others = [j for g in near if 100 * len(ranked[contents[g][0]]) >= percent * size for j in contents[g]]
        for i in group:
            open_pairs = [j for j in others if root[j] != root[i]]
            if not open_pairs:
                continue
            marked[ranked[i]] = True
            for j in open_pairs:
                if root[j] != root[i]:
                    common = int(np.count_nonzero(marked[ranked[j]]))
                    if 100 * common >= percent * (size + len(ranked[j]) - common):
                        root[root == root[j]] = root[i]
                        yield ids[i], ids[j]
            marked[ranked[i]] = False


def document_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, keys, common) for every row. Keys are null where the task has
    met the same set before in a row with an id, and for empty sets."""
    tops = _tops(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            sizes, set_ids, keys, common = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                members = ngram_set(text, words)
                set_id = xxhash.xxh64_intdigest(members.tobytes()) >> 1
                sizes.append(len(members))
                set_ids.append(set_id)
                own, least = segment_keys(members, percent, tops) if len(members) else (members, [1, 1])
                keys.append(own.view(np.int64) if len(own) and set_id not in met else None)
                common.append(least)
                if doc_id is not None:  # keys of rows without an id are not used
                    met.add(set_id)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(common, pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "set_id", "keys", "common"])

    return id_and_text(docs).mapInArrow(describe, "doc_id long, n_shingles long, set_id long, keys array<long>, common array<int>")


def shared_keys(sets: DataFrame) -> DataFrame:
    """(key, doc_id) of every key that several documents have. All keys cross the network once:
    their documents are compared where the key's rows lie together."""
    keyed = sets.where("keys is not null and doc_id is not null").select(F.explode("keys").alias("key"), "doc_id")
    key = Window.partitionBy("key")
    met = keyed.select("key", "doc_id", F.min("doc_id").over(key).alias("a"), F.max("doc_id").over(key).alias("z"))
    return met.where("a <> z").select("key", "doc_id")


def block_links(docs: DataFrame, chosen: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the sets of each block. `chosen` has doc_id, set_id, block and the
    number of cuts of the block: one document for each set."""
    if chosen.count() <= BROADCAST_IDS:
        chosen = F.broadcast(chosen)
    texts = id_and_text(docs).join(chosen, "doc_id").select("set_id", "block", "cuts", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_ids, blocks, cuts, texts = (c.to_pylist() for c in batch.columns)
            sets = [ngram_set(t, words) for t in texts]
            # An id given to several rows may bring other texts along; they are known by their sets.
            keep = [i for i, s in enumerate(sets) if xxhash.xxh64_intdigest(s.tobytes()) >> 1 == set_ids[i]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_ids[i] for i in keep], pa.int64()), pa.array([blocks[i] for i in keep], pa.int64()),
                 pa.array([cuts[i] for i in keep], pa.int32()), pa.array([sets[i].tobytes() for i in keep], pa.binary())],
                ["set_id", "block", "cuts", "members"])

    sets = texts.mapInArrow(read, "set_id long, block long, cuts int, members binary")
    own = F.pmod("set_id", F.col("cuts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    dealt = sets.withColumn("own", own).withColumn("other", other).select(
        "block", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id", "members")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple[int, int]] = []
        for _, block in groupby(rows, key=lambda row: row[:3]):
            sets = {row[3]: np.frombuffer(row[4], np.uint64) for row in block}
            if len(sets) > 1:
                found.extend(similar_sets(list(sets), list(sets.values()), percent))
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64())],
                                         ["a", "b"])

    return (dealt.repartition("block", "i", "j").sortWithinPartitions("block", "i", "j")
            .mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    Documents are linked when the similarity of their n-gram sets is `percent` or more; a
    component is named by the least doc_id that links lead to. Texts that are null, empty or
    without words have no n-grams and are linked with nothing. Rows that repeat an id are
    each judged by their own text. Other columns are left out.
    """
    spark = docs.sparkSession
    small_batches(spark)
    sets = document_sets(docs, words, percent)
    # Keys are made again for their shuffle: they take more room than the texts.
    described = stage(spark, sets.drop("keys"), "ngram-sets")
    shared = stage(spark, shared_keys(sets), "shared-keys")
    # A document with a similar one shares several keys at least. Those that only have a
    # passage in common with others mostly share fewer, and are let go.
    parity = F.col("key").bitwiseAND(1).cast("int").alias("parity")
    least = described.groupBy("doc_id").agg(
        F.array(F.min(F.col("common")[0]), F.min(F.col("common")[1])).alias("common"))
    enough = (shared.groupBy("doc_id", parity).count().join(least, "doc_id")
              .where(F.col("count") >= F.get("common", F.col("parity"))).select("doc_id", "parity"))
    tied = shared.withColumn("parity", parity).join(enough, ["doc_id", "parity"]).select("key", "doc_id")
    # All documents with a key are tied to the least of them. An id with several texts only
    # joins their blocks.
    first = tied.groupBy("key").agg(F.min("doc_id").alias("a"))
    blocks = stage(spark, connected_components(tied.join(first, "key").select("a", F.col("doc_id").alias("b"))), "blocks")
    chosen = (described.join(blocks.withColumnRenamed("node", "doc_id"), "doc_id")
              .groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.min("component").alias("block")))
    cuts = chosen.groupBy("block").agg(F.ceil(F.sum("n") / BLOCK_MEMBERS).cast("int").alias("cuts"))
    chosen = stage(spark, chosen.join(cuts, "block").select("doc_id", "set_id", "block", "cuts"), "block-sets")
    classes = connected_components(block_links(docs, chosen, words, percent))
    member = (described.select("doc_id", "n_shingles", "set_id")
              .join(classes.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    least = member.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return member.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of `docs` without those that are near-duplicates of one with a smaller doc_id,
    with all their columns. Texts without words stay, and equal rows count once."""
    first = near_duplicates(docs, words, percent).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = first.select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi").distinct()


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate documents in the corpus."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
