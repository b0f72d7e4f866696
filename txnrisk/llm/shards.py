"""Shards of nearly equal size whose documents belong together, by k-d tree partitioning.

Documents with equal texts form a group, which stays in one shard. A group is a point with
four metadata dimensions (language, source, document id, text size) and weighs its bytes. The
tree splits all points at a weighted quantile along the dimension in which they are spread
widest, then both sides again, until every leaf holds one shard's share of the bytes. So a
shard covers a small part of the languages, sources, ids and sizes, and readers that filter on
them can skip the others.

Quantiles come from histograms that Spark adds up for all nodes of a level at once. Each round
looks closer at the bin that holds the quantile. The driver sees only ranges and histograms of
at most one node per shard, never points. Everything is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table
from txnrisk.sinks.staging import stage

SHARDS = 24
ROW_BYTES = 8  # counted for every row besides its text
DIMENSIONS = ("lang", "source", "doc_id", "size")
BINS = 4_096
# A cut may miss its quantile by this share of one shard.
TOLERANCE = 1e-3
# Documents are numbered in parts of about this many rows.
PART_ROWS = 1_000_000
# Texts that fill at least this share of all rows find their shard in a broadcast table.
COMMON_SHARE = 100

GROUP = ["text_hash", "text_crc32", "size"]
# Places along a dimension: 30 bits for the value, then 32 bits of the text's hash for ties.
VALUE_STEPS = (1 << 30) - 1


@dataclass
class Node:
    """A part of the tree. It holds `shards` shards, from number `first` on."""

    first: int
    shards: int
    dimension: str = ""
    cut: int = 0
    below: Node | None = None
    above: Node | None = None

    def leaf(self) -> Column:
        """The first shard of the leaf that a point falls into."""
        if self.below is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.below.leaf()).otherwise(self.above.leaf())


def _text_number(value: Column) -> Column:
    """A number that orders texts by their first seven bytes."""
    start = F.substring(F.coalesce(value.cast("string"), F.lit("")).cast("binary"), 1, 7)
    return F.conv(F.rpad(F.hex(start), 14, "0"), 16, 10).cast("long")


def _points(rows: DataFrame) -> DataFrame:
    """One row for each distinct text: its group key, weight, number of rows and places."""
    groups = rows.groupBy(*GROUP).agg(
        F.sum("size").alias("weight"), F.count("*").alias("n_rows"), F.min("lang").alias("lang"),
        F.min("source").alias("source"), F.min("doc_id").alias("doc_id"))
    ends = rows.agg(*(f(d).cast("double").alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max))).first()
    tie = F.col("text_hash").bitwiseAND(F.lit((1 << 32) - 1))

    def place(dimension: str) -> Column:
        low, high = ends[f"min_{dimension}"] or 0.0, ends[f"max_{dimension}"] or 0.0
        value = F.coalesce(F.col(dimension).cast("double"), F.lit(low))
        step = F.floor((value - low) / max(high - low, 1.0) * VALUE_STEPS).cast("long")
        return F.shiftleft(step, 32).bitwiseOR(tie)

    return groups.select(*GROUP, "weight", "n_rows", *(place(d).alias(f"at_{d}") for d in DIMENSIONS))


def _by_node(nodes: list[Node], value: dict[int, object]) -> Column:
    """A value for each node, chosen by the column `node`."""
    chosen = F.lit(None)
    for n in nodes:
        chosen = F.when(F.col("node") == n.first, value[n.first]).otherwise(chosen)
    return chosen


def _choose_dimensions(points: DataFrame, nodes: list[Node]) -> dict[int, tuple[int, int, int]]:
    """Give every node its widest dimension; returns (least place, greatest place, weight) by node."""
    measures = [f(f"at_{d}").alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max)]
    found = {r["node"]: r for r in points.groupBy("node").agg(F.sum("weight").alias("weight"), *measures).collect()}
    ranges = {}
    for node in nodes:
        r = found.get(node.first)
        if r is None:  # fewer texts than shards
            node.dimension, ranges[node.first] = f"at_{DIMENSIONS[0]}", (0, 0, 0)
            continue
        widest = max(DIMENSIONS, key=lambda d: (r[f"max_{d}"] >> 32) - (r[f"min_{d}"] >> 32))
        node.dimension = f"at_{widest}"
        ranges[node.first] = (r[f"min_{widest}"], r[f"max_{widest}"], r["weight"])
    return ranges


def _cut(points: DataFrame, nodes: list[Node], tolerance: float) -> None:
    """Find the place at which each node's points part in the proportion of its shards."""
    ranges = _choose_dimensions(points, nodes)
    goal = {n.first: ranges[n.first][2] * (n.shards // 2) / n.shards for n in nodes}
    before = dict.fromkeys(goal, 0)  # weight below the range in question
    open_nodes = nodes
    while open_nodes:
        low = {n.first: F.lit(ranges[n.first][0]) for n in open_nodes}
        high = {n.first: F.lit(ranges[n.first][1]) for n in open_nodes}
        width = {n.first: F.lit((ranges[n.first][1] - ranges[n.first][0]) // BINS + 1) for n in open_nodes}
        inside = (points.withColumn("place", _by_node(open_nodes, {n.first: F.col(n.dimension) for n in open_nodes}))
                  .where(F.col("place").between(_by_node(open_nodes, low), _by_node(open_nodes, high))))
        bins = F.floor((F.col("place") - _by_node(open_nodes, low)) / _by_node(open_nodes, width))
        histogram = (inside.groupBy("node", bins.alias("bin"))
                     .agg(F.sum("weight").alias("weight"), F.min("place").alias("low"), F.max("place").alias("high"))
                     .orderBy("node", "low").collect())
        still_open = []
        for node in open_nodes:
            key = node.first
            node.cut = ranges[key][0]
            for r in (r for r in histogram if r["node"] == key):
                if before[key] + r["weight"] <= goal[key]:
                    before[key] += r["weight"]
                    node.cut = r["high"] + 1
                    continue
                if r["weight"] > tolerance and r["low"] < r["high"]:
                    ranges[key] = (r["low"], r["high"], r["weight"])
                    still_open.append(node)
                elif 2 * (goal[key] - before[key]) > r["weight"]:
                    node.cut = r["high"] + 1
                else:
                    node.cut = r["low"]
                break
        open_nodes = still_open


def _grow(points: DataFrame, first: int, shards: int, shard_bytes: float) -> Node:
    """The tree over all points, split level by level until each leaf is one shard."""
    root = Node(first, shards)
    level = [root] if shards > 1 else []
    while level:
        placed = points.withColumn("node", root.leaf()).where(F.col("node").isin([n.first for n in level]))
        _cut(placed, level, TOLERANCE * shard_bytes)
        for n in level:
            n.below = Node(n.first, n.shards // 2)
            n.above = Node(n.first + n.shards // 2, n.shards - n.shards // 2)
        level = [side for n in level for side in (n.below, n.above) if side.shards > 1]
    return root


def _assign(points: DataFrame, shards: int) -> DataFrame:
    """Points with their shard. Texts that outweigh a shard's share get a shard to themselves."""
    heaviest = points.orderBy(F.desc("weight"), *GROUP).limit(shards).collect()
    left, own = points.agg(F.sum("weight")).first()[0] or 0, 0
    while own < min(len(heaviest), shards - 1) and heaviest[own]["weight"] * (shards - own) > left:
        left -= heaviest[own]["weight"]
        own += 1
    alone = F.lit(None).cast("int")
    for number, r in enumerate(heaviest[:own]):
        same = (F.col("text_hash") == r["text_hash"]) & (F.col("text_crc32") == r["text_crc32"]) & (F.col("size") == r["size"])
        alone = F.when(same, number).otherwise(alone)
    points = points.withColumn("alone", alone)
    tree = _grow(points.where("alone is null"), own, shards - own, left / (shards - own))
    return points.select(*GROUP, "n_rows", F.coalesce("alone", tree.leaf()).cast("int").alias("shard"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes.

    Returns doc_id, size (bytes of the text, and 8 for the row), text_crc32, law (`bytes`), shard
    (from 0), slot (the document's place in its shard, gapless from 0), and grown_shard, which is
    null, since more shards mean a new tree. Rows with equal texts share a shard; a text whose
    copies outweigh a shard's share has one to itself, and the others share the rest equally.

    A null text weighs 8 bytes and counts as empty. Null languages and sources sort as empty, null
    ids as the least. Repeated rows take a slot each. With fewer distinct texts than shards,
    some shards stay empty. Other columns are not used.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stage(spark, docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        _text_number(F.col("lang")).alias("lang"), _text_number(F.col("source")).alias("source"),
        F.monotonically_increasing_id().alias("row")), "shard-rows")
    n_rows = rows.count()
    assigned = stage(spark, _assign(stage(spark, _points(rows), "shard-points"), shards), "shard-texts")

    # At most COMMON_SHARE texts are common; their many rows are not shuffled to one task.
    common = F.broadcast(assigned.where(F.col("n_rows") * COMMON_SHARE >= n_rows).drop("n_rows"))
    parts = n_rows // PART_ROWS + 1
    kept = rows.select("doc_id", *GROUP, F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"), "row")
    placed = stage(spark, kept.join(common, GROUP).unionByName(
        kept.join(common, GROUP, "left_anti").join(assigned.drop("n_rows"), GROUP)), "sharded")

    # Slots count on from part to part of a shard.
    in_order = Window.partitionBy("shard").orderBy("part")
    before = (placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(in_order) - F.col("n")).drop("n"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (placed.withColumn("place", place).join(before, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document of the corpus."""
    return shard_documents(read_table(spark, data_dir, "documents"))
