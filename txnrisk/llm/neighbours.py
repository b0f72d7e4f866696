"""Approximate nearest neighbours by cosine with forests of random-projection trees.

Rows are dealt out into blocks of a few thousand. Every task indexes its whole block with a
forest: each tree splits its rows at the median of their projection on the difference of two
random rows. A query walks all trees of a block through one priority queue, the nearest
undecided branch first, until its leaves hold SEARCHED_SHARE of the block
(LEAST_CANDIDATES rows at least). Those candidates
are ranked by their exact cosine, and the best of all blocks are merged.

Vectors without structure, as random ones in many dimensions, need a large share searched:
three fifths of a block give a recall of 0.94 to 0.97 on those, and more on clustered vectors.
Queries are broadcast, QUERY_BLOCK of them at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table

NEIGHBOURS = 5
QUERY_EVERY = 50
BLOCK_ROWS = 8_192
QUERY_BLOCK = 20_000
TREES = 16
LEAF_ROWS = 64
SEARCHED_SHARE = 0.6
LEAST_CANDIDATES = 1_000
# Cosines that differ by less than this many decimals are ties.
DECIMALS = 12


class Forest:
    """Random-projection trees over the distinct vectors of a block. Nodes of all trees are
    numbered together: `normals` and `cuts` describe the splits, `children` the two sides."""

    def __init__(self, unit: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 0):
        self.unit, self.leaf_rows = unit, leaf_rows
        self.random = np.random.default_rng(seed)
        self.splits: list[np.ndarray] = []
        self.cuts: list[float] = []
        self.children: list[tuple[int, int]] = []  # below zero: leaf number -1 - child
        self.leaves: list[np.ndarray] = []
        self.roots = [self._grow(np.arange(len(unit))) for _ in range(trees)]
        self.normals = np.array(self.splits).reshape(len(self.splits), unit.shape[1])

    def _grow(self, rows: np.ndarray) -> int:
        if len(rows) > self.leaf_rows:
            a, b = self.unit[self.random.choice(rows, 2, replace=False)]
            places = self.unit[rows] @ (a - b)
            cut = float(np.median(places))
            left = places <= cut
            if 0 < left.sum() < len(rows):
                node = len(self.splits)
                self.splits.append((a - b) / np.linalg.norm(a - b))
                self.cuts.append(cut / float(np.linalg.norm(a - b)))
                self.children.append((0, 0))
                self.children[node] = (self._grow(rows[left]), self._grow(rows[~left]))
                return node
        self.leaves.append(rows)
        return -len(self.leaves)

    def candidates(self, margins: list[float], wanted: int) -> np.ndarray:
        """Rows in the leaves nearest to a query, `wanted` at least where there are as many.
        `margins` are the query's distances from every split."""
        queue = [(0.0, root) for root in self.roots]
        seen = np.zeros(len(self.unit), bool)
        found = 0
        while queue and found < wanted:
            distance, node = heapq.heappop(queue)
            while node >= 0:
                margin = margins[node]
                near, far = self.children[node] if margin <= 0 else self.children[node][::-1]
                heapq.heappush(queue, (max(distance, abs(margin)), far))
                node = near
            seen[self.leaves[-1 - node]] = True
            found = np.count_nonzero(seen)
        return np.flatnonzero(seen)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int = NEIGHBOURS) -> Iterator[tuple[int, int, float]]:
    """(query id, row id, cosine) of the k nearest rows found in a block for every query."""
    distinct, group = np.unique(vectors, axis=0, return_inverse=True)
    members: list[list[int]] = [[] for _ in distinct]
    for row in np.lexsort((ids, group.ravel())):
        own = members[group.ravel()[row]]
        if len(own) <= k and (not own or own[-1] != ids[row]):  # one may be the query itself
            own.append(int(ids[row]))
    lengths = np.linalg.norm(distinct, axis=1)
    forest = Forest(distinct / lengths[:, None])
    query_lengths = np.linalg.norm(queries, axis=1)
    wanted = max(LEAST_CANDIDATES, int(SEARCHED_SHARE * len(distinct)))
    for query_id, query, length in zip(query_ids.tolist(), queries, query_lengths, strict=True):
        margins = (forest.normals @ (query / length) - forest.cuts).tolist() if forest.cuts else []
        rows = forest.candidates(margins, wanted)
        cosines = np.einsum("ij,j->i", distinct[rows], query) / (lengths[rows] * length)
        if len(rows) > 4 * k:  # ties at the edge stay in
            edge = np.partition(cosines, -(k + 1))[-(k + 1)] - 10.0 ** -DECIMALS
            rows, cosines = rows[cosines >= edge], cosines[cosines >= edge]
        ranked = sorted((-round(c, DECIMALS), i, c) for r, c in zip(rows.tolist(), cosines.tolist(), strict=True)
                        for i in members[r] if i != query_id)
        yield from ((query_id, i, c) for _, i, c in ranked[:k])


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


def _rows(batches: Iterator[pa.RecordBatch]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by the number of dimensions."""
    found: dict[int, tuple[list[int], list[list[float]]]] = {}
    for batch in batches:
        for i, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids, vectors = found.setdefault(len(vector), ([], []))
            ids.append(i)
            vectors.append(vector)
    return {size: (np.array(ids), np.array(vectors, float)) for size, (ids, vectors) in found.items()}


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row of `queries` the k nearest of `vectors`
    found, by cosine, ties to the smaller id. Both have vec_id and embedding.

    A query is not its own neighbour. Vectors that are null, zero or hold null or non-finite
    components take no part, and only vectors of the same length are compared. Rows repeated
    with the same id and vector count once. With fewer than k rows, all are returned.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), "embedding")
    asked = queries.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), "embedding")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    dealt = rows.repartition(blocks, "vec_id")

    def search(some: list) -> DataFrame:
        by_size: dict[int, dict[int, list[float]]] = {}
        for row in some:
            by_size.setdefault(len(row.embedding), {}).setdefault(row.vec_id, row.embedding)
        shared = spark.sparkContext.broadcast(
            {size: (np.array(list(q)), np.array(list(q.values()), float)) for size, q in by_size.items()})

        def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for size, (ids, block) in _rows(batches).items():
                if size in shared.value and len(ids):
                    found = list(search_block(ids, block, *shared.value[size], k))
                    if found:
                        query_ids, vec_ids, scores = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(query_ids, pa.int64()), pa.array(vec_ids, pa.int64()), pa.array(scores, pa.float64())],
                            ["query_id", "vec_id", "score"])

        return dealt.mapInArrow(nearest, "query_id long, vec_id long, score double")

    found, some = [], []
    for row in asked.toLocalIterator():
        some.append(row)
        if len(some) == QUERY_BLOCK:
            found.append(search(some))
            some = []
    if some or not found:
        found.append(search(some))
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DECIMALS)), "vec_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every fiftieth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
