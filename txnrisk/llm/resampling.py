"""Draw the documents that resemble a target collection most, by importance resampling.

Both collections are described by counts of hashed word n-grams. A bucket's gain is the
logarithm of how much more frequent it is in the target. A document's weight is the sum of its
gains, taken from one array. Gumbel noise, fixed by a seed and the document's id, turns the
highest sums of weight and noise into a draw without replacement in proportion to the weights.

The highest sums are found by parallel sorting by regular sampling. Every task sorts its run of
scores and names regular samples. Those give splitters that part all scores into segments of
similar size. Segments are exchanged and merged, and counts of the segments before give each
document its exact rank. Segments below the last document drawn are not exchanged at all.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, small_batches
from txnrisk.sinks.staging import stage

WORDS = 1
BUCKETS = 10_000
SEED = 2024
LEAST_WORDS = 20
DRAWN_PERCENT = 10

# Scores are parted into segments of about this many rows, MOST_SEGMENTS at most.
SEGMENT_ROWS = 500_000
MOST_SEGMENTS = 512
SLICE_BYTES = 1 << 20
CACHED_WORDS, CACHED_BYTES = 500_000, 64

_SMALL = bytes(range(97, 123))
_WORD_BYTES = bytes(range(48, 58)) + _SMALL + bytes(range(128, 256))
_PLAIN = bytes(c if c in _WORD_BYTES else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

_SCORED = pa.schema([("doc_id", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64()), ("score", pa.int64()),
                     ("n_words", pa.int64())])


class Buckets(dict):
    """Buckets of features, those of short ones kept until CACHED_WORDS are known."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.buckets
        if len(feature) <= CACHED_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[feature] = bucket
        return bucket


def feature_buckets(text: bytes, words: int, buckets: Buckets) -> Iterator[tuple[int, np.ndarray]]:
    """Buckets of a text's runs of 1 to `words` words, slice by slice, with the slice's words."""
    text = text.translate(_PLAIN)
    at, last = 0, []
    while at < len(text):
        end = text.find(b" ", at + SLICE_BYTES) + 1 or len(text)
        new = text[at:end].split()
        found = [np.fromiter(map(buckets.__getitem__, new), np.int64, len(new))]
        for n in range(2, words + 1):
            run = last[len(last) - n + 1:] + new if len(last) >= n - 1 else last + new
            found.append(np.array([buckets[b" ".join(run[i:i + n])] for i in range(len(run) - n + 1)], np.int64))
        yield len(new), np.concatenate(found)
        last = (last + new)[max(0, len(last) + len(new) - words + 1):]
        at = end


def bucket_counts(texts: DataFrame, words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py(), words, cache):
                    total += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    merged = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in merged.collect():  # one row for each bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's relative frequency in the target, rounded down."""
    s_total, t_total, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_total + n) / ((s + 1) * (t_total + n))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise of a document, in thousandths."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(texts: DataFrame, gains: np.ndarray, words: int, seed: int) -> DataFrame:
    """(doc_id, n_features, weight, score, n_words) of every document."""
    shared = texts.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain, cache = shared.value, Buckets(len(shared.value))
        for batch in batches:
            rows = []
            for text, doc_id in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                n_words = n_features = weight = 0
                for new, found in feature_buckets(text.as_py(), words, cache):
                    n_words, n_features, weight = n_words + new, n_features + len(found), weight + int(gain[found].sum())
                rows.append((doc_id, n_features, weight, weight + noise(doc_id, seed), n_words))
            columns = zip(*rows, strict=True) if rows else [[]] * len(_SCORED)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_SCORED)

    return texts.mapInArrow(score, "doc_id long, n_features long, weight long, score long, n_words long")


# The order of the draw: columns, and whether they ascend. Null ids come first; `row` parts repeated rows.
ORDER, ASCENDING = ["score", "doc_id", "row"], [False, True, True]


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    """Columns (score, doc_id, row) as three ascending keys."""
    score, doc_id, row = (batch.column(batch.schema.get_field_index(c)) for c in ORDER)
    return np.stack([-score.to_numpy(), doc_id.fill_null(-1 << 63).to_numpy(zero_copy_only=False), row.to_numpy()])


def choose_splitters(scored: DataFrame, segments: int) -> np.ndarray:
    """Keys that part all rows into segments of similar size, from regular samples of sorted runs."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every `step`-th row of the run. When samples are twice as many as needed, every second one goes.
        kept, step, seen = np.zeros((3, 0), np.int64), 1, 0
        for batch in batches:
            kept = np.concatenate([kept, _keys(batch)[:, -seen % step::step]], axis=1)
            seen += batch.num_rows
            while kept.shape[1] > 2 * segments:
                kept, step = kept[:, ::2], 2 * step
        names = [*ORDER, "step"]
        yield pa.RecordBatch.from_arrays([pa.array(k) for k in (*kept, np.full(kept.shape[1], step))], names)

    runs = scored.select(*ORDER).sortWithinPartitions(ORDER, ascending=ASCENDING)
    found = runs.mapInArrow(sample, "score long, doc_id long, row long, step long").toPandas().to_numpy(np.int64).T
    found = found[:, np.lexsort(found[2::-1])]
    reached = np.cumsum(found[3])
    if not len(reached):
        return found[:3]
    at = np.searchsorted(reached, reached[-1] * np.arange(1, segments) / segments)
    return found[:3, np.unique(at)]


def _in_segments(scored: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Rows with the number of splitters up to them."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.concatenate([splitters, _keys(batch)], axis=1)
            order = np.lexsort(both[::-1])
            segment = np.empty(len(order), np.int64)
            segment[order] = np.cumsum(order < splitters.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment[splitters.shape[1]:])],
                                             [*batch.schema.names, "segment"])

    return scored.mapInArrow(place, "doc_id long, n_features long, weight long, score long, row long, segment long")


def rank_highest(scored: DataFrame, n_rows: int, drawn: int) -> DataFrame:
    """All rows of `scored` with `rank`: 1 to `drawn` by falling score, then null."""
    spark = scored.sparkSession
    splitters = choose_splitters(scored, max(2, min(MOST_SEGMENTS, n_rows // SEGMENT_ROWS + spark.sparkContext.defaultParallelism)))
    placed = _in_segments(scored, splitters)
    sizes = {r["segment"]: r["count"] for r in placed.groupBy("segment").count().collect()}
    before, first = {}, 0
    for segment in sorted(sizes):
        before[segment], first = first, first + sizes[segment]
    reached = max((s for s, n in before.items() if n < drawn), default=-1)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: dict[int, int] = {}
        for batch in batches:
            segment = batch.column(5).to_numpy()
            rank = np.empty(len(segment), np.int64)
            for s in np.unique(segment).tolist():
                rows = np.flatnonzero(segment == s)
                start = done.get(s, before[s])
                rank[rows] = np.arange(start + 1, start + 1 + len(rows))
                done[s] = start + len(rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(rank, pa.int64(), mask=rank > drawn)],
                ["doc_id", "n_features", "weight", "score", "rank"])

    merged = (placed.where(F.col("segment") <= reached).repartition("segment")
              .sortWithinPartitions(["segment", *ORDER], ascending=[True, *ASCENDING])
              .mapInArrow(number, "doc_id long, n_features long, weight long, score long, rank long"))
    rest = placed.where(F.col("segment") > reached)
    return merged.unionByName(rest.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, words: int = WORDS, buckets: int = BUCKETS, seed: int = SEED,
             least_words: int = LEAST_WORDS, drawn_percent: int = DRAWN_PERCENT) -> DataFrame:
    """Draw `drawn_percent` of the documents with at least `least_words` words towards `target`.

    Returns doc_id, n_features, weight, score and rank of every document; rank is null for those
    not drawn. Words are runs of digits, letters and characters beyond ASCII; A to Z are read in
    lower case. Ties go to the smaller doc_id.

    A null or empty text has no features, weight 0 and only noise as its score. A null doc_id gets
    the noise of an empty id and precedes others in ties. Repeated rows count, and are drawn, each.
    An empty target leaves gains that favour rare words; empty `docs` give no rows. Other columns
    are not used.
    """
    spark = docs.sparkSession
    small_batches(spark)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    texts = docs.select(text, F.col("doc_id").cast("long").alias("doc_id"))
    gains = bucket_gains(bucket_counts(texts, words, buckets), bucket_counts(target.select(text), words, buckets))
    scored = stage(spark, score_documents(texts, gains, words, seed)
                   .withColumn("row", F.monotonically_increasing_id()), "scored")
    enough = F.col("n_words") >= least_words
    n_rows = scored.where(enough).count()
    ranked = rank_highest(scored.where(enough).drop("n_words"), n_rows, drawn_percent * n_rows // 100)
    return ranked.unionByName(scored.where(~enough).select(
        "doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank")))


def corpus_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the corpus drawn towards the benchmark's distribution."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
