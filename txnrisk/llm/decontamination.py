"""Finds passages of benchmark items in training documents, also with words substituted.

Seeds are spaced: a mask picks five of eight consecutive words and ignores the others, so a
substituted word leaves the seeds intact that skip it. Seeds of documents are looked up
among those of the benchmark. At every hit the item is laid against the document, and the
overlap counts if it is long enough and at least four fifths of its words agree.

The benchmark is the query set. It is searched in blocks of a fixed number of words: each
is broadcast and every document is read against it, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import PieceCache, id_and_text, plain, read_table, small_batches

# Positions that a mask looks at, within a window of eight words.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 5, 7), (0, 1, 4, 6, 7))
WINDOW = 8
SHORTEST_ITEM = 5
LEAST_WORDS = 13
LEAST_AGREEMENT = 0.8
BLOCK_WORDS = 500_000
CACHED_WORDS = 400_000

_FACTORS = np.array([xxhash.xxh64_intdigest(bytes([i])) | 1 for i in range(WINDOW)], np.uint64)


def _word_hash(word: str) -> int:
    word = plain(word)
    return xxhash.xxh64_intdigest(word) or 1 if word else 0


_WORDS = PieceCache(_word_hash, CACHED_WORDS)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of a text; marks and letter case make no difference."""
    words = (text or "").split()
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    return hashes if hashes.all() else hashes[hashes != 0]


def seeds(hashes: np.ndarray, mask: tuple[int, ...], window: int) -> np.ndarray:
    """The masked hash of the window that starts at each word."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    return reduce(np.add, (hashes[p:p + n] * _FACTORS[p] for p in mask))


class BenchmarkIndex:
    """Seeds of a block of benchmark items, looked up with those of a document."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        lengths = {len(h) for _, h in items if SHORTEST_ITEM <= len(h) < WINDOW}
        # An item shorter than the window is looked up as a whole.
        self.masks = [(m, WINDOW) for m in MASKS] + [(tuple(range(n)), n) for n in sorted(lengths)]
        keys, places = [], []
        for number, (_, hashes) in enumerate(items):
            for mask, window in self.masks:
                if window < WINDOW and len(hashes) != window:
                    continue
                own = seeds(hashes, mask, window)
                keys.append(own)
                places.append(np.column_stack([np.full(len(own), number), np.arange(len(own))]))
        keys = np.concatenate([np.zeros(0, np.uint64), *keys])
        order = keys.argsort(kind="stable")
        self.keys = keys[order]
        self.places = np.concatenate([np.zeros((0, 2), np.int64), *places])[order]
        bits = max(16, int(np.ceil(np.log2(len(keys) * 16 + 1))))
        self.shift = np.uint64(64 - bits)
        self.filled = np.zeros(1 << bits, bool)
        self.filled[self.keys >> self.shift] = True

    def alignments(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """(number of the item, place in the document where the item would begin) of every hit."""
        found = set()
        for mask, window in self.masks:
            own = seeds(hashes, mask, window)
            likely = np.flatnonzero(self.filled[own >> self.shift])
            if len(likely):
                first = np.searchsorted(self.keys, own[likely], "left")
                last = np.searchsorted(self.keys, own[likely], "right")
                for at, a, b in zip(likely.tolist(), first.tolist(), last.tolist(), strict=True):
                    found.update((n, at - p) for n, p in self.places[a:b].tolist())
        return found

    def overlaps(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item id, first word, words, agreeing words) of the longest overlap with each item found."""
        hashes = word_hashes(text)
        best: dict[int, tuple[int, int, int]] = {}
        for number, start in self.alignments(hashes):
            item_id, item = self.items[number]
            a, b = max(0, start), min(len(hashes), start + len(item))
            same = item[a - start:b - start] == hashes[a:b]
            first, last = _best_stretch(same)
            agree = int(same[first:last].sum())
            if last - first >= min(LEAST_WORDS, len(item)) and agree >= LEAST_AGREEMENT * (last - first):
                best[item_id] = max(best.get(item_id, (0, 0, 0)), (agree, -(a + first), last - first))
        return [(item_id, -first, words, agree) for item_id, (agree, first, words) in sorted(best.items())]


def _best_stretch(same: np.ndarray) -> tuple[int, int]:
    """Bounds of the longest stretch that agrees in four fifths of its words, without
    differences at its ends. An agreement counts 1 and a difference -4, so the sum over such a
    stretch is not below zero."""
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
    later = np.maximum.accumulate(sums[::-1])[::-1]  # the highest sum from here on
    ends = np.searchsorted(-later, -sums, "right") - 1
    first = int((ends - np.arange(len(sums))).argmax())
    inside = np.flatnonzero(same[first:ends[first]])
    return (first + int(inside[0]), first + int(inside[-1]) + 1) if len(inside) else (0, 0)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes of the benchmark's items, BLOCK_WORDS words at a time. Items of fewer than
    SHORTEST_ITEM words could not be told from chance and are left out."""
    block, words = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        hashes = word_hashes(row.text)
        if len(hashes) >= SHORTEST_ITEM:
            block.append((row.item_id, hashes))
            words += len(hashes)
        if words >= BLOCK_WORDS:
            yield BenchmarkIndex(block)
            block, words = [], 0
    if block:
        yield BenchmarkIndex(block)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_same): the longest overlap of every document
    with every benchmark item that it holds; words count from 0.

    Documents without an overlap, null and empty texts have no row. Repeated rows are each
    reported. Other columns are left out, and an empty table on either side gives none.
    """
    spark = docs.sparkSession
    small_batches(spark)
    schema = "doc_id long, item_id long, first_word long, n_words long, n_same long"

    def search(index) -> DataFrame:
        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *overlap) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                        for overlap in index.value.overlaps(text)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                                     ["doc_id", "item_id", "first_word", "n_words", "n_same"])

        return id_and_text(docs).mapInArrow(leaks, schema)

    found = [search(spark.sparkContext.broadcast(index)) for index in benchmark_blocks(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def holds_leak(text: Column, index) -> Column:
    """Whether a text overlaps with any item of a broadcast index; false for null."""
    @F.pandas_udf("boolean")
    def check(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(index.value.overlaps(t)) for t in texts], dtype=bool)

    return check(text)


def keep_unleaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark passage, with all their columns."""
    small_batches(docs.sparkSession)
    for index in benchmark_blocks(benchmark):
        docs = docs.where(~holds_leak(F.col("text"), docs.sparkSession.sparkContext.broadcast(index)))
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages of the benchmark in the documents of the corpus."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
