"""What the corpus operators share: reading tables, batch sizes for Python tasks, caches."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows handed to a Python task at a time. Documents can be long, so batches are short.
ARROW_BATCH_ROWS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of `data_dir`; also sets how many rows Python tasks get at a time."""
    small_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_BATCH_ROWS))


def id_and_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with a null text read as empty; other columns are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo `modulus`: the split of labelled and training rows."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def plain(word: str) -> str:
    """A word in lower case without marks around it."""
    return word.lower() if word.isalpha() else _EDGES.sub("", word).lower()


class PieceCache(dict):
    """Results by text piece, computed on first use and bounded in number.

    When `limit` entries are reached, they become the older generation, from which pieces
    still in use return; the generation before is let go. A lookup is a plain dict access.

    A worker process is kept from one operator's tasks to the next one's. So that its memory
    does not add up over them, a cache that takes in a new piece empties the one filled before it.
    """

    filled: PieceCache | None = None

    def __init__(self, compute: Callable[[str], Any], limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, piece: str) -> Any:
        if PieceCache.filled is not self:
            if PieceCache.filled is not None:
                PieceCache.filled.release()
            PieceCache.filled = self
        value = self.older.get(piece)
        if value is None:
            value = self.compute(piece)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[piece] = value
        return value

    def release(self) -> None:
        """Let go of all results; they are computed again when needed."""
        self.clear()
        self.older = {}


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column, per_class: int) -> DataFrame:
    """(text, label) of up to `per_class` labelled documents of each class, to fit a classifier on.

    `training` says which labelled rows may be learned from. Rows are taken in the order of a
    hash of their id, so the sample is the same in every run. It is small enough to broadcast.
    """
    known = labels.where(training).select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class) for value in (0, 1)]
    sample = picked[0].unionByName(picked[1]).distinct()
    return id_and_text(docs).join(F.broadcast(sample), "doc_id").select("text", "label")


def class_counts(labels: DataFrame, label: str, training: Column) -> tuple[int, int]:
    """Numbers of labelled training rows of class 0 and 1."""
    rows = labels.where(training).groupBy(F.col(label).cast("int").alias("label")).count().collect()
    found = {r["label"]: r["count"] for r in rows}
    return found.get(0, 0), found.get(1, 0)


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Coefficients, the intercept first, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - ridge * beta
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        step = np.linalg.solve(curvature, gradient)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta
