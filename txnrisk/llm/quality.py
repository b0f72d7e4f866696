"""Quality scores of documents by regularised quadratic discriminant analysis.

Every text is described by a few transformed statistics (lengths, repetition, shares of
letter cases and symbols). Each class of labelled documents gives a mean and a covariance,
shrunk towards the pooled one and towards a multiple of the identity. A document's score
comes from the difference of the classes' log densities, that is of its Mahalanobis
distances, computed with Cholesky factors that are made once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import class_counts, id_remainder, labelled_sample, logistic, read_table, small_batches

FIT_ROWS_PER_CLASS = 10_000
HELD_OUT = (5, 0)  # ids with this remainder are never learned from
ACCEPT_FROM = 0.3
SHRINK_TO_POOLED = 0.1
SHRINK_TO_IDENTITY = 0.02

_BYTE_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\n", ".,;:'\"()-", "!?")
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _byte_table() -> np.ndarray:
    """256 x 6: the classes above, then every ASCII byte that is in none of them and no letter."""
    table = np.zeros((256, len(_BYTE_CLASSES) + 1))
    for column, chars in enumerate(_BYTE_CLASSES):
        table[[ord(c) for c in chars], column] = 1
    table[:128, -1] = 1 - table[:128, :-1].sum(axis=1)
    table[[ord(c) for c in _LETTERS], -1] = 0
    return table


_TABLE = _byte_table()


def document_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of transformed statistics for each text; null is read as empty."""
    rows = np.empty((len(texts), 12))
    for i, text in enumerate(texts):
        text = text or ""
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        shares = np.bincount(data, minlength=256) @ _TABLE / max(1, len(data))
        words = text.split()
        lines = text.split("\n")
        n = max(1, len(words))
        repeated = sum(map(str.__eq__, words, words[1:])) / n
        rows[i] = (np.log1p(len(words)), np.log1p(len(data) / n), len(set(words)) / np.sqrt(n), len(set(words)) / n,
                   repeated, len(set(lines)) / len(lines), *shares)
    rows[:, 4:] = np.sqrt(rows[:, 4:])
    return rows


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Means, inverse Cholesky factors and log determinants of both classes. A statistic's
    normal density is only a model, so the log density difference is calibrated by a slope
    and an offset before it becomes a probability."""

    means: np.ndarray
    whiteners: np.ndarray
    log_dets: np.ndarray
    slope: float
    offset: float

    def difference(self, x: np.ndarray) -> np.ndarray:
        bad, good = (-0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) - d
                     for m, w, d in zip(self.means, self.whiteners, self.log_dets, strict=True))
        return np.arcsinh((good - bad) / 10) * 10

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(x) + self.offset, -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = FIT_ROWS_PER_CLASS) -> QuadraticDiscriminant | float:
    """Fit on up to `per_class` labelled documents of each class outside the held-out ids.

    Without documents of both classes there is nothing to tell apart: the result is then the
    share of good labels, or one half without labels, as the score of every text.
    """
    small_batches(docs.sparkSession)
    training = id_remainder(F.col("doc_id"), HELD_OUT[0]) != HELD_OUT[1]
    bad, good = class_counts(labels, "quality", training)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(document_statistics(batch.column(0).to_pylist()).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1)], ["statistics", "label"])

    # Twelve numbers for each row of a sample of fixed size.
    rows = (labelled_sample(docs, labels, "quality", training, per_class)
            .mapInArrow(describe, "statistics array<double>, label int").toPandas())
    if rows["label"].nunique() < 2:
        return good / (bad + good) if bad + good else 0.5
    return discriminant(np.array(rows["statistics"].tolist()), rows["label"].to_numpy(), good / bad)


def discriminant(x: np.ndarray, y: np.ndarray, odds: float) -> QuadraticDiscriminant:
    """The discriminant of statistics `x` with classes `y`; `odds` are those of class 1 in the corpus."""
    classes = [x[y == label] for label in (0, 1)]
    means = np.array([c.mean(axis=0) for c in classes])
    scatters = [(c - m).T @ (c - m) for c, m in zip(classes, means, strict=True)]
    pooled = sum(scatters) / len(x)
    spread = np.sqrt(np.diag(pooled)) + 1e-6
    whiteners, log_dets = [], []
    for c, scatter in zip(classes, scatters, strict=True):
        own = (1 - SHRINK_TO_POOLED) * scatter / len(c) + SHRINK_TO_POOLED * pooled
        own = own / np.outer(spread, spread)
        own = (1 - SHRINK_TO_IDENTITY) * own + SHRINK_TO_IDENTITY * np.eye(len(own))
        factor = np.linalg.cholesky(own)
        whiteners.append(np.linalg.inv(factor) / spread)
        log_dets.append(np.log(np.diag(factor)).sum())
    raw = QuadraticDiscriminant(means, np.array(whiteners), np.array(log_dets), 1.0, 0.0)
    share = np.where(y == 1, odds / (y == 1).sum(), 1 / (y == 0).sum())
    offset, slope = logistic(raw.difference(x)[:, None] / 10, y, share * len(y) / share.sum())
    return QuadraticDiscriminant(means, raw.whiteners, raw.log_dets, slope / 10, offset)


def quality_score(text: Column, model: QuadraticDiscriminant | float) -> Column:
    """Score of a text column, 0 to 1, higher for texts like the good ones; null is read as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if isinstance(model, float):
            return pd.Series(np.full(len(texts), model))
        return pd.Series(model.score(document_statistics(texts.tolist())))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of `docs`; `predicted` is 1 from a
    score of ACCEPT_FROM. Repeated rows are scored each; other columns are left out."""
    model = fit_quality(docs, labels)
    scored = docs.select("doc_id", (id_remainder(F.col("doc_id"), HELD_OUT[0]) == HELD_OUT[1]).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that the classifier accepts, with all their columns."""
    return docs.where(quality_score(F.col("text"), fit_quality(docs, labels)) >= ACCEPT_FROM)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents of the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
