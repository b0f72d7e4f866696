"""Distributed ordering helpers.

A window with no partition key sends every row to one task. These helpers give the
same answers with a coarse key that splits the work, plus a small table of per-key
offsets (one row per coarse value), so no task ever holds more than one coarse group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_position(df: DataFrame, coarse: Column, order: Sequence[Column], name: str,
                     partition: Sequence[str] = (), kind: str = "int") -> DataFrame:
    """Add `name` = 1, 2, ... in `order` (within `partition`), like `row_number()`.

    `coarse` must be non-decreasing along `order` (for example the day of a timestamp
    that leads the order). Rows are numbered inside each coarse group, then shifted by
    the number of rows in all smaller coarse groups.
    """
    part = list(partition)
    tagged = df.withColumn("_coarse", coarse)
    counts = tagged.groupBy(*part, "_coarse").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*part).orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    inner = Window.partitionBy(*part, "_coarse").orderBy(*order)
    numbered = tagged.withColumn("_inner", F.row_number().over(inner))
    return (
        numbered.join(offsets, [*part, "_coarse"])
        .withColumn(name, (F.col("_offset") + F.col("_inner")).cast(kind))
        .drop("_coarse", "_offset", "_inner")
    )


def first_rows_per_group(df: DataFrame, partition: list[str], order: list[Column], n: int,
                         name: str = "position") -> DataFrame:
    """Top `n` rows per group with their position; Spark keeps at most `n` rows per group
    in each task before the shuffle (a partial window group limit)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
