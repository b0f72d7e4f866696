"""Readers for the landing inventory and the earlier-run state tables.

The landing inventory is four tables: the object listing (`landing_files`), the first
line of each object (`file_headers`), the data lines of every transaction CSV bound by
header name (`landing_rows`), plus the ledgers written by earlier runs (`file_ledger`,
`seen_files`) and the analysts' saved queue filters (`queue_requests`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "landing_rows", "landing_files", "file_headers", "file_ledger", "seen_files", "queue_requests",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LandingInputs:
    """The tables one intake run reads."""

    files: DataFrame
    headers: DataFrame
    rows: DataFrame
    ledger: DataFrame
    seen: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "LandingInputs":
        return cls(
            files=read_table(spark, data_dir, "landing_files"),
            headers=read_table(spark, data_dir, "file_headers"),
            rows=read_table(spark, data_dir, "landing_rows"),
            ledger=read_table(spark, data_dir, "file_ledger"),
            seen=read_table(spark, data_dir, "seen_files"),
        )
