"""Written intermediate tables.

A layer that many reports read (the run's file decisions, the Silver rows) is written
once to a fresh folder under the cluster's shared folder and read back. This cuts the
lineage (later plans start from files, not from the whole upstream plan), survives
executor loss, and gives the optimizer real sizes for join planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import new_run_dir


def stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
