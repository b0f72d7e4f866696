"""Warehouse tables written by the intake jobs, and idempotent writers.

Every sink can be replayed without adding rows:

* layer tables (Bronze, Silver, quarantine, RAW) have a folder for each group of batches
  written together, however many these are, so that files follow from the rows and not from
  the number of batches. The same group written again replaces its folder. A batch written
  again in another group is listed as replaced in the old one, where readers leave it out;
* event tables (file ledger, Silver batch ledger, seen cursor) are partitioned by what
  they belong to (a run, a stream micro-batch or, in the Silver ledger, the batches scored
  together) and the step within it, so a repeated step replaces its own events. A step's
  events share a partition, however many files they are about;
* Gold summaries are overwritten whole on each refresh.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk import config as C
from txnrisk.sinks.staging import stage

FILE_LEDGER_SCHEMA = T.StructType([
    T.StructField("source_file_name", T.StringType()),
    T.StructField("source_s3_uri", T.StringType()),
    T.StructField("source_etag", T.StringType()),
    T.StructField("file_size_bytes", T.LongType()),
    T.StructField("content_sha256", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("pipeline_run_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("source_row_count", T.LongType()),
    T.StructField("bronze_row_count", T.LongType()),
    T.StructField("started_ts", T.TimestampType()),
    T.StructField("completed_ts", T.TimestampType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("rejection_reason", T.StringType()),
    T.StructField("routed_s3_uri", T.StringType()),
    T.StructField("target_table", T.StringType()),
])

SEEN_SCHEMA = T.StructType([
    T.StructField("run_key", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

SILVER_LEDGER_SCHEMA = T.StructType([
    T.StructField("source_file_name", T.StringType()),
    T.StructField("source_s3_uri", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("pipeline_run_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("bronze_row_count", T.LongType()),
    T.StructField("duplicate_rows_removed", T.LongType()),
    T.StructField("invalid_rows_removed", T.LongType()),
    T.StructField("silver_row_count", T.LongType()),
    T.StructField("started_ts", T.TimestampType()),
    T.StructField("completed_ts", T.TimestampType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("target_table", T.StringType()),
])

# What every decided file holds, kept to recognise later copies (see operators.landing.file_contents).
CONTENTS_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("content_line", T.StringType()),
    T.StructField("content_rows", T.LongType()),
    T.StructField("content_fp1", T.DecimalType(30, 0)),
    T.StructField("content_fp2", T.DecimalType(30, 0)),
])

# Batches copied to RAW and checked, with their number of rows; a withdrawal takes them off again.
PUBLISHED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("published_ts", T.TimestampType()),
])

# What RAW held at the last Gold refresh.
REFRESH_SCHEMA = T.StructType([
    T.StructField("batch_count", T.LongType()),
    T.StructField("row_count", T.LongType()),
])

# Partition column of the layer tables: names the batches that were written together.
BATCH_GROUP = "batch_group"

EVENT_PARTITIONS = ("run_part", "step")


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("bronze/card_transactions_raw")

    @property
    def file_ledger(self) -> str:
        return self.path("ops/processed_files")

    @property
    def seen(self) -> str:
        return self.path("ops/seen_files")

    @property
    def silver(self) -> str:
        return self.path("silver/transactions")

    @property
    def quarantine(self) -> str:
        return self.path("silver/quarantine")

    @property
    def silver_ledger(self) -> str:
        return self.path("ops/silver_processed_batches")

    @property
    def raw(self) -> str:
        return self.path("raw/transactions")

    @property
    def contents(self) -> str:
        return self.path("ops/file_contents")

    @property
    def published(self) -> str:
        return self.path("ops/published_batches")

    @property
    def gold_refresh(self) -> str:
        return self.path("ops/gold_refresh")

    def gold(self, name: str) -> str:
        return self.path(f"gold/{name.lower()}")


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`, or None if no rows were written there. A missing path, or a folder
    that only empty writes have left, means none; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def exists(spark: SparkSession, path: str) -> bool:
    return read_written(spark, path) is not None


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at `path`, or an empty frame of `schema` before its first write.
    Partition columns used only for idempotent writes are dropped."""
    df = read_written(spark, path)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*[c for c in df.columns if c not in EVENT_PARTITIONS])


def _replaced(path: str) -> str:
    return f"{path}_replaced"


def _layer_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of a layer table with their group, without those of batches replaced since."""
    rows, replaced = read_written(spark, path), read_written(spark, _replaced(path))
    if rows is None or replaced is None:
        return rows
    return rows.join(replaced, [*C.BATCH_KEY, BATCH_GROUP], "left_anti")


def read_layer(spark: SparkSession, path: str) -> DataFrame | None:
    """The layer table at `path`, or None before its first write."""
    rows = _layer_rows(spark, path)
    return None if rows is None else rows.drop(BATCH_GROUP)


def read_batches(spark: SparkSession, path: str, batches: DataFrame) -> DataFrame:
    """Rows of the given batches of a written layer table; groups without any of them are not read."""
    rows, wanted = _layer_rows(spark, path), batches.select(*C.BATCH_KEY).distinct()
    found = rows.select(*C.BATCH_KEY, BATCH_GROUP).join(wanted, list(C.BATCH_KEY), "left_semi")
    groups = [r[BATCH_GROUP] for r in found.select(BATCH_GROUP).distinct().collect()]
    return rows.filter(F.col(BATCH_GROUP).isin(groups)).join(wanted, list(C.BATCH_KEY), "left_semi").drop(BATCH_GROUP)


def batches_name(batches: DataFrame) -> str:
    """A name for a set of batches; the same set always gets the same."""
    key = F.xxhash64(*C.BATCH_KEY)
    n, mixed, total = batches.select(*C.BATCH_KEY).distinct().agg(
        F.count(F.lit(1)), F.bit_xor(key), F.sum(F.pmod(key, F.lit(1_000_003)))).first()
    return f"batches-{n}-{(mixed or 0) % (1 << 64):016x}-{total or 0}"


def overwrite_batches(df: DataFrame, path: str, batches: DataFrame | None = None) -> None:
    """Write the rows of `batches` (by default, those in `df`) as one group, in place of what the
    layer table holds of them.

    What other groups hold of them is listed as replaced first. A write that stops after that
    leaves these batches incomplete, and is repeated, since no ledger event closes them yet."""
    spark, keys = df.sparkSession, list(C.BATCH_KEY)
    batches = (df if batches is None else batches).select(*keys).distinct()
    replaced = read_written(spark, _replaced(path))
    # With the number of replacements in its name, a group that lost batches is never written again.
    name, n = batches_name(batches), 0 if replaced is None else replaced.count()
    rows = _layer_rows(spark, path)
    if rows is not None:
        others = rows.filter(F.col(BATCH_GROUP) != f"{name}-{n}").select(*keys, BATCH_GROUP)
        old = stage(spark, others.join(batches, keys, "left_semi").distinct(), "replaced")
        if more := old.count():
            old.coalesce(1).write.mode("append").parquet(_replaced(path))
            n += more
    overwrite_table(df, f"{path}/{BATCH_GROUP}={name}-{n}")


def overwrite_partitions(df: DataFrame, path: str, partition_cols: tuple[str, ...]) -> None:
    """Replace exactly the partitions present in `df` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_events(df: DataFrame, path: str, run_part: str | Column, step: str) -> None:
    """Write the events of one step of a run, a micro-batch or (given a column) of each batch;
    a replay replaces them."""
    out = df.withColumn("run_part", F.lit(run_part)).withColumn("step", F.lit(step))
    overwrite_partitions(out, path, EVENT_PARTITIONS)


def overwrite_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
