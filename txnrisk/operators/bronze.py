"""Bronze: source rows of every loaded file with lineage columns. Values stay as
loaded; repeated lines stay too (Silver removes them per batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import config as C

BRONZE_COLUMNS: tuple[str, ...] = (*C.SOURCE_COLUMNS, *C.LINEAGE_COLUMNS)


def cast_source_columns(rows: DataFrame) -> DataFrame:
    """The 31 source values under lower-case names: class as int, the rest double;
    values that do not convert become null."""
    cols = {c.lower(): c for c in rows.columns}
    out = []
    for name in C.SOURCE_COLUMNS:
        src = F.col(cols[name]) if name in cols else F.lit(None)
        out.append(src.try_cast("int" if name == "class" else "double").alias(name))
    return out


def stamp_lineage(rows: DataFrame, loaded: DataFrame,
                  settings: C.LandingSettings = C.DEFAULT_LANDING,
                  run_id: F.Column | None = None) -> DataFrame:
    """Rows of the loaded files (`loaded` has object_key, batch_id, source_file_name,
    source_s3_uri) with load time, file name, object URI, batch id, ingestion date and
    run id. The run id defaults to 'bronze_' + batch id."""
    files = loaded.select(
        F.col("object_key").alias("_key"), "batch_id",
        F.col("source_file_name").alias("source_file"), "source_s3_uri",
    )
    joined = rows.join(files, rows["source_file"] == files["_key"]).drop(rows["source_file"])
    rid = run_id if run_id is not None else F.concat(F.lit(settings.bronze_run_prefix), F.col("batch_id"))
    return joined.select(
        *cast_source_columns(rows),
        F.lit(settings.run_clock).alias("load_ts"),
        "source_file", "source_s3_uri", "batch_id",
        F.lit(settings.ingestion_date).alias("ingestion_date"),
        rid.alias("pipeline_run_id"),
    )


def drop_exact_duplicates(bronze: DataFrame) -> DataFrame:
    """One row per batch and distinct combination of the 31 typed values (nulls equal)."""
    return bronze.dropDuplicates([*C.BATCH_KEY, *C.SOURCE_COLUMNS])


def batch_manifest(rows: DataFrame) -> DataFrame:
    """Per landing file, over all its lines: rows, first and last business date, rows
    labelled fraud and the total amount, as a file would be described on delivery."""
    seconds = F.col("time").try_cast("bigint")
    day = F.to_date(F.timestamp_add("SECOND", seconds, F.lit(C.TIME_ORIGIN).cast("timestamp_ntz")))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count_if(F.col("class") == 1).alias("fraud_rows"),
        F.sum(F.col("amount").try_cast("decimal(28,6)")).alias("_total"),
    ).select(
        "source_file", "row_count", "first_date", "last_date", "fraud_rows",
        F.round(F.col("_total"), 2).cast("decimal(28,2)").alias("total_amount"),
    )


# DuckDB SQL over the `landing_rows` table computing the same manifest.
BATCH_MANIFEST_SQL = """
SELECT source_file,
       count(*) AS row_count,
       min(CAST(TIMESTAMP '2026-08-01 00:00:00' + to_seconds(CAST(trunc(time) AS BIGINT)) AS DATE)) AS first_date,
       max(CAST(TIMESTAMP '2026-08-01 00:00:00' + to_seconds(CAST(trunc(time) AS BIGINT)) AS DATE)) AS last_date,
       count(*) FILTER (WHERE class = 1) AS fraud_rows,
       CAST(round(sum(CAST(amount AS DECIMAL(28,6))), 2) AS DECIMAL(28,2)) AS total_amount
FROM landing_rows
GROUP BY source_file
"""
