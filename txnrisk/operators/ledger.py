"""File-ledger views: the append-only load events reduced to current state, and
unfinished attempts that a restarted run must load again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions import expressions as X
from txnrisk.operators.landing import listed_objects

LEDGER_FIELDS: tuple[str, ...] = (
    "source_file_name", "source_s3_uri", "source_etag", "file_size_bytes", "content_sha256", "batch_id",
    "pipeline_run_id", "status", "source_row_count", "bronze_row_count", "started_ts", "completed_ts",
    "error_message", "rejection_reason", "routed_s3_uri", "target_table",
)


def status_rank(status: Column) -> Column:
    expr = None
    for i, s in enumerate(C.STATUS_ORDER):
        expr = F.when(status == s, i) if expr is None else expr.when(status == s, i)
    return expr.otherwise(-1)


def current_file_status(events: DataFrame) -> DataFrame:
    """One row per file name from its latest event (by start, then completion with null
    earliest, then status order); repeated identical events count once."""
    ev = events.dropDuplicates(list(LEDGER_FIELDS))
    order = F.struct(
        F.col("started_ts"),
        F.col("completed_ts").isNotNull(),
        F.coalesce(F.col("completed_ts"), F.col("started_ts")),
        status_rank(F.col("status")),
        F.coalesce(F.col("pipeline_run_id"), F.lit("")),
        F.coalesce(F.col("batch_id"), F.lit("")),
        F.coalesce(F.col("source_s3_uri"), F.lit("")),
    )
    latest = F.max_by(F.struct(*[F.col(c) for c in LEDGER_FIELDS]), order)
    g = ev.groupBy("source_file_name").agg(
        latest.alias("_e"),
        F.min("started_ts").alias("first_started_ts"),
        F.count_distinct("started_ts").alias("attempts"),
    )
    finished = F.col("_e.status").isin(C.STATUS_SUCCESS, C.STATUS_FAILED)
    return g.select(
        "source_file_name",
        F.col("_e.status").alias("status"),
        F.col("_e.batch_id").alias("batch_id"),
        F.col("_e.source_s3_uri").alias("source_s3_uri"),
        X.blank_to_null(F.col("_e.source_etag")).alias("source_etag"),
        X.blank_to_null(F.col("_e.content_sha256")).alias("content_sha256"),
        F.col("_e.source_row_count").cast("bigint").alias("source_row_count"),
        F.col("_e.bronze_row_count").cast("bigint").alias("bronze_row_count"),
        "first_started_ts",
        F.when(finished, F.col("_e.completed_ts")).alias("completed_ts"),
        F.substring(F.col("_e.error_message"), 1, C.ERROR_TEXT_LIMIT).alias("error_message"),
        F.col("attempts").cast("int").alias("attempts"),
    )


def unfinished_file_loads(events: DataFrame, files: DataFrame,
                          settings: C.LandingSettings = C.DEFAULT_LANDING) -> DataFrame:
    """Attempts (object URI, batch id) that started but never finished, for objects still
    listed under the same batch id."""
    ev = events.dropDuplicates(list(LEDGER_FIELDS))
    attempts = ev.groupBy("source_s3_uri", "batch_id").agg(
        F.max(F.when(F.col("status") == C.STATUS_RUNNING, F.col("started_ts"))).alias("started_ts"),
        F.count_if(F.col("status") == C.STATUS_RUNNING).alias("_running"),
        F.count_if(F.col("status").isin(C.STATUS_SUCCESS, C.STATUS_FAILED, C.STATUS_DUPLICATE)).alias("_ended"),
    ).filter((F.col("_running") > 0) & (F.col("_ended") == 0))
    listed = listed_objects(files, settings).select("object_key", "source_s3_uri", "batch_id")
    return attempts.join(listed, ["source_s3_uri", "batch_id"]).select("object_key", "batch_id", "started_ts")


# DuckDB SQL over `file_ledger`: the current row per file name.
CURRENT_FILE_STATUS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM file_ledger),
per_name AS (
    SELECT source_file_name, min(started_ts) AS first_started_ts,
           CAST(count(DISTINCT started_ts) AS INTEGER) AS attempts
    FROM ev GROUP BY source_file_name
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_file_name
        ORDER BY started_ts DESC, completed_ts DESC NULLS LAST,
                 CASE status WHEN 'RUNNING' THEN 0 WHEN 'FAILED' THEN 1
                             WHEN 'DUPLICATE_CONTENT' THEN 2 WHEN 'SUCCESS' THEN 3 ELSE -1 END DESC,
                 coalesce(pipeline_run_id, '') DESC, coalesce(batch_id, '') DESC,
                 coalesce(source_s3_uri, '') DESC
    ) AS rn
    FROM ev
)
SELECT r.source_file_name, r.status, r.batch_id, r.source_s3_uri,
       nullif(r.source_etag, '') AS source_etag, nullif(r.content_sha256, '') AS content_sha256,
       r.source_row_count, r.bronze_row_count, p.first_started_ts,
       CASE WHEN r.status IN ('SUCCESS', 'FAILED') THEN r.completed_ts END AS completed_ts,
       substring(r.error_message, 1, 4000) AS error_message, p.attempts
FROM ranked r JOIN per_name p USING (source_file_name)
WHERE r.rn = 1
"""

# DuckDB SQL over `file_ledger` and `landing_files`: attempts that never finished.
UNFINISHED_LOADS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM file_ledger),
att AS (
    SELECT source_s3_uri, batch_id, max(started_ts) FILTER (WHERE status = 'RUNNING') AS started_ts
    FROM ev
    GROUP BY source_s3_uri, batch_id
    HAVING count(*) FILTER (WHERE status = 'RUNNING') > 0
       AND count(*) FILTER (WHERE status IN ('SUCCESS', 'FAILED', 'DUPLICATE_CONTENT')) = 0
),
listed AS (
    SELECT object_key, 's3://example-card-landing/' || object_key AS uri,
           's3_' || left(replace(etag, '"', ''), 12) AS batch_id
    FROM landing_files
    WHERE NOT suffix(object_key, '/')
)
SELECT l.object_key, a.batch_id, a.started_ts
FROM att a JOIN listed l ON a.source_s3_uri = l.uri AND a.batch_id = l.batch_id
"""
