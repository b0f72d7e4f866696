"""Named reports and jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(`landing_files`, `file_headers`, `landing_rows`, `file_ledger`, `seen_files`,
`queue_requests`, as Parquet) and returns a DataFrame. Parameters a report needs
(run clock, cursor start, the dashboard filter, the question words) have the
defaults documented on each function.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions.expressions import priority_rank
from txnrisk.operators import approx, deliveries, gold, landing, ledger, quality
from txnrisk.operators import bronze as bronze_ops
from txnrisk.operators import queue as q
from txnrisk.operators import silver as silver_ops
from txnrisk.operators.ordering import first_rows_per_group
from txnrisk.plans.dedupe_loader import dedupe_bronze_rows
from txnrisk.plans.flow import IntakeFlow
from txnrisk.plans.runner import IntakeJob, run_weeks
from txnrisk.session import configure, new_run_dir
from txnrisk.sinks.export import export_queue, read_queue_export
from txnrisk.sinks.tables import Warehouse, exists, read_layer
from txnrisk.sources.tables import LandingInputs, read_table

B = list(C.BATCH_KEY)

# Cursor start used when the landing watcher was first enabled.
WATCH_START = datetime(2026, 8, 5, tzinfo=timezone.utc)

# The dashboard filter of the sample queue report.
SAMPLE_FILTER = dict(
    priorities=["High", "Medium"], segments=["Night", "Evening"], windows=[], ranges=[],
    date_from=date(2026, 8, 10), date_to=date(2026, 9, 20), amount_min=9.99, amount_max=2000.0,
    search=" A0 ",
)

# The advertised question: highest-scored High-priority early-morning transactions above 500.
SAMPLE_QUESTION = dict(priority="high", segment="EARLY_MORNING", min_amount=500.0)


def _flow(spark: SparkSession, data_dir: str) -> IntakeFlow:
    return IntakeFlow(_inputs(spark, data_dir))


def _inputs(spark: SparkSession, data_dir: str) -> LandingInputs:
    configure(spark)
    return LandingInputs.load(spark, data_dir)


def _job(spark: SparkSession, data_dir: str, label: str) -> IntakeJob:
    return IntakeJob(spark, _inputs(spark, data_dir), Warehouse(new_run_dir(spark, label)))


def _run(spark: SparkSession, data_dir: str, layer: str) -> IntakeJob:
    """The intake into a fresh warehouse, up to `layer`: bronze, silver, raw or gold."""
    job = _job(spark, data_dir, "warehouse")
    decided = job.decide()
    job.load_bronze(decided)
    if layer != "bronze":
        job.build_silver()
    if layer in ("raw", "gold"):
        job.publish()
    if layer == "gold":
        job.refresh_gold(job.newest_batch(decided))
    return job


def _written(job: IntakeJob, table: str, columns: tuple[str, ...]) -> DataFrame:
    """A layer table of the warehouse. Without any file to load it was not written, and is empty."""
    found = read_layer(job.spark, getattr(job.warehouse, table))
    if found is not None:
        return found.select(*columns)
    nothing = IntakeFlow(job.inputs, staged=False)
    layers = {"bronze": lambda: nothing.bronze, "quarantine": lambda: silver_ops.quarantine_invalid_rows(nothing.flagged)}
    return layers.get(table, lambda: nothing.silver)().select(*columns).limit(0)


def _summary(spark: SparkSession, data_dir: str, name: str, summarize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    job = _run(spark, data_dir, "gold")
    if exists(spark, job.warehouse.gold(name)):
        return spark.read.parquet(job.warehouse.gold(name))
    return summarize(_written(job, "raw", silver_ops.SILVER_COLUMNS))


# ---------------------------------------------------------------- intake

def discover_new_files(spark: SparkSession, data_dir: str, start_after: datetime = WATCH_START) -> DataFrame:
    i = _inputs(spark, data_dir)
    return landing.discover_new_files(i.files, i.seen, start_after)


def advance_seen_cursor(spark: SparkSession, data_dir: str, start_after: datetime = WATCH_START) -> DataFrame:
    i = _inputs(spark, data_dir)
    return landing.advance_seen_cursor(i.files, i.seen, start_after)


def check_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return landing.check_schema_contract(i.headers, i.rows)


def detect_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    cands = landing.landing_candidates(i.files, i.seen, i.ledger)
    return landing.detect_duplicate_files(cands, i.headers, i.rows, i.ledger)


def route_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.route_processed_files(_flow(spark, data_dir).outcomes)


def landing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a run over the listing does with each object, and the rows it would write."""
    flow = _flow(spark, data_dir)
    bronze_n = flow.bronze.groupBy(*B).agg(F.count(F.lit(1)).alias("bronze_rows"))
    silver_n = flow.silver.groupBy(*B).agg(F.count(F.lit(1)).alias("silver_rows"))
    out = flow.outcomes.withColumnRenamed("source_file_name", "source_file")
    return (
        out.join(bronze_n, B, "left").join(silver_n, B, "left")
        .select(
            "object_key", "outcome",
            F.when(F.col("outcome") == C.OUTCOME_LOADED, F.coalesce("bronze_rows", F.lit(0)))
            .otherwise(F.lit(0)).cast("bigint").alias("bronze_rows"),
            F.when(F.col("outcome") == C.OUTCOME_LOADED, F.coalesce("silver_rows", F.lit(0)))
            .otherwise(F.lit(0)).cast("bigint").alias("silver_rows"),
            landing.route_key(F.col("object_key"), F.col("outcome")).alias("routed_key"),
        )
    )


def ingest_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every new file into the Bronze table of a fresh warehouse, with ledger and cursor
    entries; returns the table's rows (lineage stamped with the run clock)."""
    return _written(_run(spark, data_dir, "bronze"), "bronze", bronze_ops.BRONZE_COLUMNS)


def ingest_bronze_with_dedupe(spark: SparkSession, data_dir: str,
                              run_id: str = "bronze_run_20261001T000000Z") -> DataFrame:
    """Second loader: exact duplicate lines dropped per file, one run id for the whole run,
    and files whose name already loaded successfully refused."""
    i = _inputs(spark, data_dir)
    return dedupe_bronze_rows(i, run_id)


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return bronze_ops.batch_manifest(read_table(spark, data_dir, "landing_rows"))


# ---------------------------------------------------------------- ledgers

def current_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.current_file_status(read_table(spark, data_dir, "file_ledger"))


def unfinished_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.unfinished_file_loads(read_table(spark, data_dir, "file_ledger"),
                                        read_table(spark, data_dir, "landing_files"))


# ---------------------------------------------------------------- Silver

def transform_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and score all new files; returns the written Silver table."""
    return _written(_run(spark, data_dir, "silver"), "silver", silver_ops.SILVER_COLUMNS)


def validation_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flow(spark, data_dir).flagged.select(
        *B, "record_hash", "has_nulls", "is_valid_amount", "is_valid_class", "validation_status",
        "validation_reason",
    )


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and score all new files; returns the written quarantine table."""
    return _written(_run(spark, data_dir, "silver"), "quarantine", silver_ops.QUARANTINE_COLUMNS)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_summary(_flow(spark, data_dir).flagged)


def silver_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flow(spark, data_dir).dated.select(
        *B, "transaction_id", "transaction_timestamp", "transaction_date", "transaction_hour", "time_of_day",
        "time_band", "amount_bucket",
    )


def silver_amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flow(spark, data_dir).silver.select(
        *B, "transaction_id", "amount_percentile", "amount_z_score", "amount_outlier_flag",
    )


def silver_repeat_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    flow = _flow(spark, data_dir)
    return silver_ops.pattern_key(flow.silver).select(
        *B, "transaction_id", "pattern_key", "rapid_repeat_flag", "repeated_anonymized_pattern_flag",
    )


def silver_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flow(spark, data_dir).silver.select(
        *B, "transaction_id", "review_score", "review_priority", "risk_reason",
    )


def repeat_window_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How other windows of the two repeat rules would change the analysts' workload."""
    return silver_ops.repeat_window_study(_flow(spark, data_dir).silver)


def silver_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and score all new files; returns the SUCCESS events of the written batch ledger."""
    done = _run(spark, data_dir, "silver").silver_ledger().filter(F.col("status") == C.STATUS_SUCCESS)
    return done.withColumnRenamed("source_file_name", "source_file").select(
        *B, "source_s3_uri", "bronze_row_count", "duplicate_rows_removed", "invalid_rows_removed", "silver_row_count", "status")


def approx_amount_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_amount_percentile(_flow(spark, data_dir).dated)


def top_silver_candidates(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    order = [priority_rank(F.col("review_priority")).asc(), F.col("rapid_repeat_flag").desc(),
             F.col("amount").desc(), F.col("transaction_timestamp").desc(), F.col("transaction_id").asc()]
    top = first_rows_per_group(_flow(spark, data_dir).silver, B, order, n)
    return top.select(
        *B, F.col("position").cast("int").alias("position"), "transaction_id", "transaction_timestamp",
        "amount", "amount_bucket", "time_of_day", "time_band", "rapid_repeat_flag", "review_score",
        "review_priority", "risk_reason",
    )


# ---------------------------------------------------------------- Silver and RAW checks

def batch_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.batch_audit_history(_flow(spark, data_dir).batch_ledger)


def reconcile_silver_count(spark: SparkSession, data_dir: str) -> DataFrame:
    flow = _flow(spark, data_dir)
    return quality.reconcile_silver_count(flow.batch_ledger, flow.silver)


def silver_domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.silver_domain_checks(_flow(spark, data_dir).silver)


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_transaction_ids(_flow(spark, data_dir).silver)


def priority_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.priority_label_distribution(_flow(spark, data_dir).silver)


def published_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.published_batch_profile(_flow(spark, data_dir).raw)


def reconcile_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake into a fresh warehouse and compare its written Silver and RAW tables."""
    job = _run(spark, data_dir, "raw")
    return quality.reconcile_published(*(_written(job, t, silver_ops.SILVER_COLUMNS) for t in ("silver", "raw")))


def reconcile_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    flow = _flow(spark, data_dir)
    return quality.reconcile_gold_totals(flow.raw, flow.daily)


# ---------------------------------------------------------------- Gold

def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake up to the Gold refresh; returns the written summary."""
    return _summary(spark, data_dir, C.GOLD_DAILY, gold.fraud_daily_summary)


def amount_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake up to the Gold refresh; returns the written summary."""
    return _summary(spark, data_dir, C.GOLD_BUCKETS, gold.amount_bucket_summary)


def risk_time_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake up to the Gold refresh; returns the written summary."""
    return _summary(spark, data_dir, C.GOLD_RISK_TIME, gold.risk_time_dashboard)


def analyst_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake and return its view over the written RAW table; the view holds no copy."""
    return gold.analyst_review_queue(_written(_run(spark, data_dir, "gold"), "raw", silver_ops.SILVER_COLUMNS))


def gold_object_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _flow(spark, data_dir)
    return gold.gold_object_counts(f.raw, f.daily, f.buckets, f.risk_time, f.queue)


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.data_freshness(_flow(spark, data_dir).dated)


def time_segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.time_segment_comparison(_flow(spark, data_dir).risk_time)


def daily_trend(spark: SparkSession, data_dir: str, last_n: int | None = None) -> DataFrame:
    return gold.daily_trend(_flow(spark, data_dir).daily, last_n)


def rank_amount_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.rank_amount_ranges(_flow(spark, data_dir).buckets)


def top_risk_time_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.top_risk_time_cells(_flow(spark, data_dir).risk_time)


def risk_band_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.risk_band_validation(_flow(spark, data_dir).raw)


# ---------------------------------------------------------------- deliveries

def restated_daily_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    flow = _flow(spark, data_dir)
    return deliveries.restated_daily_figures(flow.dated, flow.loaded_files)


def overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    flow = _flow(spark, data_dir)
    return deliveries.overlapping_deliveries(flow.dated, flow.loaded_files)


# ---------------------------------------------------------------- review queue

def normalize_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.normalize_queue(_flow(spark, data_dir).queue)


def filter_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.filter_queue(_flow(spark, data_dir).queue, **SAMPLE_FILTER)


def export_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole queue as CSV files to a fresh folder, and read them back in order."""
    rows, path = q.normalize_queue(_flow(spark, data_dir).queue), new_run_dir(spark, "queue-export")
    export_queue(rows, path)
    return read_queue_export(spark, path, rows.schema)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.filter_domains(_flow(spark, data_dir).queue)


def recent_high_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.recent_high_priority(_flow(spark, data_dir).queue)


def top_scored_in_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.top_scored_in_segment(_flow(spark, data_dir).queue, **SAMPLE_QUESTION)


def largest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.largest_transactions(_flow(spark, data_dir).queue)


def queue_rows_for_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    flow = _flow(spark, data_dir)
    return q.queue_rows_for_batch(flow.queue, flow.raw)


def top_batch_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    flow = _flow(spark, data_dir)
    return q.top_batch_review_queue(q.queue_rows_for_batch(flow.queue, flow.raw))


def batch_priority_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    flow = _flow(spark, data_dir)
    return q.batch_priority_distribution(q.queue_rows_for_batch(flow.queue, flow.raw))


def reconcile_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    flow = _flow(spark, data_dir)
    return q.reconcile_queue(flow.raw, q.queue_rows_for_batch(flow.queue, flow.raw))


# ---------------------------------------------------------------- saved filters

def _cells(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    requests = read_table(spark, data_dir, "queue_requests")
    return q.match_cells(spark, _flow(spark, data_dir).queue, requests), requests


def queue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    m, r = _cells(spark, data_dir)
    return q.queue_kpis(m, r)


def priority_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    m, r = _cells(spark, data_dir)
    return q.priority_snapshot(m, r)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    m, _ = _cells(spark, data_dir)
    return q.daily_volume(m)


def priority_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    m, _ = _cells(spark, data_dir)
    return q.priority_crosstab(m, "time_segment")


def priority_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    m, _ = _cells(spark, data_dir)
    return q.priority_mix(m)


def amount_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    m, r = _cells(spark, data_dir)
    return q.amount_range_profile(m, r)


def amount_range_share(spark: SparkSession, data_dir: str) -> DataFrame:
    m, r = _cells(spark, data_dir)
    return q.amount_range_share(m, r)


def top_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "queue_requests")
    return q.top_review_queue(q.match_requests(spark, _flow(spark, data_dir).queue, requests))


# ---------------------------------------------------------------- writer jobs

def process_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole intake into a fresh warehouse under the shared folder; one row per
    listed object with its outcome, rows written and destination."""
    return _job(spark, data_dir, "warehouse").run()


def withdraw_loaded_file(spark: SparkSession, data_dir: str,
                         object_key: str = "landing/backfill/card_txn_backfill_2026q3.csv") -> DataFrame:
    """Run the intake into a fresh warehouse, take one file back out, and run it again; one row
    per table with what it held before, after the withdrawal and after the second run."""
    job = _job(spark, data_dir, "warehouse")
    job.run()
    counts = [job.table_counts()]
    job.withdraw(object_key)
    counts.append(job.table_counts())
    IntakeJob(spark, job.inputs, job.warehouse).run()
    counts.append(job.table_counts())
    return spark.createDataFrame([(name, *[c[name] for c in counts]) for name in counts[0]],
                                 "table_name string, before_count bigint, after_count bigint, reloaded_count bigint")


def run_weekly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake once for every week of arrivals into one fresh warehouse; one row per run."""
    return run_weeks(spark, _inputs(spark, data_dir), Warehouse(new_run_dir(spark, "weekly-warehouse")))


def publish_silver_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and score the landing files into a fresh warehouse, then publish every Silver
    batch to RAW; one row per batch with both counts and the action taken."""
    return _run(spark, data_dir, "silver").publish()


def refresh_gold_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake into a fresh warehouse and report the row counts of RAW and of the
    Gold objects after the refresh."""
    job = _job(spark, data_dir, "warehouse")
    job.run()
    return job.gold_counts()
