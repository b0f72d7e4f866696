"""Second Bronze loader: typed lower-case columns, exact duplicate lines dropped per
file, one run id for the whole run, and a file name that already loaded successfully
refused (the ledger is keyed on the file name)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.operators import bronze as bronze_ops
from txnrisk.operators import landing
from txnrisk.sources.tables import LandingInputs


def name_refusals(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files the run would load whose base name already succeeded: in an earlier run, or
    earlier in this run (files are handled oldest first)."""
    loaded = outcomes.filter(F.col("outcome") == C.OUTCOME_LOADED)
    done_names = landing.successful_loads(ledger).select("source_file_name").distinct()
    before = loaded.join(done_names, "source_file_name", "left_semi").select("object_key")
    first = loaded.groupBy("source_file_name").agg(
        F.min(F.struct("last_modified", "object_key")).alias("_first")
    )
    later = loaded.join(first, "source_file_name").filter(
        F.struct("last_modified", "object_key") > F.col("_first")
    ).select("object_key")
    return before.unionByName(later).distinct()


def dedupe_loaded_files(inputs: LandingInputs,
                        settings: C.LandingSettings = C.DEFAULT_LANDING) -> DataFrame:
    outcomes = landing.listing_outcomes(inputs.files, inputs.seen, inputs.ledger, inputs.headers,
                                        inputs.rows, settings)
    loaded = outcomes.filter(F.col("outcome") == C.OUTCOME_LOADED)
    return loaded.join(name_refusals(outcomes, inputs.ledger), "object_key", "left_anti")


def dedupe_bronze_rows(inputs: LandingInputs, run_id: str,
                       settings: C.LandingSettings = C.DEFAULT_LANDING) -> DataFrame:
    loaded = dedupe_loaded_files(inputs, settings)
    rows = bronze_ops.stamp_lineage(inputs.rows, loaded, settings, run_id=F.lit(run_id))
    return bronze_ops.drop_exact_duplicates(rows).select(*bronze_ops.BRONZE_COLUMNS)


def dedupe_counts(inputs: LandingInputs, run_id: str,
                  settings: C.LandingSettings = C.DEFAULT_LANDING) -> DataFrame:
    """Per loaded file: rows before and after dropping exact duplicates."""
    loaded = dedupe_loaded_files(inputs, settings)
    rows = bronze_ops.stamp_lineage(inputs.rows, loaded, settings, run_id=F.lit(run_id))
    before = rows.groupBy(*C.BATCH_KEY).agg(F.count(F.lit(1)).alias("source_row_count"))
    after = bronze_ops.drop_exact_duplicates(rows).groupBy(*C.BATCH_KEY).agg(
        F.count(F.lit(1)).alias("bronze_row_count"))
    return before.join(after, list(C.BATCH_KEY))


def run_dedupe_load(spark, inputs: LandingInputs, warehouse, run_id: str,
                    settings: C.LandingSettings = C.DEFAULT_LANDING) -> DataFrame:
    """Write the second loader's Bronze table and ledger events into `warehouse`; returns
    the ledger's current row per file name.

    Earlier runs' events (the input ledger plus this warehouse's) decide refusals, so a
    rerun loads nothing. Bronze batches are replaced whole; events are partitioned
    by run id and step, so replaying the run replaces its own events."""
    from txnrisk.operators.ledger import current_file_status
    from txnrisk.session import configure
    from txnrisk.sinks import tables as T
    from txnrisk.sinks.staging import stage

    configure(spark)
    own = T.read_or_empty(spark, warehouse.file_ledger, T.FILE_LEDGER_SCHEMA)
    ledger = inputs.ledger.select(*T.FILE_LEDGER_SCHEMA.names).unionByName(own)
    state = LandingInputs(inputs.files, inputs.headers, inputs.rows, ledger, inputs.seen)
    outcomes = landing.listing_outcomes(state.files, state.seen, ledger, state.headers, state.rows, settings)
    loaded = dedupe_loaded_files(state, settings)
    rows = bronze_ops.stamp_lineage(state.rows, loaded, settings, run_id=F.lit(run_id))
    counts = rows.groupBy(*C.BATCH_KEY).agg(F.count(F.lit(1)).alias("source_row_count"))
    clock = F.lit(settings.run_clock).cast("timestamp")

    def events(files: DataFrame, status: str, with_counts: bool, message=None) -> DataFrame:
        df = files.withColumnRenamed("source_file_name", "source_file")
        if with_counts:
            df = df.join(counts, list(C.BATCH_KEY), "left")
        return df.select(
            F.col("source_file").alias("source_file_name"), "source_s3_uri", F.col("etag").alias("source_etag"),
            F.col("size_bytes").cast("bigint").alias("file_size_bytes"),
            F.lit(None).cast("string").alias("content_sha256"), "batch_id", F.lit(run_id).alias("pipeline_run_id"),
            F.lit(status).alias("status"),
            (F.col("source_row_count") if with_counts else F.lit(None)).cast("bigint").alias("source_row_count"),
            (F.col("bronze_row_count") if "bronze_row_count" in df.columns else F.lit(None)).cast("bigint")
            .alias("bronze_row_count"),
            clock.alias("started_ts"),
            (clock if status != C.STATUS_RUNNING else F.lit(None).cast("timestamp")).alias("completed_ts"),
            (F.substring(message, 1, C.ERROR_TEXT_LIMIT) if message is not None else F.lit(None).cast("string"))
            .alias("error_message"),
            F.lit(None).cast("string").alias("rejection_reason"), F.lit(None).cast("string").alias("routed_s3_uri"),
            F.lit(settings.bronze_table).alias("target_table"),
        )

    T.write_events(events(loaded, C.STATUS_RUNNING, True), warehouse.file_ledger, run_id, "1_running")
    deduped = bronze_ops.drop_exact_duplicates(rows).select(*bronze_ops.BRONZE_COLUMNS)
    keys = stage(spark, loaded.select("batch_id", F.col("source_file_name").alias("source_file")), "loaded")
    T.overwrite_batches(deduped, warehouse.bronze, keys)
    written = T.read_batches(spark, warehouse.bronze, keys).groupBy(*C.BATCH_KEY).agg(F.count(F.lit(1)).alias("bronze_row_count"))
    success = events(loaded.withColumnRenamed("source_file_name", "source_file").join(
        written, list(C.BATCH_KEY), "left").withColumnRenamed("source_file", "source_file_name"),
        C.STATUS_SUCCESS, True)
    refused = outcomes.filter(F.col("outcome") == C.OUTCOME_LOADED).join(loaded, "object_key", "left_anti")
    rejected = outcomes.filter(F.col("outcome") == C.OUTCOME_VALIDATION_FAILED)
    failures = events(refused, C.STATUS_FAILED, False, F.lit("file name already loaded successfully")).unionByName(
        events(rejected, C.STATUS_FAILED, False,
               landing.failure_message(F.col("missing_columns"), F.col("unexpected_columns"), F.col("has_rows"))))
    T.write_events(success.unionByName(failures), warehouse.file_ledger, run_id, "2_final")
    return current_file_status(T.read_or_empty(spark, warehouse.file_ledger, T.FILE_LEDGER_SCHEMA))
