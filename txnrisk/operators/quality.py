"""Data-quality checks and reconciliations over Silver, RAW and Gold. Each returns a
small table (one row per batch, or one row) with the figures and a PASS/FAIL status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions.expressions import priority_from_score

B = list(C.BATCH_KEY)


def _status(ok) -> F.Column:
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def batch_audit_history(batch_ledger: DataFrame) -> DataFrame:
    """Silver batch-ledger rows with the rows removed in Silver."""
    return batch_ledger.select(
        *B, "bronze_row_count", "duplicate_rows_removed", "invalid_rows_removed", "silver_row_count",
        (F.col("bronze_row_count") - F.col("silver_row_count")).alias("rows_removed_in_silver"),
        "status",
    )


def reconcile_silver_count(batch_ledger: DataFrame, silver: DataFrame) -> DataFrame:
    """Per batch with a successful ledger row: the recorded Silver count (of its latest
    successful row) against the rows actually in Silver."""
    ok = batch_ledger.filter(F.col("status") == C.STATUS_SUCCESS)
    order = F.col("completed_ts") if "completed_ts" in batch_ledger.columns else F.lit(0)
    expected = ok.groupBy(*B).agg(F.max_by("silver_row_count", order).alias("expected_rows"))
    actual = silver.groupBy(*B).agg(F.count(F.lit(1)).alias("actual_rows"))
    return expected.join(actual, B, "left").select(
        *B, F.col("expected_rows").cast("bigint").alias("expected_rows"),
        F.coalesce("actual_rows", F.lit(0)).cast("bigint").alias("actual_rows"),
    ).withColumn("check_status", _status(F.col("expected_rows") == F.col("actual_rows")))


def silver_domain_checks(silver: DataFrame) -> DataFrame:
    """Per batch: rows breaking domain rules (all zero for correct Silver)."""
    return silver.groupBy(*B).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_transaction_id"),
        F.count_if(F.col("transaction_timestamp").isNull()).alias("null_timestamp"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("amount") < 0).alias("negative_amount"),
        F.count_if(~F.coalesce(F.col("fraud_label").isin("Fraud", "Legitimate"), F.lit(False)))
        .alias("invalid_label"),
        F.count_if(~F.coalesce(F.col("review_priority").isin(*C.PRIORITIES), F.lit(False)))
        .alias("invalid_priority"),
    )


def duplicate_transaction_ids(silver: DataFrame) -> DataFrame:
    """Ids occurring more than once across Silver (the same record in several files)."""
    per_batch = silver.groupBy("transaction_id", *B).agg(F.count(F.lit(1)).alias("_n"))
    return per_batch.groupBy("transaction_id").agg(
        F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("batch_count"),
    ).filter(F.col("occurrences") > 1)


def priority_label_distribution(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*B, "review_priority", "fraud_label").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.round(F.sum("amount"), 2).cast("decimal(28,2)").alias("transaction_amount"),
    )


def published_batch_profile(raw: DataFrame) -> DataFrame:
    """Per published batch: rows, total amount, first and last transaction time. A batch
    with no rows is absent, which blocks the Gold refresh."""
    return raw.groupBy(*B).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.min("transaction_timestamp").alias("first_transaction_time"),
        F.max("transaction_timestamp").alias("last_transaction_time"),
    )


def reconcile_published(silver: DataFrame, raw: DataFrame) -> DataFrame:
    """Per batch in Silver or RAW: both row counts (0 when absent), and whether both hold the
    same rows. Sums of row hashes are compared besides the counts, so that a changed row shows
    without joining the tables row by row."""
    columns = sorted(set(silver.columns) & set(raw.columns))

    def measured(table: DataFrame, name: str) -> DataFrame:
        hashes = F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))
        return table.groupBy(*B).agg(F.count(F.lit(1)).alias(f"{name}_rows"), hashes.alias(f"_{name}"))

    return measured(silver, "silver").join(measured(raw, "raw"), B, "full").select(
        *B,
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        _status((F.col("silver_rows") == F.col("raw_rows")) & (F.col("_silver") == F.col("_raw"))).alias("check_status"),
    )


def reconcile_gold_totals(raw: DataFrame, daily: DataFrame) -> DataFrame:
    """RAW count and amount against the sums of the daily summary, in one aggregate over
    both inputs (no join)."""
    both = raw.select(
        F.lit(True).alias("_raw"), F.lit(1).cast("bigint").alias("_n"),
        F.col("amount").cast("decimal(28,2)").alias("_a"),
    ).unionByName(daily.select(
        F.lit(False).alias("_raw"), F.col("transaction_count").cast("bigint").alias("_n"),
        F.col("transaction_amount").cast("decimal(28,2)").alias("_a"),
    ))
    tot = both.agg(
        F.sum(F.when(F.col("_raw"), F.col("_n")).otherwise(0)).alias("raw_count"),
        F.sum(F.when(F.col("_raw"), F.col("_a"))).alias("raw_amount"),
        F.sum(F.when(~F.col("_raw"), F.col("_n")).otherwise(0)).alias("daily_count"),
        F.sum(F.when(~F.col("_raw"), F.col("_a"))).alias("daily_amount"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    out = tot.select(
        F.col("raw_count").cast("bigint").alias("raw_count"),
        F.round(F.coalesce("raw_amount", zero), 2).cast("decimal(28,2)").alias("raw_amount"),
        F.col("daily_count").cast("bigint").alias("daily_count"),
        F.round(F.coalesce("daily_amount", zero), 2).cast("decimal(28,2)").alias("daily_amount"),
    )
    return out.withColumn(
        "check_status",
        _status((F.col("raw_count") == F.col("daily_count")) & (F.col("raw_amount") == F.col("daily_amount"))),
    )


def quarantine_summary(flagged: DataFrame) -> DataFrame:
    """Per batch and validation reason: quarantined records, for watching senders' data
    quality."""
    return flagged.filter(F.col("validation_status") == "INVALID").groupBy(*B, "validation_reason").agg(
        F.count(F.lit(1)).alias("record_count"))


def risk_band_validation(published: DataFrame) -> DataFrame:
    """Per review score, also those without rows: how much historical fraud it holds, and which
    share of all rows (workload) and of all fraud lies at this score or above.

    The label never feeds the score, so this shows in retrospect what the rules would have caught."""
    most = (C.WEIGHT_RAPID_REPEAT + C.WEIGHT_REPEATED_PATTERN + C.WEIGHT_EXTREME_AMOUNT + C.WEIGHT_OUTLIER
            + C.WEIGHT_CONTEXT)
    found = published.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("fraud_label") == "Fraud").alias("_fraud"))
    scores = published.sparkSession.range(most + 1).select(F.col("id").cast("int").alias("review_score"))
    # One row per score from here on.
    above = Window.partitionBy(F.lit(0)).orderBy(F.desc("review_score"))
    everything = Window.partitionBy(F.lit(0))

    def share(name: str) -> F.Column:
        return F.lit(100.0) * F.sum(name).over(above) / F.nullif(F.sum(name).over(everything), F.lit(0))

    counted = scores.join(found, "review_score", "left").fillna(0, ["_n", "_fraud"])
    return counted.select(
        "review_score", priority_from_score(F.col("review_score")).alias("review_priority"),
        F.col("_n").alias("transaction_count"), F.col("_fraud").alias("historical_fraud_count"),
        (F.lit(100.0) * F.col("_fraud") / F.nullif(F.col("_n"), F.lit(0))).alias("historical_fraud_percentage"),
        share("_n").alias("workload_percentage"), share("_fraud").alias("fraud_captured_percentage"),
    )
