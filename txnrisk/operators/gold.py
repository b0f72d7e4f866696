"""Gold objects over all published (RAW) rows: the daily summary, the amount-bucket
summary, the risk-time cube and the analyst review queue, plus the small reports read
from them. The three summaries are plain partial-then-final aggregates; their outputs
have at most one row per date, bucket or category cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import config as C

QUEUE_RENAMES: tuple[tuple[str, str], ...] = (
    ("transaction_id", "review_transaction_id"),
    ("transaction_timestamp", "transaction_time"),
    ("amount", "transaction_amount"),
    ("amount_bucket", "amount_range"),
    ("time_of_day", "time_segment"),
    ("time_band", "time_window"),
    ("rapid_repeat_flag", "rapid_repeat_indicator"),
    ("repeated_anonymized_pattern_flag", "repeated_pattern_indicator"),
    ("amount_outlier_flag", "amount_outlier_indicator"),
    ("amount_z_score", "amount_deviation_score"),
    ("amount_percentile", "amount_percentile_rank"),
    ("review_score", "review_score"),
    ("review_priority", "review_priority"),
    ("risk_reason", "review_reason"),
)
QUEUE_COLUMNS: tuple[str, ...] = tuple(new for _, new in QUEUE_RENAMES)


def _amount_measures() -> list:
    return [
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("transaction_amount"),
        F.avg("amount").alias("average_transaction_amount"),
    ]


def _count_priority(p: str):
    return F.count_if(F.col("review_priority") == p).alias(f"{p.lower()}_review_priority_count")


def fraud_daily_summary(raw: DataFrame) -> DataFrame:
    """Per transaction date: volume, amounts, historical fraud share, priority mix, rapid
    repeats. Late rows count under their own date."""
    fraud = F.count_if(F.col("fraud_label") == "Fraud")
    return raw.groupBy("transaction_date").agg(
        *_amount_measures(),
        F.min("amount").alias("minimum_transaction_amount"),
        F.max("amount").alias("maximum_transaction_amount"),
        fraud.alias("historical_fraud_count"),
        F.count_if(F.col("fraud_label") == "Legitimate").alias("historical_legitimate_count"),
        F.round(F.lit(100.0) * fraud / F.nullif(F.count(F.lit(1)), F.lit(0)), 2)
        .alias("historical_fraud_percentage"),
        *[_count_priority(p) for p in C.PRIORITIES],
        F.count_if(F.col("rapid_repeat_flag")).alias("rapid_repeat_count"),
    )


def amount_bucket_summary(raw: DataFrame) -> DataFrame:
    """Per amount bucket present: volume, amounts, historical fraud, priority counts,
    rapid repeats."""
    return raw.groupBy(F.col("amount_bucket").alias("amount_range")).agg(
        *_amount_measures(),
        F.count_if(F.col("fraud_label") == "Fraud").alias("historical_fraud_count"),
        *[_count_priority(p) for p in C.PRIORITIES],
        F.count_if(F.col("rapid_repeat_flag")).alias("rapid_repeat_count"),
    )


def risk_time_dashboard(raw: DataFrame) -> DataFrame:
    """Cube cells of time of day, business-hours band, amount bucket and priority."""
    return raw.groupBy(
        F.col("time_of_day").alias("time_segment"),
        F.col("time_band").alias("time_window"),
        F.col("amount_bucket").alias("amount_range"),
        "review_priority",
    ).agg(
        *_amount_measures(),
        F.count_if(F.col("rapid_repeat_flag")).alias("rapid_repeat_count"),
        F.count_if(F.col("repeated_anonymized_pattern_flag")).alias("repeated_pattern_count"),
        F.count_if(F.col("fraud_label") == "Fraud").alias("historical_fraud_count"),
        F.avg("amount_z_score").alias("average_amount_z_score"),
        F.avg("amount_percentile").alias("average_amount_percentile"),
    )


def analyst_review_queue(raw: DataFrame) -> DataFrame:
    """Every published transaction with business column names; a projection (a view),
    unfiltered and unordered, without batch or lineage columns."""
    return raw.select(*[F.col(old).alias(new) for old, new in QUEUE_RENAMES])


def gold_object_counts(raw: DataFrame, daily: DataFrame, buckets: DataFrame, risk_time: DataFrame,
                       queue: DataFrame) -> DataFrame:
    """Row count of RAW and of each Gold object, one row each."""
    parts = [
        (C.RAW_OBJECT, raw), (C.GOLD_DAILY, daily), (C.GOLD_BUCKETS, buckets),
        (C.GOLD_RISK_TIME, risk_time), (C.GOLD_QUEUE, queue),
    ]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("gold_object"), "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out


def data_freshness(dated: DataFrame) -> DataFrame:
    """Latest transaction date of the daily summary or of the rows behind it; null when empty."""
    return dated.agg(F.max("transaction_date").alias("latest_transaction_date"))


def time_segment_comparison(risk_time: DataFrame) -> DataFrame:
    """Segments and bands by volume and amount, over all priorities and per priority.
    Averages are recomputed from the summed amount and count, never averaged."""
    out = None
    for dim in ("time_segment", "time_window"):
        for by_priority in (False, True):
            keys = [F.col(dim).alias("dimension_value")]
            prio = F.col("review_priority") if by_priority else F.lit(None).cast("string")
            g = risk_time.groupBy(*keys, prio.alias("review_priority")).agg(
                F.sum("transaction_count").alias("transaction_count"),
                F.sum("transaction_amount").cast("decimal(28,2)").alias("transaction_amount"),
            )
            g = g.select(
                F.lit(dim).alias("dimension"), "dimension_value", "review_priority",
                "transaction_count", "transaction_amount",
                F.round(F.col("transaction_amount") / F.col("transaction_count"), 6)
                .cast("decimal(22,6)").alias("average_transaction_amount"),
            )
            out = g if out is None else out.unionByName(g)
    return out


def daily_trend(daily: DataFrame, last_n: int | None = None) -> DataFrame:
    """Date, count, amount, average amount and fraud percentage in date order; with
    `last_n`, only the latest n dates."""
    cols = ["transaction_date", "transaction_count", "transaction_amount", "average_transaction_amount",
            "historical_fraud_percentage"]
    df = daily.select(*cols)
    if last_n is not None:
        df = df.orderBy(F.col("transaction_date").desc()).limit(last_n)
    return df.orderBy("transaction_date")


def rank_amount_ranges(buckets: DataFrame) -> DataFrame:
    """Buckets ranked by High count, then count (both descending), then name."""
    order = [F.col("high_review_priority_count").desc(), F.col("transaction_count").desc(),
             F.col("amount_range").asc()]
    # The summary has one row per bucket (at most five), so one ordered window is bounded.
    return buckets.select(
        "amount_range", "high_review_priority_count", "transaction_count", "transaction_amount",
        F.row_number().over(Window.orderBy(*order)).alias("position"),
    )


def top_risk_time_cells(risk_time: DataFrame, n: int = 100) -> DataFrame:
    """The `n` cells with most transactions, ties by the four category columns."""
    order = [F.col("transaction_count").desc(), "time_segment", "time_window", "amount_range",
             "review_priority"]
    top = risk_time.orderBy(*order).limit(n)
    return top.select(
        "time_segment", "time_window", "amount_range", "review_priority", "transaction_count",
        "transaction_amount", F.row_number().over(Window.orderBy(*order)).alias("position"),
    )


# DuckDB SQL over the published rows (a `raw_transactions` view): the daily summary.
FRAUD_DAILY_SUMMARY_SQL = """
SELECT transaction_date,
       count(*) AS transaction_count,
       sum(amount) AS transaction_amount,
       round(avg(CAST(amount AS DOUBLE)), 6) AS average_transaction_amount,
       min(amount) AS minimum_transaction_amount,
       max(amount) AS maximum_transaction_amount,
       count(*) FILTER (WHERE fraud_label = 'Fraud') AS historical_fraud_count,
       count(*) FILTER (WHERE fraud_label = 'Legitimate') AS historical_legitimate_count,
       round(100.0 * count(*) FILTER (WHERE fraud_label = 'Fraud') / count(*), 2) AS historical_fraud_percentage,
       count(*) FILTER (WHERE review_priority = 'High') AS high_review_priority_count,
       count(*) FILTER (WHERE review_priority = 'Medium') AS medium_review_priority_count,
       count(*) FILTER (WHERE review_priority = 'Low') AS low_review_priority_count,
       count(*) FILTER (WHERE rapid_repeat_flag) AS rapid_repeat_count
FROM raw_transactions
GROUP BY transaction_date
"""

# DuckDB SQL over `raw_transactions`: the amount-bucket summary.
AMOUNT_BUCKET_SUMMARY_SQL = """
SELECT amount_bucket AS amount_range,
       count(*) AS transaction_count,
       sum(amount) AS transaction_amount,
       round(avg(CAST(amount AS DOUBLE)), 6) AS average_transaction_amount,
       count(*) FILTER (WHERE fraud_label = 'Fraud') AS historical_fraud_count,
       count(*) FILTER (WHERE review_priority = 'High') AS high_review_priority_count,
       count(*) FILTER (WHERE review_priority = 'Medium') AS medium_review_priority_count,
       count(*) FILTER (WHERE review_priority = 'Low') AS low_review_priority_count,
       count(*) FILTER (WHERE rapid_repeat_flag) AS rapid_repeat_count
FROM raw_transactions
GROUP BY amount_bucket
"""

# DuckDB SQL over `raw_transactions`: the risk-time cube.
RISK_TIME_DASHBOARD_SQL = """
SELECT time_of_day AS time_segment, time_band AS time_window, amount_bucket AS amount_range, review_priority,
       count(*) AS transaction_count,
       sum(amount) AS transaction_amount,
       round(avg(CAST(amount AS DOUBLE)), 6) AS average_transaction_amount,
       count(*) FILTER (WHERE rapid_repeat_flag) AS rapid_repeat_count,
       count(*) FILTER (WHERE repeated_anonymized_pattern_flag) AS repeated_pattern_count,
       count(*) FILTER (WHERE fraud_label = 'Fraud') AS historical_fraud_count,
       avg(amount_z_score) AS average_amount_z_score,
       avg(amount_percentile) AS average_amount_percentile
FROM raw_transactions
GROUP BY ALL
"""
