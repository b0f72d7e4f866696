"""Review-queue, Gold and quality reports on a few made-up transactions with expected values.

Transaction t1 is kept in two batches; t3 and t4 tie in every value but the id."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions import expressions as X
from txnrisk.operators import gold, quality
from txnrisk.operators import queue as q
from txnrisk.operators import silver as S

from helpers import bronze_rows

ROWS = [
    ("b1", "a.csv", "t1", "2026-08-02 08:00:00", "600.00", "High", "Morning", "Business Hours", True, 0.9, 5, "High", "Fraud"),
    ("b1", "a.csv", "t2", "2026-08-02 09:00:00", "600.00", "High", "Morning", "Business Hours", False, 0.9, 5, "High", "Legitimate"),
    ("b1", "a.csv", "t3", "2026-08-03 23:00:00", "20.00", "Low", "Night", "Off Hours", False, 0.5, 2, "Medium", "Legitimate"),
    ("b1", "a.csv", "t4", "2026-08-03 23:00:00", "20.00", "Low", "Night", "Off Hours", False, 0.5, 2, "Medium", "Legitimate"),
    ("b2", "b.csv", "t1", "2026-08-02 08:00:00", "600.00", "High", "Morning", "Business Hours", True, 0.9, 5, "High", "Fraud"),
    ("b2", "b.csv", "t5", "2026-08-04 12:00:00", "0.00", "Zero", "Afternoon", "Business Hours", False, 0.0, 0, "Low", "Legitimate"),
]


@pytest.fixture(scope="module")
def raw(spark):
    df = spark.createDataFrame(ROWS, "batch_id string, source_file string, transaction_id string, ts string, a string, "
                               "amount_bucket string, time_of_day string, time_band string, rapid_repeat_flag boolean, "
                               "amount_percentile double, review_score int, review_priority string, fraud_label string")
    return df.select(
        "*", F.col("ts").cast("timestamp_ntz").alias("transaction_timestamp"), F.to_date("ts").alias("transaction_date"),
        F.col("a").cast("decimal(18,2)").alias("amount"), F.lit(False).alias("repeated_anonymized_pattern_flag"),
        F.lit(False).alias("amount_outlier_flag"), F.lit(0.0).alias("amount_z_score"), F.lit("reason").alias("risk_reason"),
    ).drop("ts", "a")


@pytest.fixture(scope="module")
def queue(raw):
    return gold.analyst_review_queue(raw)


@pytest.fixture(scope="module")
def matches(queue):
    """One saved filter that all six rows meet."""
    return queue.withColumn("request_id", F.lit(1)).withColumn("rows_wanted", F.lit(25))


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame([(1,), (2,)], "request_id int")


def ids(df):
    return [r.review_transaction_id for r in df.orderBy("position").collect()]


def table(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_queue_is_every_published_row_under_business_names(queue):
    assert tuple(queue.columns) == gold.QUEUE_COLUMNS
    assert sorted(r.review_transaction_id for r in queue.collect()) == ["t1", "t1", "t2", "t3", "t4", "t5"]


def test_normalized_queue_fills_missing_amounts(queue):
    gaps = queue.withColumn("transaction_amount", F.when(F.col("review_transaction_id") != "t2", F.col("transaction_amount")))
    got = table(q.normalize_queue(gaps), "review_transaction_id", "transaction_amount", "rapid_repeat_indicator", "transaction_date")
    assert ("t2", D("0.00"), 0, date(2026, 8, 2)) in got and ("t1", D("600.00"), 1, date(2026, 8, 2)) in got


@pytest.mark.parametrize(("conditions", "expected"), [
    ({}, {"t1", "t2", "t3", "t4", "t5"}),
    ({"priorities": [" high ", None]}, {"t1", "t2"}),
    ({"segments": ["NIGHT"], "search": " T[34] "}, {"t3", "t4"}),
    ({"date_from": date(2026, 8, 3), "date_to": date(2026, 8, 3)}, {"t3", "t4"}),
    ({"amount_min": 20.0, "amount_max": 20.0}, {"t3", "t4"}),
    ({"priorities": ["unknown"]}, set()),
])
def test_filter_queue(queue, conditions, expected):
    assert {r.review_transaction_id for r in q.filter_queue(queue, **conditions).collect()} == expected


def test_saved_filter_summaries(matches, requests):
    matches = q.cells_of_matches(matches)
    assert table(q.queue_kpis(matches, requests), "*") == {(1, 6, D("1840.00"), 3, 2, 2), (2, 0, D("0.00"), 0, 0, 0)}
    assert table(q.priority_snapshot(matches, requests), "*") == {
        (1, "High", 3, D("1800.00")), (1, "Medium", 2, D("40.00")), (1, "Low", 1, D("0.00")),
        *((2, p, 0, D("0.00")) for p in C.PRIORITIES)}
    assert table(q.daily_volume(matches), "*") == {
        (1, date(2026, 8, 2), 3, D("1800.00")), (1, date(2026, 8, 3), 2, D("40.00")), (1, date(2026, 8, 4), 1, D("0.00"))}
    assert table(q.priority_crosstab(matches), "time_segment", "high_count", "medium_count", "low_count") == {
        ("Morning", 3, 0, 0), ("Night", 0, 2, 0), ("Afternoon", 0, 0, 1)}
    mix = q.priority_mix(matches).where("dimension = 'time_window' and dimension_value = 'Business Hours'")
    assert table(mix, "review_priority", "transaction_count", "share") == {("High", 3, 0.75), ("Medium", 0, 0.0), ("Low", 1, 0.25)}


def test_top_questions(queue):
    assert ids(q.recent_high_priority(queue)) == ["t2", "t1", "t1"]
    assert ids(q.recent_high_priority(queue, n=1, segment="EARLY_MORNING")) == ["t2"]
    assert ids(q.recent_high_priority(queue, segment="Night")) == []
    assert ids(q.top_scored_in_segment(queue, "high", "EARLY_MORNING", 500.0)) == ["t2", "t1", "t1"]
    assert ids(q.top_scored_in_segment(queue, "high", "EARLY_MORNING", 600.0)) == []
    assert ids(q.largest_transactions(queue, n=4)) == ["t2", "t1", "t1", "t3"]


def test_queue_rows_of_batches(queue, raw):
    by_batch = q.queue_rows_for_batch(queue, raw)
    # Both queue rows of t1 belong to both of its batches.
    assert ids(q.top_batch_review_queue(by_batch).where("batch_id = 'b1'")) == ["t1", "t1", "t2", "t3", "t4"]
    assert ids(q.top_batch_review_queue(by_batch, n=2).where("batch_id = 'b2'")) == ["t1", "t1"]
    assert table(q.batch_priority_distribution(by_batch), "batch_id", "review_priority", "transaction_count", "transaction_amount") == {
        ("b1", "High", 3, D("1800.00")), ("b1", "Medium", 2, D("40.00")), ("b2", "High", 2, D("1200.00")), ("b2", "Low", 1, D("0.00"))}
    assert table(q.reconcile_queue(raw, by_batch), "batch_id", "raw_rows", "queue_rows", "check_status") == {
        ("b1", 4, 5, "FAIL"), ("b2", 2, 3, "FAIL")}
    alone = raw.where("batch_id = 'b1'")
    assert q.reconcile_queue(alone, q.queue_rows_for_batch(gold.analyst_review_queue(alone), alone)).first().check_status == "PASS"


def test_gold_reports(raw, queue):
    daily, buckets, cells = gold.fraud_daily_summary(raw), gold.amount_bucket_summary(raw), gold.risk_time_dashboard(raw)
    assert [(r.transaction_date.day, r.transaction_count, r.historical_fraud_percentage) for r in gold.daily_trend(daily).collect()] == [
        (2, 3, pytest.approx(66.67)), (3, 2, 0.0), (4, 1, 0.0)]
    assert [r.transaction_date.day for r in gold.daily_trend(daily, last_n=2).collect()] == [3, 4]
    assert gold.data_freshness(daily).first()[0] == date(2026, 8, 4)
    assert gold.data_freshness(daily.limit(0)).first()[0] is None
    assert table(gold.gold_object_counts(raw, daily, buckets, cells, queue), "*") == {
        (C.RAW_OBJECT, 6), (C.GOLD_DAILY, 3), (C.GOLD_BUCKETS, 3), (C.GOLD_RISK_TIME, 3), (C.GOLD_QUEUE, 6)}


def test_silver_checks(spark, raw):
    times = [datetime(2026, 10, d) for d in (1, 2)]
    ledger = spark.createDataFrame([
        ("b1", "a.csv", 9, 3, 1, 5, "SUCCESS", times[0]), ("b1", "a.csv", 8, 3, 1, 4, "SUCCESS", times[1]),
        ("b2", "b.csv", 3, 0, 0, 3, "SUCCESS", times[0]), ("b3", "c.csv", 1, 0, 0, 1, "SUCCESS", times[0]),
        ("b4", "d.csv", 1, 0, 0, 0, "FAILED", times[0]),
    ], "batch_id string, source_file string, bronze_row_count long, duplicate_rows_removed long, invalid_rows_removed long, "
       "silver_row_count long, status string, completed_ts timestamp")
    assert sorted(r.rows_removed_in_silver for r in quality.batch_audit_history(ledger).collect()) == [0, 0, 1, 4, 4]
    assert table(quality.reconcile_silver_count(ledger, raw), "batch_id", "expected_rows", "actual_rows", "check_status") == {
        ("b1", 4, 4, "PASS"), ("b2", 3, 2, "FAIL"), ("b3", 1, 0, "FAIL")}
    assert table(quality.duplicate_transaction_ids(raw), "*") == {("t1", 2, 2)}
    assert ("b1", "High", "Fraud", 1, D("600.00")) in table(
        quality.priority_label_distribution(raw), "batch_id", "review_priority", "fraud_label", "transaction_count", "transaction_amount")
    assert table(quality.published_batch_profile(raw).where("batch_id = 'b1'"), "*") == {
        ("b1", "a.csv", 4, D("1240.00"), datetime(2026, 8, 2, 8), datetime(2026, 8, 3, 23))}
    assert table(quality.reconcile_published(raw, raw.where("transaction_id <> 't5'")), "batch_id", "check_status") == {("b1", "PASS"), ("b2", "FAIL")}


def test_domain_checks_count_each_broken_rule(raw):
    columns = ("total_rows", "null_transaction_id", "null_timestamp", "null_amount", "negative_amount", "invalid_label", "invalid_priority")
    assert table(quality.silver_domain_checks(raw), *columns) == {(4, 0, 0, 0, 0, 0, 0), (2, 0, 0, 0, 0, 0, 0)}
    t5 = F.col("transaction_id") == "t5"
    broken = raw.withColumns({
        "amount": F.when(t5, F.lit(-1)).otherwise(F.col("amount")), "fraud_label": F.when(~t5, F.col("fraud_label")),
        "review_priority": F.when(t5, F.lit("Critical")).otherwise(F.col("review_priority"))})
    assert (2, 0, 0, 0, 1, 1, 1) in table(quality.silver_domain_checks(broken), *columns)


def test_quarantine_holds_each_invalid_record_once(spark):
    rows = [{"time": 1.0, "amount": 5.0}, {"time": 2.0, "amount": -1.0, "feature_seed": 1}, {"time": 2.0, "amount": -1.0, "feature_seed": 1},
            {"time": 3.0, "amount": 2.0, "class": 7}]
    got = S.quarantine_invalid_rows(S.flagged_records(bronze_rows(spark, rows)))
    assert sorted((r.time, r.amount, r.validation_reason) for r in got.collect()) == [
        (2.0, -1.0, C.REASON_NEGATIVE_AMOUNT), (3.0, 2.0, C.REASON_INVALID_CLASS)]


def test_packed_ids_are_shorter_and_come_back(spark):
    """Ids made up for the test: two of the usual form, the others not."""
    ids = ["txn_" + "0a" * 32, "txn_" + "ff" * 32, "txn_" + "0A" * 32, "a1", "", "é", "txn_" + "0a" * 32 + "\n", None]
    packed = X.packed_id(F.col("id"))
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", X.unpacked_id(packed).alias("back"), packed.alias("packed")).collect()
    assert [r.back for r in rows] == ids and len({r.packed for r in rows}) == len(ids)
    assert [len(r.packed) for r in rows[:2]] == [32, 32]
