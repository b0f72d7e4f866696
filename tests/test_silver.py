"""Silver transform on hand-built batches, against the documented examples and against
plain per-batch windows (the brute-force form of every distributed feature)."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.operators import silver as S
from txnrisk.plans.flow import IntakeFlow
from txnrisk.sources.tables import LandingInputs

from helpers import bronze_rows


def by_time(df):
    return [r.asDict() for r in df.orderBy("time", "transaction_id").collect()]


def test_percentile_ties_share_rank(spark):
    df = bronze_rows(spark, [{"time": float(i), "amount": a} for i, a in enumerate([1.0, 1.0, 2.0, 3.0])])
    out = S.silver_transactions(df).orderBy("amount").select("amount_percentile").collect()
    assert [r[0] for r in out] == [0.0, 0.0, 0.666667, 1.0]


def test_z_score_and_outlier(spark):
    rows = [{"time": float(i * 1000), "amount": 10.0} for i in range(10)] + [{"time": 99999.0, "amount": 1000.0}]
    out = S.silver_transactions(bronze_rows(spark, rows))
    top = out.filter(F.col("amount") == 1000).first()
    assert top.amount_z_score == pytest.approx(3.015113)
    assert top.amount_outlier_flag is True
    assert out.filter(F.col("amount") == 10).first().amount_outlier_flag is False


def test_z_score_uses_the_unrounded_mean(spark):
    rows = [{"time": float(i * 1000), "amount": a} for i, a in enumerate([1.00, 1.01, 1.01])]
    out = S.silver_transactions(bronze_rows(spark, rows)).orderBy("amount")
    assert [r.amount_z_score for r in out.collect()] == pytest.approx([-1.154701, 0.57735, 0.57735])


def test_single_row_batch(spark):
    out = S.silver_transactions(bronze_rows(spark, [{"time": 5.0, "amount": 5.0}])).first()
    assert out.amount_percentile == 0.0
    assert out.amount_z_score is None
    assert out.amount_outlier_flag is False


def test_repeat_flags_example(spark):
    times = [36000, 36010, 36021, 36321, 36622]
    rows = [{"time": float(t), "amount": 42.0, "feature_seed": 7} for t in times]
    out = by_time(S.silver_transactions(bronze_rows(spark, rows)))
    assert [r["rapid_repeat_flag"] for r in out] == [False, True, False, False, False]
    assert [r["repeated_anonymized_pattern_flag"] for r in out] == [False, True, True, True, False]


def test_rapid_repeat_broken_by_other_amount(spark):
    rows = [
        {"time": 100.0, "amount": 20.0, "feature_seed": 1},
        {"time": 103.0, "amount": 99.0, "feature_seed": 2},
        {"time": 105.0, "amount": 20.0, "feature_seed": 3},
    ]
    out = by_time(S.silver_transactions(bronze_rows(spark, rows)))
    assert [r["rapid_repeat_flag"] for r in out] == [False, False, False]


def test_rapid_repeat_across_bucket_edge(spark):
    # 59 s and 61 s fall in different one-minute buckets; the repeat must still be seen.
    rows = [{"time": 59.0, "amount": 20.0, "feature_seed": 1}, {"time": 61.0, "amount": 20.0, "feature_seed": 2}]
    out = by_time(S.silver_transactions(bronze_rows(spark, rows)))
    assert [r["rapid_repeat_flag"] for r in out] == [False, True]


def test_validation_reasons_and_dedupe(spark):
    rows = [
        {"time": 1.0, "amount": 5.0},
        {"time": 1.0, "amount": 5.0},  # exact repeat of the line above
        {"time": 2.0, "amount": None},
        {"time": 3.0, "amount": -1.0},
        {"time": 4.0, "amount": 5.0, "class": 2},
        {"time": -4.5, "amount": 5.0, "class": None},
    ]
    rows[1]["feature_seed"] = 0
    df = bronze_rows(spark, rows)
    verdicts = S.validation_verdicts(df)
    reasons = sorted(r.validation_reason for r in verdicts.collect())
    assert reasons == sorted([
        "VALID", "NULL_VALUE_PRESENT; NEGATIVE_AMOUNT", "NEGATIVE_AMOUNT", "INVALID_CLASS_VALUE",
        "NULL_VALUE_PRESENT; INVALID_CLASS_VALUE",
    ])
    ledger = S.silver_batch_ledger(df).first()
    assert (ledger.bronze_row_count, ledger.duplicate_rows_removed, ledger.invalid_rows_removed,
            ledger.silver_row_count) == (6, 1, 4, 1)


def test_record_hash_text(spark):
    row = {"time": 1.0, "amount": 10000000.0, "class": 1}
    for f in C.FEATURE_COLUMNS:
        row[f] = 0.0001
    df = bronze_rows(spark, [row])
    text = df.select(S.X.source_json().alias("j")).first().j
    assert text.startswith('{"Time":1.0,"V1":1.0E-4,')
    assert text.endswith('"Amount":1.0E7,"Class":1}')


def test_time_features_and_buckets(spark):
    rows = [
        {"time": 17 * 3600 + 5.9, "amount": 9.99},
        {"time": -1.5, "amount": 500.0},
        {"time": 9 * 3600.0, "amount": 10.0},
    ]
    out = {r.amount_bucket: r for r in S.silver_transactions(bronze_rows(spark, rows)).collect()}
    assert out["Very Low"].time_of_day == "Evening" and out["Very Low"].time_band == "Business Hours"
    assert str(out["Very High"].transaction_date) == "2026-07-31"
    assert out["Very High"].time_of_day == "Night"
    assert out["Low"].time_band == "Business Hours"


def test_features_match_plain_windows(spark, data_dir):
    flow = IntakeFlow(LandingInputs.load(spark, os.path.join(data_dir, "sf0.01")))
    silver = S.pattern_key(flow.silver)
    b = list(C.BATCH_KEY)
    wb = Window.partitionBy(*b)
    order = Window.partitionBy(*b).orderBy("time", "transaction_id")
    brute = (
        silver.withColumn("p2", F.round(F.percent_rank().over(Window.partitionBy(*b).orderBy("amount")), 6))
        .withColumn("z2", F.round((F.col("amount") - F.avg(F.col("amount").cast("double")).over(wb)).cast("double")
                                  / F.nullif(F.stddev_samp("amount").over(wb), F.lit(0.0)), 6))
        .withColumn("pt", F.lag("time").over(order)).withColumn("pa", F.lag("amount").over(order))
        .withColumn("r2", F.coalesce(F.col("pt").isNotNull() & (F.col("time") - F.col("pt") <= 10)
                                     & (F.col("pa") == F.col("amount")), F.lit(False)))
        .withColumn("c2", F.count(F.lit(1)).over(
            Window.partitionBy(*b, "pattern_key").orderBy("time").rangeBetween(-300, 0)))
    )
    bad = brute.filter(
        ~F.col("p2").eqNullSafe(F.col("amount_percentile")) | ~F.col("z2").eqNullSafe(F.col("amount_z_score"))
        | (F.col("r2") != F.col("rapid_repeat_flag")) | ((F.col("c2") > 1) != F.col("repeated_anonymized_pattern_flag"))
    )
    assert brute.filter("rapid_repeat_flag").count() > 0
    assert bad.count() == 0


def test_hot_second_matches_plain_windows(spark):
    # A burst of 600 rows in one second (split across id-prefix segments), neighbours within
    # and beyond the repeat window, and rows either side of a bucket edge.
    rows = []
    for i in range(600):
        rows.append({"time": 1000.0, "amount": [5.0, 5.0, 7.0][i % 3], "feature_seed": i})
    for t, a in [(995.0, 5.0), (1010.0, 7.0), (1011.0, 7.0), (1079.0, 9.0), (1081.0, 9.0), (1300.0, 9.0)]:
        rows.append({"time": t, "amount": a, "feature_seed": 1})
    silver = S.pattern_key(S.silver_transactions(bronze_rows(spark, rows)))
    order = Window.partitionBy("batch_id", "source_file").orderBy("time", "transaction_id")
    brute = (
        silver.withColumn("pt", F.lag("time").over(order)).withColumn("pa", F.lag("amount").over(order))
        .withColumn("r2", F.coalesce(F.col("pt").isNotNull() & (F.col("time") - F.col("pt") <= 10)
                                     & (F.col("pa") == F.col("amount")), F.lit(False)))
        .withColumn("c2", F.count(F.lit(1)).over(
            Window.partitionBy("batch_id", "source_file", "pattern_key").orderBy("time").rangeBetween(-300, 0)))
    )
    assert brute.count() == silver.count()
    bad = brute.filter((F.col("r2") != F.col("rapid_repeat_flag"))
                       | ((F.col("c2") > 1) != F.col("repeated_anonymized_pattern_flag")))
    assert brute.filter("rapid_repeat_flag").count() > 100
    assert bad.count() == 0


def test_quarantine_summary_counts_reasons(spark):
    from txnrisk.operators.quality import quarantine_summary

    rows = [{"time": 1.0, "amount": -2.0}, {"time": 2.0, "amount": -3.0}, {"time": 3.0, "amount": 4.0, "class": 5}]
    out = {r.validation_reason: r.record_count for r in
           quarantine_summary(S.flagged_records(bronze_rows(spark, rows))).collect()}
    assert out == {"NEGATIVE_AMOUNT": 2, "INVALID_CLASS_VALUE": 1}


def test_hashes_are_shuffled_as_bytes(spark):
    """As hex text they would be twice as long, in every exchange of the scoring."""
    def shuffled(node):
        below = [node.children().apply(i) for i in range(node.children().size())]
        own = [node.output().apply(i) for i in range(node.output().size())] if node.nodeName() == "Exchange" else []
        return [(a.name(), a.dataType().simpleString()) for a in own] + [c for child in below for c in shuffled(child)]

    silver = S.silver_transactions(bronze_rows(spark, [{"amount": 5.0, "time": 1.0, "class": 0}]))
    columns = shuffled(silver._jdf.queryExecution().executedPlan().initialPlan())
    hashes = {kind for name, kind in columns if name in ("record_hash", "transaction_id", "pattern_key")}
    assert hashes == {"binary"}
    row = silver.first()
    assert row.transaction_id == "txn_" + row.record_hash and len(row.record_hash) == 64


def test_batch_ledger_from_written_records(spark):
    """Rows made up for the test: a repeated one, an invalid one and a second file."""
    rows = [{"amount": 1.0, "time": 1.0, "feature_seed": 1}] * 2 + [{"amount": -1.0, "time": 1.0}, {"amount": 2.0, "time": 1.0, "source_file": "g.csv"}]
    bronze = bronze_rows(spark, rows)
    ledger = S.silver_batch_ledger(bronze, S.flagged_records(bronze))
    assert sorted(ledger.collect()) == sorted(S.silver_batch_ledger(bronze).collect())
    counts = {r.source_file: (r.bronze_row_count, r.duplicate_rows_removed, r.invalid_rows_removed, r.silver_row_count) for r in ledger.collect()}
    assert counts == {"f.csv": (3, 1, 1, 1), "g.csv": (1, 0, 0, 1)}
