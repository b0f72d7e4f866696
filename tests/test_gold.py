"""Gold summaries against DuckDB over the same published rows, and the approximate
percentile against the exact one."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.operators import approx, gold
from txnrisk.plans.flow import IntakeFlow
from txnrisk.sources.tables import LandingInputs

CASES = [
    ("fraud_daily_summary", gold.fraud_daily_summary, gold.FRAUD_DAILY_SUMMARY_SQL, ["transaction_date"]),
    ("amount_bucket_summary", gold.amount_bucket_summary, gold.AMOUNT_BUCKET_SUMMARY_SQL, ["amount_range"]),
    ("risk_time_dashboard", gold.risk_time_dashboard, gold.RISK_TIME_DASHBOARD_SQL,
     ["time_segment", "time_window", "amount_range", "review_priority"]),
]


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    return IntakeFlow(LandingInputs.load(spark, os.path.join(data_dir, "sf0.01"))).silver


@pytest.mark.parametrize("name,func,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_gold_matches_duckdb(silver, name, func, sql, keys):
    con = duckdb.connect()
    files = ", ".join(f"'{p.replace('file://', '').replace('file:', '')}'" for p in silver.inputFiles())
    con.execute(f"CREATE VIEW raw_transactions AS SELECT * FROM read_parquet([{files}])")
    want = con.execute(sql).df().sort_values(keys).reset_index(drop=True)
    got = func(silver).toPandas().sort_values(keys).reset_index(drop=True)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want) > 0
    for c in got.columns:
        if c in keys:
            assert [str(v) for v in got[c]] == [str(v)[:10] if "date" in c else str(v) for v in want[c]]
        else:
            a = got[c].astype(float).to_numpy()
            b = want[c].astype(float).to_numpy()
            assert np.allclose(a, b, rtol=0, atol=1e-6, equal_nan=True), c


def test_approx_percentile_within_bound(silver):
    b = list(C.BATCH_KEY)
    est = approx.approx_amount_percentile(silver)
    joined = silver.select(*b, "transaction_id", "amount", "amount_percentile").join(est, [*b, "transaction_id"])
    assert joined.count() == silver.count()
    worst = joined.agg(F.max(F.abs(F.col("approx_percentile") - F.col("amount_percentile")))).first()[0]
    assert worst <= 0.01
    spread = joined.groupBy(*b, "amount").agg(F.countDistinct("approx_percentile").alias("n"))
    assert spread.filter("n > 1").count() == 0
    assert joined.filter((F.col("approx_percentile") < 0) | (F.col("approx_percentile") > 1)).count() == 0
