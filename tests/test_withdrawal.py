"""A file is taken out of every layer, and loaded again."""

import os

from pyspark.sql import functions as F

from txnrisk.plans.runner import IntakeJob
from txnrisk.session import new_run_dir
from txnrisk.sinks.tables import Warehouse
from txnrisk.sources.tables import LandingInputs


def test_withdrawn_file_leaves_every_layer_and_loads_again(spark, data_dir, monkeypatch):
    inputs = LandingInputs.load(spark, os.path.join(data_dir, "sf0.001"))
    job = IntakeJob(spark, inputs, Warehouse(new_run_dir(spark, "test-withdrawal")))
    outcome = {r.object_key: r for r in job.run().collect()}
    key = max((k for k, r in outcome.items() if r.outcome == "LOADED"), key=lambda k: outcome[k].silver_rows)
    before, gold = job.table_counts(), job.warehouse.gold("FRAUD_DAILY_SUMMARY")
    daily = sorted(map(tuple, spark.read.parquet(gold).collect()))
    events = job.file_events().count()

    job.withdraw("landing/never-loaded.csv")
    assert job.table_counts() == before and job.file_events().count() == events

    # The first attempt stops before Gold; the second completes it.
    with monkeypatch.context() as stopped:
        stopped.setattr(IntakeJob, "gold_is_current", lambda _: True)
        job.withdraw(key)
    job.withdraw(key)
    after = job.table_counts()
    assert after["BRONZE"] == before["BRONZE"] - outcome[key].bronze_rows
    assert after["SILVER"] == before["SILVER"] - outcome[key].silver_rows
    assert len({n for t, n in after.items() if t not in ("BRONZE", "QUARANTINE")}) == 1
    assert job.file_events().count() == events + 1
    assert job.layer("raw").filter(F.col("source_file") == os.path.basename(key)).count() == 0

    again = {r.object_key: r.outcome for r in IntakeJob(spark, inputs, job.warehouse).run().collect()}
    assert [k for k, o in again.items() if o not in ("SEEN", "ALREADY_LOADED")] == [key] and again[key] == "LOADED"
    assert job.table_counts() == before
    assert sorted(map(tuple, spark.read.parquet(gold).collect())) == daily
