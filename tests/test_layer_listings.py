"""Listing the files of a layer again and again takes long."""

import os

from txnrisk.plans.runner import IntakeJob
from txnrisk.session import new_run_dir
from txnrisk.sinks import tables as T
from txnrisk.sources.tables import LandingInputs


def test_layers_are_listed_once_for_a_refresh_and_for_counts(spark, data_dir, monkeypatch):
    inputs = LandingInputs.load(spark, os.path.join(data_dir, "sf0.001"))
    job = IntakeJob(spark, inputs, T.Warehouse(new_run_dir(spark, "test-listings")))
    decided = job.decide()
    job.load_bronze(decided)
    job.build_silver()
    job.publish()
    newest, wh, listed = job.newest_batch(decided), job.warehouse, []
    reader = type(spark.read)
    read = reader.parquet
    monkeypatch.setattr(reader, "parquet", lambda self, *paths, **options: listed.extend(paths) or read(self, *paths, **options))
    assert job.refresh_gold(newest) is not None
    assert listed.count(wh.raw) == 1
    listed.clear()
    counts = job.table_counts()
    assert [listed.count(p) for p in (wh.bronze, wh.silver, wh.quarantine, wh.raw)] == [1, 1, 1, 1]
    assert counts["RAW"] == counts["ANALYST_REVIEW_QUEUE"] == counts["FRAUD_DAILY_SUMMARY"] > 0
