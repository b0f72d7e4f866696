"""The intake job end to end on sf0.001: outcomes equal the lazy plan, RAW equals Silver,
Gold adds up, and a second run writes nothing."""

import os
from dataclasses import replace

from pyspark.sql import functions as F

from txnrisk.operators import quality
from txnrisk.plans import queries as Q
from txnrisk.plans.runner import IntakeJob
from txnrisk.session import new_run_dir
from txnrisk.sinks.tables import Warehouse
from txnrisk.sources.tables import LandingInputs


def test_run_then_rerun(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(new_run_dir(spark, "test-warehouse"))
    first = IntakeJob(spark, LandingInputs.load(spark, d), wh).run()
    got = {r.object_key: r.asDict() for r in first.collect()}
    want = {r.object_key: r.asDict() for r in Q.landing_outcomes(spark, d).collect()}
    assert got == want
    assert any(r["outcome"] == "LOADED" for r in got.values())

    silver = spark.read.parquet(wh.silver)
    raw = spark.read.parquet(wh.raw)
    assert quality.reconcile_published(silver, raw).filter(F.col("check_status") != "PASS").count() == 0
    daily = spark.read.parquet(wh.gold("FRAUD_DAILY_SUMMARY"))
    assert quality.reconcile_gold_totals(raw, daily).first().check_status == "PASS"
    counts = (spark.read.parquet(wh.bronze).count(), silver.count(), raw.count())

    second = IntakeJob(spark, LandingInputs.load(spark, d), wh)
    again = second.run().collect()
    assert all(r.outcome in ("SEEN", "ALREADY_LOADED") for r in again)
    assert sum(r.bronze_rows for r in again) == 0
    assert (spark.read.parquet(wh.bronze).count(), spark.read.parquet(wh.silver).count(),
            spark.read.parquet(wh.raw).count()) == counts
    assert {r.action for r in second.publish().collect()} == {"SKIPPED"}


def test_growing_listing_and_resume_end_as_one_run(spark, data_dir):
    """Half of the files, then all with a stop after Bronze, then a resume: the same tables and
    ledger events as one run over all files."""
    d = os.path.join(data_dir, "sf0.001")
    inputs = LandingInputs.load(spark, d)
    keys = [r.object_key for r in inputs.files.orderBy("last_modified", "object_key").collect()]
    early = inputs.files.filter(F.col("object_key").isin(keys[:len(keys) // 2]))

    def state(wh):
        rows = [spark.read.parquet(p).count() for p in (wh.bronze, wh.silver, wh.raw)]
        gold = spark.read.parquet(wh.gold("FRAUD_DAILY_SUMMARY"))
        events = [sorted(tuple(r) for r in spark.read.parquet(p).select("batch_id", "source_file_name", "status").distinct().collect())
                  for p in (wh.file_ledger, wh.silver_ledger)]
        return rows, quality.reconcile_gold_totals(spark.read.parquet(wh.raw), gold).first().check_status, events

    once, steps = (Warehouse(new_run_dir(spark, "test-warehouse")) for _ in range(2))
    IntakeJob(spark, inputs, once).run()
    IntakeJob(spark, replace(inputs, files=early), steps).run()
    stopped = IntakeJob(spark, inputs, steps)
    stopped.load_bronze(stopped.decide())
    IntakeJob(spark, inputs, steps).run()
    assert state(steps) == state(once)


def test_dedupe_loader_refuses_loaded_names(spark, data_dir):
    from datetime import timedelta

    from txnrisk import config as C
    from txnrisk.plans.dedupe_loader import run_dedupe_load

    d = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(new_run_dir(spark, "test-dedupe"))
    inputs = LandingInputs.load(spark, d)
    status = {r.source_file_name: r for r in run_dedupe_load(spark, inputs, wh, "run-1").collect()}
    bronze = spark.read.parquet(wh.bronze)
    n = bronze.count()
    assert n > 0 and n == bronze.dropDuplicates().count()
    loaded = [r for r in status.values() if r.status == "SUCCESS" and r.bronze_row_count is not None]
    assert loaded and all(r.bronze_row_count <= r.source_row_count for r in loaded)

    # The same object listed again under a new ETag: a new candidate whose name already succeeded.
    name = loaded[0].source_file_name
    key = loaded[0].source_s3_uri.split("s3://example-card-landing/", 1)[1]
    files = inputs.files.withColumn(
        "etag", F.when(F.col("object_key") == key, F.lit('"ffff0000ffff0000"')).otherwise(F.col("etag")))
    later = replace(C.DEFAULT_LANDING, run_clock=C.DEFAULT_LANDING.run_clock + timedelta(days=1))
    again = {r.source_file_name: r for r in run_dedupe_load(
        spark, LandingInputs(files, inputs.headers, inputs.rows, inputs.ledger, inputs.seen), wh, "run-2",
        later).collect()}
    assert spark.read.parquet(wh.bronze).count() == n
    assert again[name].status == "FAILED"
    assert "already loaded" in again[name].error_message


def test_weekly_runs_and_a_copy_in_a_later_week(spark, data_dir):
    """Weeks that end as one run would, with a renamed copy of a loaded file two weeks later; a
    repeated week adds nothing, and only pending batches are read."""
    from txnrisk.plans.runner import run_weeks
    from txnrisk.sinks import tables as T

    inputs = LandingInputs.load(spark, os.path.join(data_dir, "sf0.001"))
    accepted = Q.landing_outcomes(spark, os.path.join(data_dir, "sf0.001")).where("outcome = 'LOADED'").select("object_key")
    first = inputs.files.join(accepted, "object_key").orderBy("last_modified").limit(1)
    key, copy = first.first().object_key, "landing/copy.csv"
    later = first.withColumn("object_key", F.lit(copy)).withColumn("etag", F.lit('"feedfeedfeedfeed"')).withColumn(
        "last_modified", F.col("last_modified") + F.expr("interval 14 days")).select(inputs.files.columns)
    headers, rows = (t.where(F.col(c) == key) for t, c in ((inputs.headers, "object_key"), (inputs.rows, "source_file")))
    small = LandingInputs(
        first.select(inputs.files.columns).unionByName(later),
        headers.unionByName(headers.withColumn("object_key", F.lit(copy))),
        rows.unionByName(rows.withColumn("source_file", F.lit(copy))), inputs.ledger, inputs.seen)
    wh = Warehouse(new_run_dir(spark, "test-weeks"))
    weeks = run_weeks(spark, small, wh).orderBy("week_start").collect()
    assert [(w.loaded_files, w.duplicate_files, w.rejected_files) for w in weeks] == [(1, 0, 0), (0, 1, 0)]
    assert weeks[0].silver_rows == weeks[1].raw_rows_total == weeks[1].gold_transactions > 0 == weeks[1].silver_rows

    again = run_weeks(spark, small, wh).collect()
    assert sum(w.bronze_rows + w.silver_rows + w.duplicate_files for w in again) == 0
    plan = T.read_batches(spark, wh.bronze, spark.createDataFrame([("other", "f")], "batch_id string, source_file string"))
    assert plan.count() == 0
    assert plan.inputFiles() == [] != spark.read.parquet(wh.bronze).inputFiles()


def test_empty_batch_stops_the_load(spark):
    """A file of invalid rows only, made up for the test: Gold is not refreshed."""
    import pytest
    from helpers import bronze_rows

    from txnrisk.plans.runner import PublishError
    from txnrisk.sinks import tables as T

    wh = Warehouse(new_run_dir(spark, "test-empty"))
    T.overwrite_batches(bronze_rows(spark, [{"amount": -5.0, "class": 0, "time": 1.0}]), wh.bronze)
    event = {"source_file_name": "f.csv", "batch_id": "s3_aaaaaaaaaaaa", "status": "SUCCESS"}
    T.write_events(spark.createDataFrame([event], T.FILE_LEDGER_SCHEMA), wh.file_ledger, "run", "2_final")
    job = IntakeJob(spark, None, wh)
    job.build_silver()
    with pytest.raises(PublishError, match="f.csv"):
        job.publish()
    assert not job.gold_is_current()
