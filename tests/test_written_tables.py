"""Jobs behind the layer and Gold reports write their tables and ledger events."""

import os

from helpers import bronze_rows
from pyspark.sql import functions as F

from txnrisk.plans import queries as Q
from txnrisk.plans.flow import IntakeFlow
from txnrisk.plans.runner import IntakeJob
from txnrisk.session import new_run_dir
from txnrisk.sinks import tables as T
from txnrisk.sinks.tables import Warehouse
from txnrisk.sources.tables import LandingInputs


def same(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_reports_read_what_the_job_wrote(spark, data_dir, monkeypatch):
    d = os.path.join(data_dir, "sf0.001")
    runs = []
    monkeypatch.setattr(Q, "Warehouse", lambda root: runs.append(Warehouse(root)) or runs[-1])
    flow = IntakeFlow(LandingInputs.load(spark, d))

    daily = Q.fraud_daily_summary(spark, d)
    assert same(daily, flow.daily)
    wh = runs[-1]
    assert spark.read.parquet(wh.raw).count() == flow.silver.count()
    assert all(spark.read.parquet(wh.gold(n)).count() for n in ("amount_bucket_summary", "risk_time_dashboard"))

    quarantine = Q.quarantine_invalid_rows(spark, d)
    wh = runs[-1]
    assert set(quarantine.inputFiles()) == set(spark.read.parquet(wh.quarantine).inputFiles())
    assert same(spark.read.parquet(wh.silver).drop(T.BATCH_GROUP), flow.silver)
    assert same(spark.read.parquet(wh.bronze).drop(T.BATCH_GROUP), flow.bronze)
    batches = flow.silver.select("batch_id", "source_file").distinct().count()
    for ledger in (wh.file_ledger, wh.silver_ledger):
        events = spark.read.parquet(ledger).where(F.col("status").isin("RUNNING", "SUCCESS")).groupBy("status").count().collect()
        assert {r.status: r["count"] for r in events} == {"RUNNING": batches, "SUCCESS": batches}


def test_nothing_to_load(spark, data_dir, monkeypatch):
    """With every listed file seen before, the reports are empty and keep their columns."""
    inputs = LandingInputs.load(spark, os.path.join(data_dir, "sf0.001"))
    none = LandingInputs(inputs.files.limit(0), inputs.headers, inputs.rows, inputs.ledger, inputs.seen)
    monkeypatch.setattr(Q, "_inputs", lambda *_: none)
    assert Q.transform_bronze_to_silver(spark, "").isEmpty()
    assert "transaction_count" in Q.fraud_daily_summary(spark, "").columns


def load(spark, wh, names, run):
    """Bronze rows and ledger events of files made up for the test, then Silver and RAW."""
    rows = [{"amount": 5.0 + i, "time": 1.0, "source_file": n} for n in names for i in range(2)]
    T.overwrite_batches(bronze_rows(spark, rows), wh.bronze)
    events = [{"source_file_name": n, "source_s3_uri": f"s3://example-card-landing/landing/{n}", "batch_id": "s3_aaaaaaaaaaaa",
               "status": "SUCCESS"} for n in names]
    T.write_events(spark.createDataFrame(events, T.FILE_LEDGER_SCHEMA), wh.file_ledger, run, "2_final")
    job = IntakeJob(spark, None, wh)
    job.build_silver()
    job.publish()
    return job


def test_events_of_many_files_share_a_partition(spark):
    wh = Warehouse(new_run_dir(spark, "test-events"))
    load(spark, wh, ["a.csv", "b.csv", "c.csv"], "run-1")
    for ledger, n in ((wh.silver_ledger, 6), (wh.published, 3)):
        events = spark.read.parquet(ledger)
        assert (events.count(), events.select("run_part").distinct().count()) == (n, 1)


def test_the_only_file_is_withdrawn_and_loaded_again(spark):
    wh = Warehouse(new_run_dir(spark, "test-only-file"))
    job = load(spark, wh, ["a.csv"], "run-1")
    job.withdraw("landing/a.csv")
    assert [job.layer(n).count() for n in ("bronze", "silver", "raw")] == [0, 0, 0]
    job = load(spark, wh, ["a.csv"], "run-2")
    assert [job.layer(n).count() for n in ("bronze", "silver", "raw")] == [2, 2, 2]


def test_files_of_small_batches_are_written_by_several_tasks(spark):
    path, n = Warehouse(new_run_dir(spark, "test-small")).quarantine, 64
    T.overwrite_batches(bronze_rows(spark, [{"source_file": f"{i}.csv"} for i in range(n)]).repartition(2), path)
    written = spark.read.parquet(path)
    assert written.count() == n and len(written.inputFiles()) == 2
    assert len({os.path.basename(f).split("-")[1] for f in written.inputFiles()}) == 2


def test_batches_written_again_in_other_groups_are_replaced(spark):
    path = Warehouse(new_run_dir(spark, "test-groups")).bronze

    def held():
        return sorted((r.source_file, r.amount) for r in T.read_layer(spark, path).collect())

    for amount, names in ((1.0, "ab"), (2.0, "bc"), (3.0, "ab"), (4.0, "ab")):
        T.overwrite_batches(bronze_rows(spark, [{"source_file": n, "amount": amount} for n in names]), path)
    assert held() == [("a", 4.0), ("b", 4.0), ("c", 2.0)]
    wanted = spark.createDataFrame([("s3_aaaaaaaaaaaa", "c")], "batch_id string, source_file string")
    assert [r.amount for r in T.read_batches(spark, path, wanted).collect()] == [2.0]
