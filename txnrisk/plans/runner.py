"""The end-to-end intake job: listing decisions, Bronze, Silver, publish to RAW, checks,
Gold refresh and each file's disposition, written to a warehouse folder.

All pending files are handled by one set of Spark jobs per step; the batch key keeps
per-file semantics, and duplicate resolution follows arrival order (last_modified, then
key), which gives the same decisions as handling files one at a time, oldest first.
Each step finds its pending batches by comparing the keys in two ledgers, and reads only
the groups of files that hold these batches. So the cost of a run follows from the files that it
loads, not from those that earlier runs have loaded. Every sink is idempotent: a run
stopped at any point resumes without loading a file twice, and a rerun after a complete
run writes nothing new.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions import expressions as X
from txnrisk.operators import bronze as bronze_ops
from txnrisk.operators import gold as gold_ops
from txnrisk.operators import landing
from txnrisk.operators import quality
from txnrisk.operators import silver as silver_ops
from txnrisk.operators.joins import committed_batches, unprocessed_batches, withdrawn_files
from txnrisk.session import configure
from txnrisk.sinks import tables as T
from txnrisk.sinks.staging import stage
from txnrisk.sources.tables import LandingInputs

B = list(C.BATCH_KEY)


class PublishError(RuntimeError):
    """A batch has no Silver rows, or RAW does not hold exactly its Silver rows."""


@dataclass
class IntakeJob:
    spark: SparkSession
    inputs: LandingInputs
    warehouse: T.Warehouse
    # Names the run's events. A repeated run part replaces its own events and no other's.
    run_part: str = field(default_factory=lambda: f"run-{uuid.uuid4().hex[:12]}")
    landing_settings: C.LandingSettings = C.DEFAULT_LANDING
    risk_settings: C.RiskSettings = C.DEFAULT_RISK

    def __post_init__(self) -> None:
        configure(self.spark)

    # ------------------------------------------------------------ state

    def file_ledger(self) -> DataFrame:
        """Earlier runs' events plus this warehouse's."""
        return self.inputs.ledger.select(*T.FILE_LEDGER_SCHEMA.names).unionByName(self.own_file_ledger())

    def seen(self) -> DataFrame:
        own = T.read_or_empty(self.spark, self.warehouse.seen, T.SEEN_SCHEMA)
        gone = self.withdrawals()
        if not gone.isEmpty():
            again = landing.listed_objects(self.inputs.files, self.landing_settings).join(gone, ["source_s3_uri", "batch_id"], "left_semi")
            own = own.join(again.select("run_key"), "run_key", "left_anti")
        return self.inputs.seen.select("run_key", "recorded_at").unionByName(own)

    def known_contents(self) -> DataFrame:
        """Contents of the files that earlier runs into this warehouse decided on."""
        return T.read_or_empty(self.spark, self.warehouse.contents, T.CONTENTS_SCHEMA)

    def file_events(self) -> DataFrame:
        """All events of this warehouse's file ledger."""
        return T.read_or_empty(self.spark, self.warehouse.file_ledger, T.FILE_LEDGER_SCHEMA)

    def own_file_ledger(self) -> DataFrame:
        """This warehouse's events without those of withdrawn files, which count as never loaded."""
        events, gone = self.file_events(), self.withdrawals()
        return events if gone.isEmpty() else events.join(gone, ["source_s3_uri", "batch_id"], "left_anti")

    def withdrawals(self) -> DataFrame:
        """(source_s3_uri, batch_id, source_file) of files that were withdrawn and not loaded again."""
        return withdrawn_files(self.file_events())

    def published_rows(self) -> DataFrame:
        """(batch_id, source_file, row_count) of every batch ever copied to RAW; 0 rows once withdrawn."""
        events = T.read_or_empty(self.spark, self.warehouse.published, T.PUBLISHED_SCHEMA)
        return events.groupBy(*B).agg(F.sum("row_count").alias("row_count"))

    def published(self) -> DataFrame:
        return self.published_rows().filter(F.col("row_count") > 0)

    def layer(self, name: str) -> DataFrame | None:
        """Rows of a layer (bronze, silver, quarantine or raw) without withdrawn batches, or None
        before its first write. Rows of withdrawn batches stay in the files.

        Every call lists the layer's files, so callers keep the result."""
        rows = T.read_layer(self.spark, getattr(self.warehouse, name))
        if rows is None:
            return None
        if name == "bronze":
            gone = self.withdrawals().select(*B)
        elif name == "raw":
            gone = self.published_rows().filter(F.col("row_count") == 0).select(*B)
        else:
            gone = withdrawn_files(self.silver_events()).select(*B)
        return rows if gone.isEmpty() else rows.join(gone, B, "left_anti")

    def silver_events(self) -> DataFrame:
        """All events of the Silver batch ledger."""
        return T.read_or_empty(self.spark, self.warehouse.silver_ledger, T.SILVER_LEDGER_SCHEMA)

    def silver_ledger(self) -> DataFrame:
        """The Silver batch ledger without withdrawn batches, which count as never scored."""
        events = self.silver_events()
        gone = withdrawn_files(events)
        return events if gone.isEmpty() else events.join(gone, ["source_s3_uri", "batch_id"], "left_anti")

    # ------------------------------------------------------------ decisions

    def decide(self, decisions: DataFrame | None = None) -> DataFrame:
        """The file decisions of this run, written once to the shared folder."""
        if decisions is None:
            i = self.inputs
            decisions = landing.listing_outcomes(i.files, self.seen(), self.file_ledger(), i.headers, i.rows,
                                                 self.landing_settings, self.known_contents())
        return stage(self.spark, decisions, "decisions")

    # ------------------------------------------------------------ Bronze

    def _ledger_events(self, files: DataFrame, status: str, started, completed,
                       source_rows: DataFrame | None = None, bronze_rows: DataFrame | None = None) -> DataFrame:
        s = self.landing_settings
        df = files
        if source_rows is not None:
            df = df.join(source_rows, "object_key", "left")
        else:
            df = df.withColumn("source_row_count", F.lit(None).cast("bigint"))
        if bronze_rows is not None:
            df = df.join(bronze_rows, B, "left") if "source_file" in df.columns else df.join(
                bronze_rows.withColumnRenamed("source_file", "source_file_name"),
                ["batch_id", "source_file_name"], "left")
        else:
            df = df.withColumn("bronze_row_count", F.lit(None).cast("bigint"))
        dup = status == C.STATUS_DUPLICATE
        run_id = F.concat(F.lit(s.duplicate_run_prefix if dup else s.bronze_run_prefix), F.col("batch_id"))
        routed = landing.route_key(F.col("object_key"), F.lit(C.OUTCOME_DUPLICATE))
        return df.select(
            F.col("source_file_name"), "source_s3_uri",
            X.blank_to_null(F.col("etag")).alias("source_etag"),
            F.col("size_bytes").cast("bigint").alias("file_size_bytes"),
            F.col("ledger_sha256").alias("content_sha256") if "ledger_sha256" in df.columns
            else F.lit(None).cast("string").alias("content_sha256"),
            "batch_id", run_id.alias("pipeline_run_id"), F.lit(status).alias("status"),
            F.col("source_row_count").cast("bigint"), F.col("bronze_row_count").cast("bigint"),
            F.lit(started).cast("timestamp").alias("started_ts"),
            (F.lit(completed).cast("timestamp") if completed is not None
             else F.lit(None).cast("timestamp")).alias("completed_ts"),
            (landing.failure_message(F.col("missing_columns"), F.col("unexpected_columns"), F.col("has_rows"))
             if status == C.STATUS_FAILED else F.lit(None).cast("string")).alias("error_message"),
            (F.concat(F.lit("Content already loaded from "), X.base_name(F.col("duplicate_of")))
             if dup else F.lit(None).cast("string")).alias("rejection_reason"),
            (F.concat(F.lit(s.bucket_uri), routed) if dup else F.lit(None).cast("string")).alias("routed_s3_uri"),
            F.lit(s.bronze_table).alias("target_table"),
        )

    def load_bronze(self, decisions: DataFrame) -> DataFrame:
        """Write Bronze for the LOADED files, with ledger events around it; record
        duplicates and rejections; add every handled file to the cursor."""
        s = self.landing_settings
        wh = self.warehouse
        clock = s.run_clock
        decided = decisions.filter(F.col("outcome").isin(*C.ROUTE_PREFIXES))
        T.write_events(decided.select(*T.CONTENTS_SCHEMA.names), wh.contents, self.run_part, "0_decided")
        loaded = decisions.filter(F.col("outcome") == C.OUTCOME_LOADED)
        source_rows = landing.rows_of(self.inputs.rows, loaded).groupBy(F.col("source_file").alias("object_key")).agg(
            F.count(F.lit(1)).alias("source_row_count"))
        if loaded.isEmpty():
            written = self.spark.createDataFrame([], "batch_id string, source_file string, bronze_row_count bigint")
        else:
            T.write_events(self._ledger_events(loaded, C.STATUS_RUNNING, clock, None, source_rows),
                           wh.file_ledger, self.run_part, "1_running")
            bronze = bronze_ops.stamp_lineage(self.inputs.rows, loaded, s).select(*bronze_ops.BRONZE_COLUMNS)
            keys = loaded.select("batch_id", F.col("source_file_name").alias("source_file"))
            T.overwrite_batches(bronze, wh.bronze, keys)
            written = T.read_batches(self.spark, wh.bronze, keys).groupBy(*B).agg(
                F.count(F.lit(1)).alias("bronze_row_count"))
        success = self._ledger_events(loaded, C.STATUS_SUCCESS, clock, clock, source_rows, written)
        dups = self._ledger_events(decisions.filter(F.col("outcome") == C.OUTCOME_DUPLICATE),
                                   C.STATUS_DUPLICATE, clock, clock)
        failed = self._ledger_events(decisions.filter(F.col("outcome") == C.OUTCOME_VALIDATION_FAILED),
                                     C.STATUS_FAILED, clock, clock)
        T.write_events(success.unionByName(dups).unionByName(failed), wh.file_ledger, self.run_part, "2_final")
        handled = decided.select("run_key", F.lit(clock).cast("timestamp").alias("recorded_at"))
        T.write_events(handled, wh.seen, self.run_part, "3_seen")
        return written

    # ------------------------------------------------------------ Silver

    def build_silver(self) -> DataFrame:
        """Score every committed Bronze batch that has no successful Silver ledger row."""
        wh = self.warehouse
        clock = self.landing_settings.run_clock
        # Staged, since this run's events may replace files of the ledgers while later steps run.
        pending = stage(self.spark, unprocessed_batches(
            committed_batches(self.own_file_ledger()), committed_batches(self.silver_ledger())), "silver-pending")
        if pending.isEmpty():
            return self.spark.createDataFrame([], "batch_id string, source_file string, silver_rows bigint")
        bronze = T.read_batches(self.spark, wh.bronze, pending)
        flagged = stage(self.spark, silver_ops.flagged_records(bronze), "flagged")
        ledger = stage(self.spark, silver_ops.silver_batch_ledger(bronze, flagged), "silver-ledger")
        base = ledger.select(
            F.col("source_file").alias("source_file_name"), "source_s3_uri", "batch_id",
            F.concat(F.lit("silver_"), F.col("batch_id")).alias("pipeline_run_id"),
        )
        running = base.select(
            *base.columns, F.lit(C.STATUS_RUNNING).alias("status"),
            *[F.lit(None).cast("bigint").alias(c) for c in
              ("bronze_row_count", "duplicate_rows_removed", "invalid_rows_removed", "silver_row_count")],
            F.lit(clock).cast("timestamp").alias("started_ts"), F.lit(None).cast("timestamp").alias("completed_ts"),
            F.lit(None).cast("string").alias("error_message"), F.lit("silver.transactions").alias("target_table"),
        )
        # Named after its batches: scored again after a stop, they replace their events. Those of
        # earlier loads, which were withdrawn, stay.
        earlier = self.silver_events().filter(F.col("status") == C.STATUS_SUCCESS).join(
            pending.withColumnRenamed("source_file", "source_file_name"), ["batch_id", "source_file_name"], "left_semi").count()
        part = f"{T.batches_name(pending)}-{earlier}"
        T.write_events(running, wh.silver_ledger, part, "1_running")
        silver = silver_ops.silver_from_flagged(flagged, self.risk_settings)
        T.overwrite_batches(silver, wh.silver, pending)
        T.overwrite_batches(silver_ops.quarantine_invalid_rows(flagged), wh.quarantine, pending)
        success = ledger.select(
            F.col("source_file").alias("source_file_name"), "source_s3_uri", "batch_id",
            F.concat(F.lit("silver_"), F.col("batch_id")).alias("pipeline_run_id"),
            F.lit(C.STATUS_SUCCESS).alias("status"),
            "bronze_row_count", "duplicate_rows_removed", "invalid_rows_removed", "silver_row_count",
            F.lit(clock).cast("timestamp").alias("started_ts"), F.lit(clock).cast("timestamp").alias("completed_ts"),
            F.lit(None).cast("string").alias("error_message"), F.lit("silver.transactions").alias("target_table"),
        )
        T.write_events(success, wh.silver_ledger, part, "2_final")
        return ledger.select(*B, F.col("silver_row_count").alias("silver_rows"))

    # ------------------------------------------------------------ publish

    def publish(self) -> DataFrame:
        """Copy each scored batch once to RAW and compare the copy with Silver.

        Batches published before are skipped and not read again. A batch without Silver rows,
        or one whose copy differs, stops the load; the other batches are published first."""
        wh = self.warehouse
        scored = self.silver_ledger().filter(F.col("status") == C.STATUS_SUCCESS).groupBy(
            "batch_id", F.col("source_file_name").alias("source_file")).agg(F.max("silver_row_count").alias("expected"))
        before = stage(self.spark, self.published().select(*B, "row_count"), "published")
        pending = stage(self.spark, scored.join(before.select(*B), B, "left_anti"), "publish-pending")
        results = before.withColumn("action", F.lit("SKIPPED"))
        if not pending.isEmpty():
            filled = pending.filter(F.col("expected") > 0)
            wrong = pending.filter(F.col("expected") == 0).select(*B)
            if not filled.isEmpty():
                silver = T.read_batches(self.spark, wh.silver, filled).select(*silver_ops.SILVER_COLUMNS)
                T.overwrite_batches(silver, wh.raw, filled)
                copied = T.read_batches(self.spark, wh.raw, filled).select(*silver_ops.SILVER_COLUMNS)
                check = stage(self.spark, filled.join(quality.reconcile_published(silver, copied), B, "left"), "publish-check")
                right = (F.col("check_status") == "PASS") & (F.col("raw_rows") == F.col("expected"))
                right = F.coalesce(right, F.lit(False))
                good = check.filter(right).select(*B, F.col("raw_rows").alias("row_count"))
                clock = F.lit(self.landing_settings.run_clock).cast("timestamp").alias("published_ts")
                T.write_events(good.select(*B, "row_count", clock), wh.published, uuid.uuid4().hex, "published")
                wrong = wrong.unionByName(check.filter(~right).select(*B))
                results = results.unionByName(good.withColumn("action", F.lit("PUBLISHED")))
            if failed := wrong.limit(10).collect():
                names = ", ".join(f"{r.batch_id}/{r.source_file}" for r in failed)
                raise PublishError(f"no Silver rows, or RAW differs from Silver: {names}")
        return results.select(*B, F.col("row_count").alias("silver_row_count"),
                              F.col("row_count").alias("raw_row_count"), "action")

    # ------------------------------------------------------------ Gold

    def refresh_gold(self, newest: tuple[str, str] | None) -> DataFrame | None:
        """Rebuild the three summaries from all of RAW, only when the newest batch has
        rows there; the review queue is a view over RAW."""
        raw = None if newest is None else self.layer("raw")
        if raw is None:
            return None
        profile = quality.published_batch_profile(
            raw.filter((F.col("batch_id") == newest[0]) & (F.col("source_file") == newest[1])))
        if not profile.limit(1).collect():
            return None
        self.rebuild_gold(raw)
        return self.gold_counts(raw)

    def rebuild_gold(self, raw: DataFrame) -> None:
        wh = self.warehouse
        daily = gold_ops.fraud_daily_summary(raw)
        buckets = gold_ops.amount_bucket_summary(raw)
        risk = gold_ops.risk_time_dashboard(raw)
        T.overwrite_table(daily, wh.gold(C.GOLD_DAILY))
        T.overwrite_table(buckets, wh.gold(C.GOLD_BUCKETS))
        T.overwrite_table(risk, wh.gold(C.GOLD_RISK_TIME))
        T.overwrite_table(self._published_totals(), wh.gold_refresh)
        self.register_views(raw)

    def _published_totals(self) -> DataFrame:
        return self.published().agg(F.count(F.lit(1)).alias("batch_count"), F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"))

    def gold_is_current(self) -> bool:
        """Whether the last refresh included all of RAW; a run may have stopped before it."""
        refreshed = T.read_or_empty(self.spark, self.warehouse.gold_refresh, T.REFRESH_SCHEMA).first()
        return refreshed is not None and refreshed == self._published_totals().first()

    def newest_batch(self, decided: DataFrame) -> tuple[str, str] | None:
        """The latest listed file that this warehouse has loaded, in this run or an earlier one."""
        loaded = self.own_file_ledger().filter(F.col("status") == C.STATUS_SUCCESS).select("batch_id", "source_file_name")
        newest = (decided.join(loaded.distinct(), ["batch_id", "source_file_name"], "left_semi")
                  .orderBy(F.col("last_modified").desc(), F.col("object_key").desc())
                  .select("batch_id", "source_file_name").limit(1).collect())
        return tuple(newest[0]) if newest else None

    def register_views(self, raw: DataFrame) -> None:
        """Temporary views over the warehouse for ad hoc SQL."""
        wh = self.warehouse
        raw.createOrReplaceTempView("raw_transactions")
        gold_ops.analyst_review_queue(raw).createOrReplaceTempView("analyst_review_queue")
        for name in (C.GOLD_DAILY, C.GOLD_BUCKETS, C.GOLD_RISK_TIME):
            self.spark.read.parquet(wh.gold(name)).createOrReplaceTempView(name.lower())

    def gold_counts(self, raw: DataFrame | None = None) -> DataFrame:
        wh = self.warehouse
        raw = self.layer("raw") if raw is None else raw
        return gold_ops.gold_object_counts(
            raw, self.spark.read.parquet(wh.gold(C.GOLD_DAILY)), self.spark.read.parquet(wh.gold(C.GOLD_BUCKETS)),
            self.spark.read.parquet(wh.gold(C.GOLD_RISK_TIME)), gold_ops.analyst_review_queue(raw),
        )

    # ------------------------------------------------------------ withdrawal

    def withdraw(self, object_key: str) -> None:
        """Take a loaded file out of every layer and refresh Gold, so that it counts as never loaded.

        The ledger keeps the file's earlier events and gets one for the withdrawal, which comes
        first: a withdrawal that stopped on the way is completed by calling this again. A file
        that this warehouse has not loaded changes nothing."""
        wh, clock = self.warehouse, F.lit(self.landing_settings.run_clock).cast("timestamp")
        uri = X.object_uri(F.lit(object_key), self.landing_settings)
        loads = stage(self.spark, self.file_events().filter((F.col("source_s3_uri") == uri) & (F.col("status") == C.STATUS_SUCCESS)), "withdrawn")
        if loads.isEmpty():
            return
        # One event for each batch and load: a repeated withdrawal replaces its own.
        latest = loads.groupBy("batch_id", "source_file_name").agg(
            F.count(F.lit(1)).alias("_n"), F.max_by(F.struct(*loads.columns), F.struct("completed_ts", "pipeline_run_id")).alias("_load"))
        events = latest.select("_n", "_load.*").withColumns({"status": F.lit(C.STATUS_WITHDRAWN), "started_ts": clock, "completed_ts": clock})
        part = F.concat_ws("-", F.lit("withdrawal"), "batch_id", "source_file_name", "_n")
        T.write_events(events.withColumn("_part", part).drop("_n"), wh.file_ledger, F.col("_part"), "1_withdrawn")
        gone = latest.select("batch_id", "source_file_name")
        scored = self.silver_ledger().filter(F.col("status") == C.STATUS_SUCCESS).join(gone, ["batch_id", "source_file_name"], "left_semi")
        scored = stage(self.spark, scored.withColumn("status", F.lit(C.STATUS_WITHDRAWN)), "withdrawn-silver")
        T.write_events(scored, wh.silver_ledger, f"withdrawal-{uuid.uuid4().hex[:12]}", "2_final")
        copied = self.published().join(gone.withColumnRenamed("source_file_name", "source_file"), B, "left_semi")
        copied = stage(self.spark, copied.select(*B, (-F.col("row_count")).alias("row_count"), clock.alias("published_ts")), "withdrawn-raw")
        T.write_events(copied, wh.published, f"withdrawal-{uuid.uuid4().hex[:12]}", "published")
        if not self.gold_is_current() and (raw := self.layer("raw")) is not None:
            self.rebuild_gold(raw)

    def table_counts(self) -> dict[str, int]:
        """Rows of every layer and of the review queue, and the transactions that each summary counts."""
        layers = {n: self.layer(n) for n in ("bronze", "silver", "quarantine", "raw")}
        counts = {n.upper(): 0 if rows is None else rows.count() for n, rows in layers.items()}
        for name in (C.GOLD_DAILY, C.GOLD_BUCKETS, C.GOLD_RISK_TIME):
            path = self.warehouse.gold(name)
            counts[name] = (self.spark.read.parquet(path).agg(F.sum("transaction_count")).first()[0] or 0) if T.exists(self.spark, path) else 0
        queue = counts["RAW"] and gold_ops.analyst_review_queue(layers["raw"]).count()
        return counts | {"ANALYST_REVIEW_QUEUE": queue}

    # ------------------------------------------------------------ whole run

    def run(self, decisions: DataFrame | None = None) -> DataFrame:
        """Run every step; returns one row per listed object with its outcome, the rows this
        run wrote for it to Bronze and Silver, and where the file goes."""
        decided = self.decide(decisions)
        bronze_rows = self.load_bronze(decided)
        return report(decided, bronze_rows, self.score_loaded(decided))

    def score_loaded(self, decided: DataFrame) -> DataFrame:
        """Bring Silver, RAW and Gold up to what Bronze holds; returns the Silver rows of the
        batches scored here. `decided` has the decisions of all files that the warehouse may hold."""
        silver_rows = self.build_silver()
        self.publish()
        if not self.gold_is_current():
            self.refresh_gold(self.newest_batch(decided))
        return silver_rows


def report(decided: DataFrame, bronze_rows: DataFrame, silver_rows: DataFrame) -> DataFrame:
    loaded = F.col("outcome") == C.OUTCOME_LOADED
    out = decided.withColumnRenamed("source_file_name", "source_file")
    return (
        out.join(bronze_rows, B, "left").join(silver_rows, B, "left")
        .select(
            "object_key", "outcome",
            F.when(loaded, F.coalesce("bronze_row_count", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
            .alias("bronze_rows"),
            F.when(loaded, F.coalesce("silver_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
            .alias("silver_rows"),
            landing.route_key(F.col("object_key"), F.col("outcome")).alias("routed_key"),
        )
    )


WEEKLY_SCHEMA = ("week_start date, loaded_files bigint, duplicate_files bigint, rejected_files bigint, bronze_rows bigint, "
                 "silver_rows bigint, raw_rows_total bigint, gold_days bigint, gold_transactions bigint")


def run_weeks(spark: SparkSession, inputs: LandingInputs, warehouse: T.Warehouse,
              settings: C.LandingSettings = C.DEFAULT_LANDING) -> DataFrame:
    """One run for every calendar week in which files arrived, oldest first, all into the same
    warehouse. Each run sees the listing as it was at the end of its week.

    Returns one row per run: what it did with its files, the rows that it added, and what RAW
    and the daily Gold summary hold after it. A week that was run before adds nothing."""
    configure(spark)
    listed = inputs.files.filter(~F.col("object_key").endswith("/"))
    monday = F.date_trunc("week", "last_modified").cast("date")
    weeks = sorted(r["week"] for r in listed.select(monday.alias("week")).distinct().collect())
    figures = []
    for week in weeks:
        files = inputs.files.filter(monday <= F.lit(week))
        job = IntakeJob(spark, replace(inputs, files=files), warehouse, run_part=f"week-{week}", landing_settings=settings)
        counts = [F.count_if(F.col("outcome") == o) for o in (C.OUTCOME_LOADED, C.OUTCOME_DUPLICATE, C.OUTCOME_VALIDATION_FAILED)]
        rows = [F.coalesce(F.sum(c), F.lit(0)) for c in ("bronze_rows", "silver_rows")]
        done = job.run().agg(*counts, *rows).first()
        held, daily = 0, (0, 0)
        if (raw := job.layer("raw")) is not None:
            held = raw.count()
            daily = spark.read.parquet(warehouse.gold(C.GOLD_DAILY)).agg(
                F.count(F.lit(1)), F.coalesce(F.sum("transaction_count"), F.lit(0))).first()
        figures.append((week, *done, held, *daily))
    return spark.createDataFrame(figures, WEEKLY_SCHEMA)
