"""Composition of the layers for one intake run: listing decisions, Bronze rows, Silver
rows, RAW (equal to Silver on a fresh target) and the Gold objects.

The writer jobs in `txnrisk.plans.runner` persist the same frames with idempotent
sinks. Here, when `staged` is set, the layers every report builds on (the run's file
decisions, the flagged distinct records and the Silver rows) are written once to the shared folder and read back, so
later plans start from files. The batch key is data, so one plan scores any number of
files with per-file semantics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.operators import bronze as bronze_ops
from txnrisk.operators import gold as gold_ops
from txnrisk.operators import landing
from txnrisk.operators import silver as silver_ops
from txnrisk.sinks.staging import stage
from txnrisk.sources.tables import LandingInputs


@dataclass
class IntakeFlow:
    inputs: LandingInputs
    landing_settings: C.LandingSettings = C.DEFAULT_LANDING
    risk_settings: C.RiskSettings = C.DEFAULT_RISK
    staged: bool = True

    def _stage(self, df: DataFrame, label: str) -> DataFrame:
        return stage(df.sparkSession, df, label) if self.staged else df

    @cached_property
    def outcomes(self) -> DataFrame:
        i = self.inputs
        out = landing.listing_outcomes(i.files, i.seen, i.ledger, i.headers, i.rows, self.landing_settings)
        return self._stage(out, "decisions")

    @cached_property
    def loaded_files(self) -> DataFrame:
        return self.outcomes.filter(F.col("outcome") == C.OUTCOME_LOADED)

    @cached_property
    def bronze(self) -> DataFrame:
        return bronze_ops.stamp_lineage(self.inputs.rows, self.loaded_files, self.landing_settings)

    @cached_property
    def flagged(self) -> DataFrame:
        """Distinct records with validation flags, written once: Silver's feature branches
        and the quarantine all read it, each scanning only the columns it needs."""
        return self._stage(silver_ops.flagged_records(self.bronze), "flagged")

    @property
    def dated(self) -> DataFrame:
        """Silver's records with calendar and amount categories only, for reports that need no
        statistics or scores."""
        return silver_ops.time_features(silver_ops.standardize_valid_rows(self.flagged))

    @cached_property
    def silver(self) -> DataFrame:
        return self._stage(silver_ops.silver_from_flagged(self.flagged, self.risk_settings), "silver")

    @property
    def raw(self) -> DataFrame:
        """Published rows: on a fresh target every Silver batch is copied unchanged."""
        return self.silver

    @cached_property
    def queue(self) -> DataFrame:
        return gold_ops.analyst_review_queue(self.raw)

    @cached_property
    def daily(self) -> DataFrame:
        return gold_ops.fraud_daily_summary(self.raw)

    @cached_property
    def buckets(self) -> DataFrame:
        return gold_ops.amount_bucket_summary(self.raw)

    @cached_property
    def risk_time(self) -> DataFrame:
        return gold_ops.risk_time_dashboard(self.raw)

    @cached_property
    def batch_ledger(self) -> DataFrame:
        return silver_ops.silver_batch_ledger(self.bronze)
