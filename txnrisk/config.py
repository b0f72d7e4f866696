"""Fixed vocabulary and tunable settings of the card-transaction review workload.

Values here define results (labels, bucket edges, rule weights, reason texts), so
changing them changes every downstream table. Settings that only affect how the
work is split across tasks (bucket widths, split digits) never change results.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

# Canonical names of the 31 source columns, in file order.
SOURCE_NAMES: tuple[str, ...] = ("Time",) + tuple(f"V{i}" for i in range(1, 29)) + ("Amount", "Class")
# Lower-case column names used from Bronze onwards.
SOURCE_COLUMNS: tuple[str, ...] = tuple(n.lower() for n in SOURCE_NAMES)
FEATURE_COLUMNS: tuple[str, ...] = tuple(f"v{i}" for i in range(1, 29))
SILVER_FEATURES: tuple[str, ...] = tuple(f"feature_{i:02d}" for i in range(1, 29))

# A batch is one landing file.
BATCH_KEY: tuple[str, str] = ("batch_id", "source_file")

LINEAGE_COLUMNS: tuple[str, ...] = (
    "load_ts", "source_file", "source_s3_uri", "batch_id", "ingestion_date", "pipeline_run_id",
)

# Transaction time is whole seconds after this zone-free instant.
TIME_ORIGIN = "2026-08-01 00:00:00"

# Amount buckets: upper bounds (exclusive) and labels, smallest first; the last label has no bound.
AMOUNT_BUCKET_EDGES: tuple[float, ...] = (10, 50, 100, 500)
AMOUNT_BUCKETS: tuple[str, ...] = ("Very Low", "Low", "Medium", "High", "Very High")
EXTREME_BUCKETS: tuple[str, ...] = ("Very Low", "Very High")

# Time of day by hour, bounds inclusive; other hours are Night.
TIME_OF_DAY_HOURS: tuple[tuple[str, int, int], ...] = (
    ("Morning", 5, 11), ("Afternoon", 12, 16), ("Evening", 17, 20),
)
TIME_SEGMENTS: tuple[str, ...] = ("Morning", "Afternoon", "Evening", "Night")
BUSINESS_HOURS: tuple[int, int] = (9, 17)
TIME_BANDS: tuple[str, ...] = ("Business Hours", "Off Hours")

# Review priorities in working order, and their score cut-offs (score at least the value).
PRIORITIES: tuple[str, ...] = ("High", "Medium", "Low")
PRIORITY_CUTOFFS: tuple[tuple[str, int], ...] = (("High", 5), ("Medium", 3))

# Rule weights of the review score.
WEIGHT_RAPID_REPEAT = 3
WEIGHT_REPEATED_PATTERN = 2
WEIGHT_EXTREME_AMOUNT = 2
WEIGHT_OUTLIER = 1
WEIGHT_CONTEXT = 1

# Plain-language reasons, in the order they are listed.
REASON_RAPID_REPEAT = "Rapid repeated transaction"
REASON_REPEATED_PATTERN = "Repeated anonymized feature pattern"
REASON_EXTREME_AMOUNT = "Extreme amount bucket"
REASON_OUTLIER = "Amount outlier"
REASON_NIGHT_EXTREME = "Night-time context paired with extreme amount"
REASON_RAPID_BUSINESS = "Rapid repeat during business hours"
REASON_NONE = "No review indicators"

# Validation reasons, in the order they are joined.
REASON_NULLS = "NULL_VALUE_PRESENT"
REASON_NEGATIVE_AMOUNT = "NEGATIVE_AMOUNT"
REASON_INVALID_CLASS = "INVALID_CLASS_VALUE"

# File-ledger statuses.
STATUS_RUNNING = "RUNNING"
STATUS_SUCCESS = "SUCCESS"
STATUS_FAILED = "FAILED"
STATUS_DUPLICATE = "DUPLICATE_CONTENT"
STATUS_WITHDRAWN = "WITHDRAWN"
# Order used to pick the current event when timestamps tie.
STATUS_ORDER: tuple[str, ...] = (STATUS_RUNNING, STATUS_FAILED, STATUS_DUPLICATE, STATUS_SUCCESS,
                                 STATUS_WITHDRAWN)

# Disposition of a listed landing object.
OUTCOME_SEEN = "SEEN"
OUTCOME_ALREADY_LOADED = "ALREADY_LOADED"
OUTCOME_DUPLICATE = "DUPLICATE"
OUTCOME_VALIDATION_FAILED = "VALIDATION_FAILED"
OUTCOME_LOADED = "LOADED"

# Where handled files go, relative to the bucket root; the part of the key below landing/ is kept.
LANDING_PREFIX = "landing/"
ROUTE_PREFIXES: dict[str, str] = {
    OUTCOME_LOADED: "archive/",
    OUTCOME_DUPLICATE: "reject/duplicates/",
    OUTCOME_VALIDATION_FAILED: "reject/validation_failed/",
}

# Gold object names as reported by the smoke check.
GOLD_DAILY = "FRAUD_DAILY_SUMMARY"
GOLD_BUCKETS = "AMOUNT_BUCKET_SUMMARY"
GOLD_RISK_TIME = "RISK_TIME_DASHBOARD"
GOLD_QUEUE = "ANALYST_REVIEW_QUEUE"
RAW_OBJECT = "RAW"

# Error texts kept in the ledger are cut to this many characters.
ERROR_TEXT_LIMIT = 4000

# Queue display: rows per request default and allowed range.
QUEUE_ROWS_DEFAULT = 100
QUEUE_ROWS_MIN = 25
QUEUE_ROWS_MAX = 500

# Filter choices shown first, in this order, before any other value alphabetically.
PREFERRED_FILTER_VALUES: dict[str, tuple[str, ...]] = {
    "review_priority": ("High", "Medium", "Low"),
    "time_segment": ("Morning", "Afternoon", "Evening", "Night"),
    "time_window": ("Midnight", "Business Hours", "Evening"),
    "amount_range": ("Very Low", "Low", "Medium", "High", "Very High"),
}


@dataclass(frozen=True)
class RiskSettings:
    """Rule parameters and work-splitting settings of the Silver transform."""

    rapid_repeat_seconds: int = 10
    pattern_window_seconds: int = 300
    outlier_z: float = 3.0
    stat_scale: int = 6
    # Work splitting (never changes results): time bucket widths in seconds, and how many
    # hex digits of the transaction id split one second of one batch into ordered segments.
    rapid_bucket_seconds: int = 60
    rapid_split_hex_digits: int = 2
    pattern_bucket_seconds: int = 3600
    # Amount blocks per doubling of the amount, for the two-level percentile prefix sums.
    percentile_blocks_per_octave: int = 16


@dataclass(frozen=True)
class LandingSettings:
    """Where landing objects live and how a run is stamped."""

    bucket_uri: str = "s3://example-card-landing/"
    batch_prefix: str = "s3_"
    etag_chars: int = 12
    bronze_run_prefix: str = "bronze_"
    duplicate_run_prefix: str = "duplicate_"
    run_clock: datetime = field(default_factory=lambda: datetime(2026, 10, 1, tzinfo=timezone.utc))
    bronze_table: str = "lake.bronze.card_transactions_raw"

    @property
    def ingestion_date(self) -> date:
        return self.run_clock.astimezone(timezone.utc).date()


DEFAULT_RISK = RiskSettings()
DEFAULT_LANDING = LandingSettings()
