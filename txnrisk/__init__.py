"""Transaction-risk analytics on Spark: landing-file intake, Bronze/Silver/Gold layers,
rule-based review priorities, review-queue analytics, ledgers and reconciliation checks."""

__version__ = "0.1.0"
