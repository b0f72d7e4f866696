"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import config as C


def broadcast_if_bounded(small: DataFrame, max_rows: int) -> DataFrame:
    """Mark `small` for broadcast only after checking it holds at most `max_rows` rows.

    Meant for parameter-sized tables (saved filters, per-run file lists). Beyond the bound
    the table is returned as is, and the join falls back to a shuffle join (with adaptive
    skew splitting)."""
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small


def committed_batches(ledger: DataFrame) -> DataFrame:
    """(batch_id, source_file) of every load that a SUCCESS event of `ledger` closes: readers
    only see batches whose load finished."""
    done = ledger.filter(F.col("status") == C.STATUS_SUCCESS)
    return done.select("batch_id", F.col("source_file_name").alias("source_file")).distinct()


def unprocessed_batches(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Batch keys of `incoming` that are absent from `existing`: all or nothing per batch,
    which makes appends idempotent. Only keys are compared; `read_batches` then reads just
    the groups of files that hold these batches."""
    keys = list(C.BATCH_KEY)
    return incoming.join(existing.select(*keys).distinct(), keys, "left_anti")


def withdrawn_files(ledger: DataFrame) -> DataFrame:
    """(source_s3_uri, batch_id, source_file) of every file whose loads have all been withdrawn."""
    number = {s: F.count_if(F.col("status") == s).alias(s) for s in (C.STATUS_SUCCESS, C.STATUS_WITHDRAWN)}
    counted = ledger.groupBy("source_s3_uri", "batch_id", F.col("source_file_name").alias("source_file")).agg(*number.values())
    undone = (F.col(C.STATUS_WITHDRAWN) > 0) & (F.col(C.STATUS_WITHDRAWN) >= F.col(C.STATUS_SUCCESS))
    return counted.filter(undone).select("source_s3_uri", "batch_id", "source_file")
