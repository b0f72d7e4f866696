"""Column expressions shared by the operators. All are Spark built-ins, so they stay
inside whole-stage code generation; nothing here runs Python per row."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk import config as C


def unquote(col: Column) -> Column:
    """Remove every double quote (store ETags are quoted)."""
    return F.regexp_replace(col, '"', "")


def base_name(key: Column) -> Column:
    """Part of an object key after its last '/'."""
    return F.substring_index(key, "/", -1)


def batch_id_from_etag(etag: Column, settings: C.LandingSettings = C.DEFAULT_LANDING) -> Column:
    return F.concat(F.lit(settings.batch_prefix), F.substring(unquote(etag), 1, settings.etag_chars))


def object_uri(key: Column, settings: C.LandingSettings = C.DEFAULT_LANDING) -> Column:
    return F.concat(F.lit(settings.bucket_uri), key)


def run_key(key: Column, etag: Column) -> Column:
    """Cursor key of a landing object: 'key:etag' with the ETag unquoted."""
    return F.concat(key, F.lit(":"), unquote(etag))


def blank_to_null(col: Column) -> Column:
    """Empty text as null (ledgers write '' where a value is unknown)."""
    return F.when(col == "", F.lit(None)).otherwise(col)


def source_json(cols: Sequence[str] = C.SOURCE_COLUMNS) -> Column:
    """JSON object of the 31 source values under their canonical names.

    Spark writes doubles as the shortest text that reads back to the same value
    ('.0' on whole values, E form below 1e-3 and from 1e7) and leaves null fields out,
    which is the text the record hash is defined on."""
    return F.to_json(F.struct(*[F.col(c).alias(n) for c, n in zip(cols, C.SOURCE_NAMES)]))


def record_hash(cols: Sequence[str] = C.SOURCE_COLUMNS) -> Column:
    """Lower-case hex SHA-256 of the record's JSON; identifies a record within a batch."""
    return F.sha2(source_json(cols), 256)


# Put before ids that are no record hashes, so that their bytes are longer than those of a hash.
_OTHER_ID = " " * 33


def packed_id(transaction_id: Column) -> Column:
    """A transaction id as bytes, to shuffle it at half the length: those of its record hash, or
    those of its text where it has another form. Different ids have different bytes."""
    return F.when(transaction_id.rlike("^txn_[0-9a-f]{64}\\z"), F.unhex(F.substring(transaction_id, 5, 64))).otherwise(
        F.encode(F.concat(F.lit(_OTHER_ID), transaction_id), "UTF-8"))


def unpacked_id(packed: Column) -> Column:
    """The transaction id that `packed_id` made into bytes."""
    return F.when(F.length(packed) == 32, F.concat(F.lit("txn_"), F.lower(F.hex(packed)))).otherwise(
        F.substring(F.decode(packed, "UTF-8"), len(_OTHER_ID) + 1, 1 << 30))


def any_null(cols: Iterable[str]) -> Column:
    cols = list(cols)
    expr = F.col(cols[0]).isNull()
    for c in cols[1:]:
        expr = expr | F.col(c).isNull()
    return expr


def join_present(sep: str, parts: Sequence[tuple[Column, str]], default: str) -> Column:
    """Join the labels whose condition holds, in order; `default` when none holds."""
    labels = [F.when(cond, F.lit(label)) for cond, label in parts]
    joined = F.concat_ws(sep, *labels)
    return F.when(joined == "", F.lit(default)).otherwise(joined)


def event_timestamp(seconds: Column) -> Column:
    """Zone-free timestamp of whole seconds after the time origin."""
    origin = F.lit(C.TIME_ORIGIN).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, origin)


def time_of_day(hour: Column) -> Column:
    expr = None
    for label, lo, hi in C.TIME_OF_DAY_HOURS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Night")


def time_band(hour: Column) -> Column:
    lo, hi = C.BUSINESS_HOURS
    return F.when(hour.between(lo, hi), "Business Hours").otherwise("Off Hours")


def amount_bucket(amount: Column) -> Column:
    expr = None
    for edge, label in zip(C.AMOUNT_BUCKET_EDGES, C.AMOUNT_BUCKETS):
        cond = amount < F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(C.AMOUNT_BUCKETS[-1])


def priority_from_score(score: Column) -> Column:
    expr = None
    for label, cut in C.PRIORITY_CUTOFFS:
        cond = score >= cut
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Low")


def priority_rank(priority: Column) -> Column:
    """Working order of a priority: High 1, Medium 2, Low 3, anything else 4."""
    expr = None
    for i, p in enumerate(C.PRIORITIES, start=1):
        expr = F.when(priority == p, i) if expr is None else expr.when(priority == p, i)
    return expr.otherwise(len(C.PRIORITIES) + 1)


def loose_category(col: Column) -> Column:
    """Upper-case with underscores read as spaces; 'EARLY MORNING' reads as 'MORNING'."""
    up = F.trim(F.regexp_replace(F.upper(col), "_", " "))
    return F.when(up == "EARLY MORNING", F.lit("MORNING")).otherwise(up)
