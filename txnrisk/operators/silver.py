"""Silver transform: one scored row per distinct valid record of each batch.

A batch is one landing file, keyed by (batch_id, source_file). Every statistic and
sequence feature is computed within its batch, and a batch can be very large (one
backfill file holds about a tenth of all rows), so no step here partitions by the batch
alone:

* amount percentile: counts per distinct amount, prefix sums inside amount blocks
  (a block per 1/16 of a doubling) plus per-block offsets; every window sees one block
  or one batch's list of blocks (at most ~1,100 rows);
* z-score: a partial-then-final aggregate per batch joined back;
* rapid repeat (lag by time, then id): rows are split into ordered segments of one
  second and one id prefix; the predecessor inside a segment comes from a window over
  the segment, the predecessor of a segment's first row from a window over segment
  summaries in fixed time buckets, with the last seconds of each bucket copied into the
  next so a predecessor within the repeat window is never cut off;
* repeated pattern (another row of the pattern key in the last 300 s): counts per second, then
  the second before it from a window over those counts in time buckets with the same overlap copies.

All of these are exact; the bucket widths only decide how the work is split.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions import expressions as X

B = list(C.BATCH_KEY)

SILVER_COLUMNS: tuple[str, ...] = (
    "transaction_id", "transaction_timestamp", "transaction_date", "transaction_hour", "time_of_day",
    "time_band", "time", *C.SILVER_FEATURES, "amount", "amount_bucket", "amount_z_score",
    "amount_percentile", "amount_outlier_flag", "class", "fraud_label", "has_nulls", "is_valid_amount",
    "is_valid_class", "validation_status", "validation_reason", "rapid_repeat_flag",
    "repeated_anonymized_pattern_flag", "review_score", "review_priority", "risk_reason", "record_hash",
    *C.LINEAGE_COLUMNS,
)

QUARANTINE_COLUMNS: tuple[str, ...] = (*B, "record_hash", "validation_reason", *C.SOURCE_COLUMNS)


# ---------------------------------------------------------------- dedupe and validation

def with_record_hash(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("record_hash", X.record_hash())


def _hex_text(name: str) -> Column:
    """A hash that was held as bytes, as lower-case hex again."""
    return F.lower(F.hex(name))


def dedupe_records(hashed: DataFrame) -> DataFrame:
    """One row per record hash within each batch.

    Copies of a record share every source value and, inside one batch, every lineage
    value, so any copy is the first; an aggregate (partial per task, then final) keeps
    one without sorting the batch. Hashes are shuffled as bytes, at half the length."""
    packed = hashed.withColumn("record_hash", F.unhex("record_hash"))
    return packed.dropDuplicates([*B, "record_hash"]).withColumn("record_hash", _hex_text("record_hash"))


def validation_flags(df: DataFrame) -> DataFrame:
    """Null check over the 31 source values, amount and class checks (null fails both)."""
    return df.withColumns({
        "has_nulls": X.any_null(C.SOURCE_COLUMNS),
        "is_valid_amount": F.coalesce(F.col("amount") >= 0, F.lit(False)),
        "is_valid_class": F.coalesce(F.col("class").isin(0, 1), F.lit(False)),
    })


def validation_verdict(df: DataFrame) -> DataFrame:
    reason = X.join_present("; ", [
        (F.col("has_nulls"), C.REASON_NULLS),
        (~F.col("is_valid_amount"), C.REASON_NEGATIVE_AMOUNT),
        (~F.col("is_valid_class"), C.REASON_INVALID_CLASS),
    ], "VALID")
    valid = ~F.col("has_nulls") & F.col("is_valid_amount") & F.col("is_valid_class")
    return df.withColumns({
        "validation_status": F.when(valid, F.lit("VALID")).otherwise(F.lit("INVALID")),
        "validation_reason": reason,
    })


def flagged_records(bronze: DataFrame) -> DataFrame:
    """Distinct records of each batch with validation flags, status and reason."""
    return validation_verdict(validation_flags(dedupe_records(with_record_hash(bronze))))


def validation_verdicts(bronze: DataFrame) -> DataFrame:
    return flagged_records(bronze).select(
        *B, "record_hash", "has_nulls", "is_valid_amount", "is_valid_class", "validation_status",
        "validation_reason",
    )


def quarantine_invalid_rows(flagged: DataFrame) -> DataFrame:
    """Records that fail validation, with their source values as loaded."""
    return flagged.filter(F.col("validation_status") == "INVALID").select(*QUARANTINE_COLUMNS)


def standardize_valid_rows(flagged: DataFrame) -> DataFrame:
    """Valid records with Silver names and types: whole-second time (truncated toward
    zero), features renamed, amount as a 2-place decimal rounded half up from its shortest
    text, and the historical label."""
    valid = flagged.filter(F.col("validation_status") == "VALID")
    feats = {f: F.col(v) for v, f in zip(C.FEATURE_COLUMNS, C.SILVER_FEATURES)}
    return valid.select(
        F.concat(F.lit("txn_"), F.col("record_hash")).alias("transaction_id"),
        F.col("time").try_cast("bigint").alias("time"),
        *[c.alias(n) for n, c in feats.items()],
        F.col("amount").try_cast("decimal(18,2)").alias("amount"),
        F.col("class").cast("int").alias("class"),
        F.when(F.col("class") == 1, F.lit("Fraud")).otherwise(F.lit("Legitimate")).alias("fraud_label"),
        "has_nulls", "is_valid_amount", "is_valid_class", "validation_status", "validation_reason",
        "record_hash", *C.LINEAGE_COLUMNS,
    )


# ---------------------------------------------------------------- calendar and amount categories

def time_features(df: DataFrame) -> DataFrame:
    ts = X.event_timestamp(F.col("time"))
    return (
        df.withColumn("transaction_timestamp", ts)
        .withColumn("transaction_date", F.to_date("transaction_timestamp"))
        .withColumn("transaction_hour", F.hour("transaction_timestamp").cast("int"))
        .withColumn("time_of_day", X.time_of_day(F.col("transaction_hour")))
        .withColumn("time_band", X.time_band(F.col("transaction_hour")))
        .withColumn("amount_bucket", X.amount_bucket(F.col("amount")))
    )


# ---------------------------------------------------------------- per-batch amount statistics

def _amount_block(amount: Column, per_octave: int) -> Column:
    """Block number that never decreases as the amount grows (sign-aware log scale)."""
    a = amount.cast("double")
    pos = F.floor(F.log2(F.lit(1.0) + a) * per_octave)
    neg = -F.floor(F.log2(F.lit(1.0) - a) * per_octave) - 1
    return F.when(a >= 0, pos).otherwise(neg)


def amount_ranks(amounts: DataFrame, settings: C.RiskSettings = C.DEFAULT_RISK,
                 name: str = "amount_percentile") -> DataFrame:
    """Per batch and distinct amount: (r - 1) / (n - 1), r being 1 plus the rows with a
    smaller amount (ties share r), rounded to `stat_scale` places; 0 for a one-row batch.

    `amounts` holds one row per (batch, amount) with its row count `_c`."""
    counts = amounts.withColumn(
        "_blk", _amount_block(F.col("amount"), settings.percentile_blocks_per_octave)
    )
    before = Window.unboundedPreceding
    blocks = counts.groupBy(*B, "_blk").agg(F.sum("_c").alias("_bn"))
    blocks = blocks.withColumns({
        "_off": F.coalesce(F.sum("_bn").over(Window.partitionBy(*B).orderBy("_blk").rowsBetween(before, -1)),
                           F.lit(0)),
        "_n": F.sum("_bn").over(Window.partitionBy(*B)),
    }).drop("_bn")
    within = counts.withColumn(
        "_below",
        F.coalesce(F.sum("_c").over(Window.partitionBy(*B, "_blk").orderBy("amount").rowsBetween(before, -1)),
                   F.lit(0)),
    )
    return within.join(blocks, [*B, "_blk"]).select(
        *B, "amount",
        F.when(F.col("_n") <= 1, F.lit(0.0))
        .otherwise(F.round((F.col("_off") + F.col("_below")) / (F.col("_n") - 1), settings.stat_scale))
        .alias(name),
    )


def amount_statistics(df: DataFrame, settings: C.RiskSettings = C.DEFAULT_RISK) -> DataFrame:
    """Per batch and distinct amount: percentile, z-score and outlier flag.

    Both statistics depend only on the amount and its batch, so they are computed on the
    (batch, amount) counts and joined back to the rows once. The z-score is
    (amount - batch mean) / batch sample deviation, rounded; null for one row or no spread;
    the outlier flag needs |rounded z| >= the cut-off."""
    amounts = df.groupBy(*B, "amount").agg(F.count(F.lit(1)).alias("_c"))
    ranks = amount_ranks(amounts, settings)
    stats = df.groupBy(*B).agg(
        # The average of a decimal would be rounded; its sum is exact.
        (F.sum("amount").cast("double") / F.count("amount")).alias("_mean"),
        F.stddev_samp("amount").alias("_sd"),
    )
    z = F.round((F.col("amount").cast("double") - F.col("_mean")) / F.nullif(F.col("_sd"), F.lit(0.0)),
                settings.stat_scale)
    return (
        ranks.join(stats, B)
        .withColumn("amount_z_score", z)
        .withColumn("amount_outlier_flag",
                    F.coalesce(F.abs(F.col("amount_z_score")) >= settings.outlier_z, F.lit(False)))
        .select(*B, "amount", "amount_percentile", "amount_z_score", "amount_outlier_flag")
    )


# ---------------------------------------------------------------- repeat behaviour

def pattern_key(df: DataFrame) -> DataFrame:
    """SHA-256 of the 2-place amount and the first five features, joined by '||'."""
    parts = [F.col("amount").cast("string")] + [F.col(f).cast("string") for f in C.SILVER_FEATURES[:5]]
    return df.withColumn("pattern_key", F.sha2(F.concat_ws("||", *parts), 256))


def _bucket_with_overlap(df: DataFrame, width: int, overlap: int) -> DataFrame:
    """Tag rows with a time bucket; rows within `overlap` seconds of the next bucket are
    also copied into it (marked `_copy`), so a look-back of up to `overlap` seconds from
    any row stays inside its own bucket."""
    if overlap > width:
        raise ValueError("bucket width must cover the look-back window")
    bucket = F.floor(F.col("time") / width)
    orig = df.withColumn("_b", bucket).withColumn("_copy", F.lit(False))
    copies = (
        df.filter(F.col("time") >= (bucket + 1) * width - overlap)
        .withColumn("_b", bucket + 1)
        .withColumn("_copy", F.lit(True))
    )
    return orig.unionByName(copies)


def rapid_repeat(df: DataFrame, settings: C.RiskSettings = C.DEFAULT_RISK) -> DataFrame:
    """Add `rapid_repeat_flag`: whether the row has a `rapid_gap`."""
    return rapid_gap(df, settings).withColumn("rapid_repeat_flag", F.col("rapid_gap").isNotNull()).drop("rapid_gap")


def rapid_gap(df: DataFrame, settings: C.RiskSettings = C.DEFAULT_RISK) -> DataFrame:
    """Add `rapid_gap`: the seconds since the row just before it in its batch, ordered by
    (time, transaction_id), if that has the same amount and is at most `rapid_repeat_seconds`
    earlier; else null. A different amount in between breaks the repeat; the first of a pair
    has no gap. The ids are texts as in Silver, or the bytes of their hashes, in the same order."""
    gap = settings.rapid_repeat_seconds
    seg = [*B, "time", "_p"]
    digits = F.hex("transaction_id") if dict(df.dtypes)["transaction_id"] == "binary" else F.substring("transaction_id", 5, 64)
    rows = df.withColumn("_p", F.substring(digits, 1, settings.rapid_split_hex_digits))
    in_seg = Window.partitionBy(*seg).orderBy("transaction_id")
    rows = rows.withColumn("_prev_amount", F.lag("amount").over(in_seg)).withColumn(
        "_rn", F.row_number().over(in_seg)
    )
    summary = rows.groupBy(*seg).agg(
        F.min_by("amount", "transaction_id").alias("_first_amount"),
        F.max_by("amount", "transaction_id").alias("_last_amount"),
    )
    tagged = _bucket_with_overlap(summary, settings.rapid_bucket_seconds, gap)
    across = Window.partitionBy(*B, "_b").orderBy("time", "_p")
    firsts = (
        tagged.withColumn("_pt", F.lag("time").over(across))
        .withColumn("_pa", F.lag("_last_amount").over(across))
        .filter(~F.col("_copy"))
        .select(
            *seg,
            F.when((F.col("time") - F.col("_pt") <= gap) & (F.col("_pa") == F.col("_first_amount")),
                   F.col("time") - F.col("_pt")).alias("_first_gap"),
        )
    )
    since = F.when(F.col("_rn") == 1, F.col("_first_gap")).when(F.col("_prev_amount") == F.col("amount"), F.lit(0))
    return (
        rows.join(firsts, seg, "left")
        .withColumn("rapid_gap", since)
        .drop("_p", "_prev_amount", "_rn", "_first_gap")
    )


def repeated_pattern_flags(df: DataFrame, settings: C.RiskSettings = C.DEFAULT_RISK) -> DataFrame:
    """Per batch, pattern key and second: whether the batch holds more than one row with
    that key from `pattern_window_seconds` before up to that second (same-second rows flag
    each other)."""
    return pattern_gaps(df, settings).select(
        *B, "pattern_key", "time", F.col("pattern_gap").isNotNull().alias("repeated_anonymized_pattern_flag"))


def pattern_gaps(df: DataFrame, settings: C.RiskSettings = C.DEFAULT_RISK) -> DataFrame:
    """Per batch, pattern key and second: `pattern_gap`, the seconds since another row with that
    key, 0 if one falls in the same second; null beyond `pattern_window_seconds`."""
    window = settings.pattern_window_seconds
    keys = [*B, "pattern_key", "time"]
    per_second = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    tagged = _bucket_with_overlap(per_second, settings.pattern_bucket_seconds, window)
    since = F.col("time") - F.lag("time").over(Window.partitionBy(*B, "pattern_key", "_b").orderBy("time"))
    return (
        tagged.withColumn("_since", F.when(F.col("_c") > 1, F.lit(0)).otherwise(since))
        .filter(~F.col("_copy"))
        .select(*keys, F.when(F.col("_since") <= window, F.col("_since")).alias("pattern_gap"))
    )


def repeated_pattern(df: DataFrame, settings: C.RiskSettings = C.DEFAULT_RISK) -> DataFrame:
    return df.join(repeated_pattern_flags(df, settings), [*B, "pattern_key", "time"])


# ---------------------------------------------------------------- review score

def review_scores(df: DataFrame) -> DataFrame:
    """Additive rule score, priority and plain-language reasons. The historical label
    plays no part."""
    rapid = F.col("rapid_repeat_flag")
    pattern = F.col("repeated_anonymized_pattern_flag")
    extreme = F.col("amount_bucket").isin(*C.EXTREME_BUCKETS)
    outlier = F.col("amount_outlier_flag")
    night_extreme = (F.col("time_of_day") == "Night") & extreme
    rapid_business = rapid & (F.col("time_band") == "Business Hours")

    def pts(cond: Column, weight: int) -> Column:
        return F.when(cond, F.lit(weight)).otherwise(F.lit(0))

    score = (
        pts(rapid, C.WEIGHT_RAPID_REPEAT) + pts(pattern, C.WEIGHT_REPEATED_PATTERN)
        + pts(extreme, C.WEIGHT_EXTREME_AMOUNT) + pts(outlier, C.WEIGHT_OUTLIER)
        + pts(night_extreme | rapid_business, C.WEIGHT_CONTEXT)
    ).cast("int")
    reason = X.join_present("; ", [
        (rapid, C.REASON_RAPID_REPEAT),
        (pattern, C.REASON_REPEATED_PATTERN),
        (extreme, C.REASON_EXTREME_AMOUNT),
        (outlier, C.REASON_OUTLIER),
        (night_extreme, C.REASON_NIGHT_EXTREME),
        (rapid_business, C.REASON_RAPID_BUSINESS),
    ], C.REASON_NONE)
    return (
        df.withColumn("review_score", score)
        .withColumn("review_priority", X.priority_from_score(F.col("review_score")))
        .withColumn("risk_reason", reason)
    )


def repeat_window_study(silver: DataFrame, rapid_windows: tuple[int, ...] = (5, 10, 60, 300),
                        pattern_windows: tuple[int, ...] = (60, 300, 3600)) -> DataFrame:
    """What other windows of the two repeat rules would change, one row per pair of windows:
    flagged rows, rows and past fraud by priority, and rows whose priority would differ from
    the one in `silver`.

    The seconds since a repeat are found once, for the widest windows. Rows are then counted by
    everything that a score depends on, and only these few counts are scored for every pair."""
    widest = replace(C.DEFAULT_RISK, rapid_repeat_seconds=max(rapid_windows), pattern_window_seconds=max(pattern_windows),
                     rapid_bucket_seconds=max(C.DEFAULT_RISK.rapid_bucket_seconds, *rapid_windows),
                     pattern_bucket_seconds=max(C.DEFAULT_RISK.pattern_bucket_seconds, *pattern_windows))
    rows = pattern_key(silver).withColumnRenamed("review_priority", "published_priority").select(
        *B, "transaction_id", "time", "amount", "pattern_key", "amount_bucket", "time_of_day", "time_band",
        "amount_outlier_flag", "fraud_label", "published_priority")
    rows = rapid_gap(rows, widest).join(pattern_gaps(rows, widest), [*B, "pattern_key", "time"])

    def least_window(gap: str, windows: tuple[int, ...]) -> Column:
        return F.coalesce(*[F.when(F.col(gap) <= w, F.lit(w)) for w in sorted(windows)])

    counts = rows.groupBy(
        least_window("rapid_gap", rapid_windows).alias("_rapid"), least_window("pattern_gap", pattern_windows).alias("_pattern"),
        "amount_bucket", "time_of_day", "time_band", "amount_outlier_flag", "fraud_label", "published_priority",
    ).agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.array(*[F.struct(F.lit(a).alias("rapid_window_seconds"), F.lit(b).alias("pattern_window_seconds"))
                      for a in rapid_windows for b in pattern_windows])
    keys = ["rapid_window_seconds", "pattern_window_seconds"]
    scored = review_scores(counts.select("*", F.inline(pairs)).withColumns({
        "rapid_repeat_flag": F.coalesce(F.col("_rapid") <= F.col(keys[0]), F.lit(False)),
        "repeated_anonymized_pattern_flag": F.coalesce(F.col("_pattern") <= F.col(keys[1]), F.lit(False)),
    }))
    high = F.col("review_priority") == "High"
    figures = {
        "rapid_repeat_count": F.col("rapid_repeat_flag"),
        "repeated_pattern_count": F.col("repeated_anonymized_pattern_flag"),
        "high_count": high,
        "medium_count": F.col("review_priority") == "Medium",
        "low_count": F.col("review_priority") == "Low",
        "high_fraud_count": high & (F.col("fraud_label") == "Fraud"),
        "changed_count": F.col("review_priority") != F.col("published_priority"),
    }
    found = scored.groupBy(*keys).agg(*[F.sum(F.when(c, F.col("_n")).otherwise(0)).alias(n) for n, c in figures.items()])
    every = silver.sparkSession.range(1).select(F.inline(pairs))
    return every.join(found, keys, "left").select(*keys, *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in figures])


# ---------------------------------------------------------------- whole transform

def score_standardized(valid: DataFrame, settings: C.RiskSettings = C.DEFAULT_RISK) -> DataFrame:
    """Time, amount, repeat and score columns on standardized valid rows.

    Every per-batch feature is computed on the few columns that it depends on. The whole rows,
    with all their source values, are shuffled only once, to join the features by transaction.
    Until then hashes are bytes, at half the length, and columns that follow from others are left out."""
    packed = F.unhex("record_hash")
    rows = valid.withColumn("transaction_id", packed).drop("record_hash")
    base = pattern_key(valid).select(*B, packed.alias("transaction_id"), "time", "amount", F.unhex("pattern_key").alias("pattern_key"))
    features = (
        rapid_repeat(base, settings)
        .join(amount_statistics(base, settings), [*B, "amount"])
        .join(repeated_pattern_flags(base, settings), [*B, "pattern_key", "time"])
        .drop("time", "amount", "pattern_key")
    )
    joined = rows.join(features, [*B, "transaction_id"]).withColumn("record_hash", _hex_text("transaction_id"))
    return review_scores(time_features(joined.withColumn("transaction_id", F.concat(F.lit("txn_"), F.col("record_hash")))))


def silver_from_flagged(flagged: DataFrame, settings: C.RiskSettings = C.DEFAULT_RISK) -> DataFrame:
    return score_standardized(standardize_valid_rows(flagged), settings).select(*SILVER_COLUMNS)


def silver_transactions(bronze: DataFrame, settings: C.RiskSettings = C.DEFAULT_RISK) -> DataFrame:
    """Bronze rows of any number of batches to scored Silver rows (59 columns)."""
    return silver_from_flagged(flagged_records(bronze), settings)


def silver_batch_ledger(bronze: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """Per batch: Bronze rows in, duplicates and invalid rows removed, Silver rows out.

    One aggregate per record hash (the dedupe itself) and one per batch; the removal
    counts and the Silver count add up to the Bronze count. Where the flagged records of
    `bronze` are written already, they are counted instead of hashing all rows again."""
    if flagged is not None:
        loaded = bronze.groupBy(*B).agg(F.first("source_s3_uri").alias("source_s3_uri"), F.count(F.lit(1)).alias("bronze_row_count"))
        distinct = flagged.groupBy(*B).agg(
            F.count(F.lit(1)).alias("_distinct"), F.count_if(F.col("validation_status") == "VALID").alias("silver_row_count"))
        return _removal_counts(loaded.join(distinct, B))
    per_record = with_record_hash(bronze).transform(validation_flags).groupBy(*B, "record_hash").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("source_s3_uri").alias("source_s3_uri"),
        F.first(~F.col("has_nulls") & F.col("is_valid_amount") & F.col("is_valid_class")).alias("_valid"),
    )
    per_batch = per_record.groupBy(*B).agg(
        F.first("source_s3_uri").alias("source_s3_uri"),
        F.sum("_copies").alias("bronze_row_count"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("_valid")).alias("silver_row_count"),
    )
    return _removal_counts(per_batch)


def _removal_counts(per_batch: DataFrame) -> DataFrame:
    return per_batch.select(
        *B, "source_s3_uri", "bronze_row_count",
        (F.col("bronze_row_count") - F.col("_distinct")).alias("duplicate_rows_removed"),
        (F.col("_distinct") - F.col("silver_row_count")).alias("invalid_rows_removed"),
        "silver_row_count",
        F.lit(C.STATUS_SUCCESS).alias("status"),
    )
