"""Review-queue analytics under analysts' saved filters.

A saved filter (request) restricts four categories by value lists, the transaction date
and amount by inclusive ranges, and the transaction id by a case-insensitive regular
expression. Requests are matched to queue rows with an equi-join: each request is
expanded to the category combinations it accepts (at most 3 x 4 x 2 x 5 = 120, because
every category comes from a fixed vocabulary), so the join emits only rows whose
categories match, and the remaining range and id conditions are filters on those pairs.
No request is compared with every queue row.

Figures need no single rows. The queue is first reduced to cells of equal categories, date and
rapid-repeat flag whose amounts lie between the same two bounds of the saved filters. A filter
accepts a cell whole or not at all, so figures from cells are exact, and the cells are few
however long the queue is. Only filters with an id search are matched on rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions import expressions as X
from txnrisk.operators.joins import broadcast_if_bounded

CATEGORY_DOMAINS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("priorities", "review_priority", C.PRIORITIES),
    ("time_segments", "time_segment", C.TIME_SEGMENTS),
    ("time_windows", "time_window", C.TIME_BANDS),
    ("amount_ranges", "amount_range", C.AMOUNT_BUCKETS),
)
# Most category combinations one saved filter can accept.
MAX_COMBOS_PER_REQUEST = math.prod(len(domain) for _, _, domain in CATEGORY_DOMAINS)

DISPLAY_COLUMNS: tuple[str, ...] = (
    "review_priority", "review_transaction_id", "transaction_time", "transaction_amount", "amount_range",
    "time_segment", "time_window", "rapid_repeat_indicator", "amount_deviation_score",
    "amount_percentile_rank",
)

def working_order() -> list[Column]:
    """Analysts' working order: priority rank, rapid repeats first, higher percentile,
    newer, then id."""
    return [
        X.priority_rank(F.col("review_priority")).asc(),
        F.col("rapid_repeat_indicator").desc(),
        F.col("amount_percentile_rank").desc(),
        F.col("transaction_time").desc(),
        F.col("review_transaction_id").asc(),
    ]


def strip_text(col: Column) -> Column:
    """Trim Unicode white space (including no-break spaces) from both ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


# ---------------------------------------------------------------- id search

def valid_patterns(spark: SparkSession, patterns: Sequence[str]) -> set[str]:
    """The search texts that compile as regular expressions.

    Spark raises on an invalid pattern, so each distinct search text of the saved
    filters (a small parameter table, never data) is compiled once up front; the
    optimizer folds the constant expression, so no job runs."""
    ok = set()
    one = spark.range(1)
    for p in patterns:
        try:
            one.select(F.lit("x").rlike("(?i)" + p)).collect()
            ok.add(p)
        except PySparkException as error:
            if error.getCondition() != "INVALID_PARAMETER_VALUE.PATTERN":
                raise
    return ok


def id_search_condition(found: Column, search: Column) -> Column:
    """True when the trimmed search is blank, or when it is among the searches `found` in an id."""
    s = strip_text(search)
    return F.coalesce(s == "", F.lit(True)) | F.array_contains(found, s)


def searches_found(id_col: Column, valid: Sequence[str]) -> Column:
    """Which of the search texts an id contains, each read as a case-insensitive regular
    expression. Every text is a constant pattern, compiled once; an invalid one matches nothing."""
    hits = [F.when(id_col.rlike("(?i)" + p), F.lit(p)) for p in valid]
    return F.array_compact(F.array(*hits)) if hits else F.array().cast("array<string>")


# ---------------------------------------------------------------- single filter (dashboard)

def filter_queue(queue: DataFrame, priorities: Sequence[str] = (), segments: Sequence[str] = (),
                 windows: Sequence[str] = (), ranges: Sequence[str] = (),
                 date_from: date | None = None, date_to: date | None = None,
                 amount_min: float | None = None, amount_max: float | None = None,
                 search: str | None = None) -> DataFrame:
    """Queue rows meeting every given filter; empty lists and None bounds do not restrict.
    List values match ignoring case and surrounding spaces."""
    cond = F.lit(True)
    for values, col in ((priorities, "review_priority"), (segments, "time_segment"),
                        (windows, "time_window"), (ranges, "amount_range")):
        wanted = sorted({v.strip().lower() for v in values if v is not None})
        if values:
            cond = cond & F.lower(F.col(col)).isin(wanted)
    day = F.to_date("transaction_time")
    if date_from is not None:
        cond = cond & (day >= F.lit(date_from))
    if date_to is not None:
        cond = cond & (day <= F.lit(date_to))
    if amount_min is not None:
        cond = cond & (F.col("transaction_amount") >= F.lit(amount_min))
    if amount_max is not None:
        cond = cond & (F.col("transaction_amount") <= F.lit(amount_max))
    text = (search or "").strip()
    if text:
        cond = cond & F.col("review_transaction_id").rlike("(?i)" + text)
    return queue.filter(cond)


def normalize_queue(queue: DataFrame) -> DataFrame:
    """The ten display columns with coerced values and the transaction date."""
    return queue.select(
        "review_transaction_id",
        F.col("transaction_time").try_cast("timestamp_ntz").alias("transaction_time"),
        F.coalesce(F.col("transaction_amount").try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
        .alias("transaction_amount"),
        "amount_range", "time_segment", "time_window",
        F.when(F.col("rapid_repeat_indicator"), F.lit(1)).otherwise(F.lit(0)).alias("rapid_repeat_indicator"),
        "amount_deviation_score", "amount_percentile_rank", "review_priority",
        F.to_date(F.col("transaction_time").try_cast("timestamp_ntz")).alias("transaction_date"),
    )


# ---------------------------------------------------------------- saved filters

def normalize_requests(requests: DataFrame) -> DataFrame:
    """Saved filters with each category list turned into the canonical values it accepts
    (all of them when the list is null or empty; unknown values accept nothing), the
    trimmed search text and the row count wanted."""
    cols = [F.col("request_id")]
    for list_col, _, domain in CATEGORY_DOMAINS:
        dom = F.array(*[F.lit(v) for v in domain])
        wanted = F.transform(F.col(list_col), lambda x: F.lower(strip_text(x)))
        accepted = F.when(F.col(list_col).isNull() | (F.size(list_col) == 0), dom).otherwise(
            F.filter(dom, lambda d: F.array_contains(wanted, F.lower(d)))
        )
        cols.append(accepted.alias(f"_acc_{list_col}"))
    n = F.coalesce(F.col("row_limit"), F.lit(C.QUEUE_ROWS_DEFAULT))
    cols += [
        "date_from", "date_to", "amount_min", "amount_max",
        F.col("id_search"),
        F.least(F.greatest(n, F.lit(C.QUEUE_ROWS_MIN)), F.lit(C.QUEUE_ROWS_MAX)).alias("rows_wanted"),
    ]
    return requests.select(*cols)


def request_combinations(requests: DataFrame) -> DataFrame:
    """One row per request and accepted category combination (at most 120 per request)."""
    df = normalize_requests(requests)
    for list_col, col, _ in CATEGORY_DOMAINS:
        df = df.withColumn(f"_m_{col}", F.explode(f"_acc_{list_col}")).drop(f"_acc_{list_col}")
    return df


def match_requests(spark: SparkSession, queue: DataFrame, requests: DataFrame,
                   max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Pairs of (request, queue row) where the row meets the request's filter.

    The accepted-combination table has at most 120 rows per request; it is broadcast after
    a row-count check (a shuffle join beyond it)."""
    patterns = [
        r["_s"] for r in requests.select(strip_text(F.col("id_search")).alias("_s"))
        .filter(F.col("_s").isNotNull() & (F.col("_s") != "")).distinct().collect()
    ]
    valid = valid_patterns(spark, patterns)
    combos = broadcast_if_bounded(request_combinations(requests), max_broadcast_rows)
    searched = queue.withColumn("_found", searches_found(F.col("review_transaction_id"), sorted(valid)))
    keys = [searched[col] == combos[f"_m_{col}"] for _, col, _ in CATEGORY_DOMAINS]
    joined = searched.join(combos, keys)
    day = F.to_date(joined["transaction_time"])
    amt = joined["transaction_amount"]
    cond = (
        (joined["date_from"].isNull() | (day >= joined["date_from"]))
        & (joined["date_to"].isNull() | (day <= joined["date_to"]))
        & (joined["amount_min"].isNull() | (amt >= joined["amount_min"]))
        & (joined["amount_max"].isNull() | (amt <= joined["amount_max"]))
        & id_search_condition(joined["_found"], joined["id_search"])
    )
    return joined.filter(cond).select("request_id", "rows_wanted", *[searched[c] for c in queue.columns])


CELL = ("review_priority", "time_segment", "time_window", "amount_range", "transaction_date", "rapid_repeat_indicator")


def _cells(counted: DataFrame, *keys: str) -> DataFrame:
    """Cells with n rows, their amount, and the least and greatest amount; `counted` has one row
    for each key and amount, with its number of rows."""
    amount = F.col("transaction_amount")
    return counted.groupBy(*keys).agg(
        F.sum("_n").alias("n"), F.sum((amount * F.col("_n")).cast("decimal(28,2)")).alias("amount"),
        F.min(amount).alias("low_amount"), F.max(amount).alias("high_amount"))


def cells_of_matches(matches: DataFrame) -> DataFrame:
    """The cells of single matching rows."""
    counted = matches.withColumn("transaction_date", F.to_date("transaction_time")).withColumn("_n", F.lit(1))
    return _cells(counted, "request_id", *CELL)


def match_cells(spark: SparkSession, queue: DataFrame, requests: DataFrame,
                max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Cells of the queue that meet each request's filter: request_id, the CELL columns, n,
    amount, low_amount and high_amount."""
    searching = F.coalesce(strip_text(F.col("id_search")) != "", F.lit(False))
    plain = requests.filter(~searching)
    # Saved filters are a small table, and so are their distinct bounds.
    bounds = sorted({b for r in plain.select("amount_min", "amount_max").distinct().collect() for b in r if b is not None})
    amounts = queue.withColumn("transaction_date", F.to_date("transaction_time")).groupBy(*CELL, "transaction_amount").agg(
        F.count(F.lit(1)).alias("_n"))
    amount = F.col("transaction_amount")
    # Bounds below and up to an amount: equal numbers mean the same side of every bound.
    known = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<double>")
    band = F.size(F.filter(known, lambda b: b < amount)) + F.size(F.filter(known, lambda b: b <= amount))
    cube = _cells(amounts.withColumn("_band", band), *CELL, "_band")

    combos = broadcast_if_bounded(request_combinations(plain), max_broadcast_rows)
    joined = cube.join(combos, [cube[col] == combos[f"_m_{col}"] for _, col, _ in CATEGORY_DOMAINS])
    day = F.col("transaction_date")
    from_cube = joined.filter(
        (F.col("date_from").isNull() | (day >= F.col("date_from"))) & (F.col("date_to").isNull() | (day <= F.col("date_to")))
        & (F.col("amount_min").isNull() | (F.col("low_amount") >= F.col("amount_min")))
        & (F.col("amount_max").isNull() | (F.col("high_amount") <= F.col("amount_max"))))
    columns = ["request_id", *CELL, "n", "amount", "low_amount", "high_amount"]
    if requests.filter(searching).isEmpty():
        return from_cube.select(columns)
    found = match_requests(spark, queue, requests.filter(searching), max_broadcast_rows)
    return from_cube.select(columns).unionByName(cells_of_matches(found).select(columns))


def _rows_with(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def _zero_amount() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def queue_kpis(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, also without matches: count, total amount, High and Medium counts,
    rapid repeats."""
    agg = cells.groupBy("request_id").agg(
        F.sum("n").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        _rows_with(F.col("review_priority") == "High").alias("high_count"),
        _rows_with(F.col("review_priority") == "Medium").alias("medium_count"),
        _rows_with(F.col("rapid_repeat_indicator")).alias("rapid_repeat_count"),
    )
    return requests.select("request_id").join(agg, "request_id", "left").select(
        "request_id",
        F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("transaction_count"),
        F.coalesce(F.col("total_amount"), _zero_amount()).cast("decimal(28,2)").alias("total_amount"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("high_count", "medium_count", "rapid_repeat_count")],
    )


def _with_domain(requests: DataFrame, name: str, values: Sequence[str]) -> DataFrame:
    return requests.select("request_id", F.explode(F.array(*[F.lit(v) for v in values])).alias(name))


def priority_snapshot(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Count and amount per priority, always the three priorities per request."""
    agg = cells.groupBy("request_id", "review_priority").agg(
        F.sum("n").alias("transaction_count"),
        F.sum("amount").alias("transaction_amount"),
    )
    return _with_domain(requests, "review_priority", C.PRIORITIES).join(
        agg, ["request_id", "review_priority"], "left"
    ).select(
        "request_id", "review_priority",
        F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("transaction_count"),
        F.coalesce(F.col("transaction_amount"), _zero_amount()).cast("decimal(28,2)")
        .alias("transaction_amount"),
    )


def daily_volume(cells: DataFrame) -> DataFrame:
    """Count and amount per request and transaction date with matches."""
    return cells.groupBy("request_id", "transaction_date").agg(
        F.sum("n").alias("transaction_count"),
        F.sum("amount").cast("decimal(28,2)").alias("transaction_amount"),
    )


def priority_crosstab(cells: DataFrame, dimension: str = "time_segment") -> DataFrame:
    """Per request and `dimension` value with matches: High, Medium and Low counts."""
    return cells.groupBy("request_id", dimension).agg(
        *[_rows_with(F.col("review_priority") == p).alias(f"{p.lower()}_count") for p in C.PRIORITIES]
    )


def priority_mix(cells: DataFrame,
                 dimensions: Sequence[str] = ("time_window", "transaction_date", "time_segment")) -> DataFrame:
    """Each priority's share of the matching rows of every dimension value (dates as ISO
    text). Rows are first reduced to counts per category cell, then stacked by dimension."""
    per_cell = cells.groupBy(
        "request_id", "time_window", "transaction_date",
        "time_segment", "review_priority",
    ).agg(F.sum("n").alias("_n"))
    stacked = per_cell.select(
        "request_id", "review_priority", "_n",
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value"))
            for d in dimensions
        ])).alias("_d"),
    ).select("request_id", "_d.dimension", "_d.dimension_value", "review_priority", "_n")
    per_value = stacked.groupBy("request_id", "dimension", "dimension_value").agg(
        F.sum("_n").alias("_total"),
        *[F.sum(F.when(F.col("review_priority") == p, F.col("_n")).otherwise(0)).alias(f"_{p}")
          for p in C.PRIORITIES],
    )
    return per_value.select(
        "request_id", "dimension", "dimension_value",
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("review_priority"), F.col(f"_{p}").alias("transaction_count"))
            for p in C.PRIORITIES
        ])).alias("_p"), "_total",
    ).select(
        "request_id", "dimension", "dimension_value", "_p.review_priority",
        F.col("_p.transaction_count").cast("bigint").alias("transaction_count"),
        (F.col("_p.transaction_count") / F.col("_total")).alias("share"),
    )


def _money(col: Column) -> Column:
    return F.concat(F.lit("$"), F.format_number(col, 2))


def amount_range_profile(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """All five amount buckets per request: count, amount, High count, smallest and
    largest amount, amount in thousands and a readable range label."""
    agg = cells.groupBy("request_id", "amount_range").agg(
        F.sum("n").alias("transaction_count"),
        F.sum("amount").alias("transaction_amount"),
        _rows_with(F.col("review_priority") == "High").alias("high_count"),
        F.min("low_amount").alias("low_amount"),
        F.max("high_amount").alias("high_amount"),
    )
    out = _with_domain(requests, "amount_range", C.AMOUNT_BUCKETS).join(
        agg, ["request_id", "amount_range"], "left"
    )
    amount = F.coalesce(F.col("transaction_amount"), _zero_amount()).cast("decimal(28,2)")
    count = F.coalesce("transaction_count", F.lit(0)).cast("bigint")
    return out.select(
        "request_id", "amount_range", count.alias("transaction_count"), amount.alias("transaction_amount"),
        F.coalesce("high_count", F.lit(0)).cast("bigint").alias("high_count"),
        F.col("low_amount").cast("decimal(18,2)").alias("low_amount"),
        F.col("high_amount").cast("decimal(18,2)").alias("high_amount"),
        (amount.cast("double") / 1000).alias("amount_thousands"),
        F.when(count == 0, F.lit("No transactions after filters")).otherwise(
            F.concat(_money(F.col("low_amount")), F.lit(" to "), _money(F.col("high_amount")))
        ).alias("range_label"),
    )


def amount_range_share(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Each bucket's percentage of the request's matching count and amount (ten rows per
    request; 0 when the request matched nothing)."""
    prof = amount_range_profile(cells, requests)
    stacked = prof.select(
        "request_id", "amount_range",
        F.explode(F.array(
            F.struct(F.lit("count").alias("measure"), F.col("transaction_count").cast("double").alias("value")),
            F.struct(F.lit("amount").alias("measure"),
                     F.col("transaction_amount").cast("double").alias("value")),
        )).alias("_m"),
    ).select("request_id", "_m.measure", "amount_range", "_m.value")
    # Each (request, measure) group holds exactly five rows.
    total = F.sum("value").over(Window.partitionBy("request_id", "measure"))
    return stacked.withColumn(
        "percentage",
        F.when(total == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("value") / total),
    )


def top_review_queue(matches: DataFrame) -> DataFrame:
    """Per request, the first `rows_wanted` matching rows in working order.

    The literal cap lets Spark keep at most that many rows per request in every task
    before the shuffle, so a request that matches everything is still a bounded group."""
    w = Window.partitionBy("request_id").orderBy(*working_order())
    ranked = matches.withColumn("position", F.row_number().over(w)).filter(
        (F.col("position") <= C.QUEUE_ROWS_MAX) & (F.col("position") <= F.col("rows_wanted"))
    )
    return ranked.select("request_id", F.col("position").cast("int").alias("position"), *DISPLAY_COLUMNS)


def filter_domains(queue: DataFrame) -> DataFrame:
    """Filter choices: distinct category values in display order (preferred values first,
    then the rest alphabetically), and the date and amount bounds."""
    cats = list(C.PREFERRED_FILTER_VALUES)
    values = queue.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(c).cast("string").alias("value")) for c in cats
    ])).alias("_c")).select("_c.*").filter(F.col("value").isNotNull()).distinct()
    pref = None
    for c, vals in C.PREFERRED_FILTER_VALUES.items():
        arr = F.array_position(F.array(*[F.lit(v) for v in vals]), F.col("value"))
        pref = F.when(F.col("category") == c, arr) if pref is None else pref.when(F.col("category") == c, arr)
    ordered = values.withColumn("_pref", pref)
    # Distinct values per category come from small fixed vocabularies, so each window is tiny.
    w = Window.partitionBy("category").orderBy(
        (F.col("_pref") == 0).asc(), F.col("_pref").asc(), F.col("value").asc()
    )
    listed = ordered.select("category", "value", F.row_number().over(w).cast("int").alias("position"))
    bounds = queue.agg(
        F.min(F.to_date("transaction_time")).alias("min_date"),
        F.max(F.to_date("transaction_time")).alias("max_date"),
        F.min("transaction_amount").alias("min_amount"),
        F.max("transaction_amount").alias("max_amount"),
    ).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(c).cast("string").alias("value"))
        for c in ("min_date", "max_date", "min_amount", "max_amount")
    ])).alias("_b")).select("_b.*").filter(F.col("value").isNotNull()).withColumn("position", F.lit(1))
    return listed.unionByName(bounds)


# ---------------------------------------------------------------- top-k questions

def _numbered_top(df: DataFrame, order: Sequence[Column], n: int, cols: Sequence[str]) -> DataFrame:
    """The first `n` rows in `order`, numbered. Spark takes them with a bounded per-task
    top-n; the numbering window then sees at most `n` rows."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *cols)


def recent_high_priority(queue: DataFrame, n: int = 100, segment: str | None = None) -> DataFrame:
    """Newest High-priority rows (priority matched ignoring case), optionally in one segment."""
    df = queue.filter(F.lower(F.col("review_priority")) == "high")
    if segment is not None:
        df = df.filter(X.loose_category(F.col("time_segment")) == X.loose_category(F.lit(segment)))
    return _numbered_top(
        df, [F.col("transaction_time").desc(), F.col("review_transaction_id").asc()], n,
        ["review_transaction_id", "transaction_time", "transaction_amount", "amount_range", "time_segment",
         "review_score", "review_reason"],
    )


def top_scored_in_segment(queue: DataFrame, priority: str, segment: str, min_amount: float,
                          n: int = 100) -> DataFrame:
    """Best-scored rows of one priority and segment above an amount; category words match
    loosely ('EARLY_MORNING' reads as 'Morning')."""
    df = queue.filter(
        (X.loose_category(F.col("review_priority")) == X.loose_category(F.lit(priority)))
        & (X.loose_category(F.col("time_segment")) == X.loose_category(F.lit(segment)))
        & (F.col("transaction_amount") > F.lit(min_amount))
    )
    return _numbered_top(
        df, [F.col("review_score").desc(), F.col("transaction_time").desc(),
             F.col("review_transaction_id").asc()], n,
        ["review_transaction_id", "transaction_time", "transaction_amount", "time_segment", "review_score",
         "review_priority", "review_reason"],
    )


def largest_transactions(queue: DataFrame, n: int = 20) -> DataFrame:
    return _numbered_top(
        queue, [F.col("transaction_amount").desc(), F.col("transaction_time").desc(),
                F.col("review_transaction_id").asc()], n,
        ["review_transaction_id", "transaction_time", "transaction_amount", "amount_range", "review_score",
         "review_priority", "time_segment"],
    )


# ---------------------------------------------------------------- queue rows by batch

def queue_rows_for_batch(queue: DataFrame, raw: DataFrame) -> DataFrame:
    """Queue rows joined back to the batches holding their id; a record kept in k batches
    gives k queue rows, each matching all k batches."""
    ids = raw.select(*C.BATCH_KEY, X.packed_id(F.col("transaction_id")).alias("_id"))
    packed = queue.withColumn("_id", X.packed_id(F.col("review_transaction_id"))).drop("review_transaction_id")
    rows = ids.join(packed, "_id").withColumn("review_transaction_id", X.unpacked_id(F.col("_id")))
    return rows.select(*C.BATCH_KEY, *queue.columns)


def top_batch_review_queue(by_batch: DataFrame, n: int = 100) -> DataFrame:
    w = Window.partitionBy(*C.BATCH_KEY).orderBy(*working_order())
    ranked = by_batch.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    return ranked.select(*C.BATCH_KEY, F.col("position").cast("int").alias("position"), *DISPLAY_COLUMNS)


def batch_priority_distribution(by_batch: DataFrame) -> DataFrame:
    return by_batch.groupBy(*C.BATCH_KEY, "review_priority").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.round(F.sum("transaction_amount"), 2).cast("decimal(28,2)").alias("transaction_amount"),
    )


def reconcile_queue(raw: DataFrame, by_batch: DataFrame) -> DataFrame:
    """Per batch: RAW rows against queue rows carrying the batch's ids."""
    raw_n = raw.groupBy(*C.BATCH_KEY).agg(F.count(F.lit(1)).alias("raw_rows"))
    q_n = by_batch.groupBy(*C.BATCH_KEY).agg(F.count(F.lit(1)).alias("queue_rows"))
    return raw_n.join(q_n, list(C.BATCH_KEY), "left").select(
        *C.BATCH_KEY, "raw_rows", F.coalesce("queue_rows", F.lit(0)).cast("bigint").alias("queue_rows"),
    ).withColumn(
        "check_status", F.when(F.col("raw_rows") == F.col("queue_rows"), "PASS").otherwise("FAIL")
    )
