"""Landing-file intake decisions: which listed objects are new, which repeat content
already loaded or arriving together, which fail the header contract, and where each
handled file goes. Everything is a join or an aggregate over the listing tables; file
contents are only touched through per-file aggregates of their rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.functions import expressions as X
from txnrisk.operators.ordering import ordered_position


def listed_objects(files: DataFrame, settings: C.LandingSettings = C.DEFAULT_LANDING) -> DataFrame:
    """Listed objects that are not folder markers, with their derived identifiers."""
    return (
        files.filter(~F.col("object_key").endswith("/"))
        .select(
            "object_key",
            X.unquote(F.col("etag")).alias("etag"),
            "last_modified",
            "size_bytes",
            X.run_key(F.col("object_key"), F.col("etag")).alias("run_key"),
            X.base_name(F.col("object_key")).alias("source_file_name"),
            X.batch_id_from_etag(F.col("etag"), settings).alias("batch_id"),
            X.object_uri(F.col("object_key"), settings).alias("source_s3_uri"),
        )
    )


def _arrival_rank(df: DataFrame, name: str = "arrival_rank") -> DataFrame:
    return ordered_position(
        df, F.to_date("last_modified"), [F.col("last_modified"), F.col("object_key")], name
    )


def discover_new_files(files: DataFrame, seen: DataFrame, start_after: datetime | None,
                       settings: C.LandingSettings = C.DEFAULT_LANDING) -> DataFrame:
    """Objects not yet handled and modified after `start_after`, numbered oldest first.

    A key seen with an older ETag is new again, because the cursor holds 'key:etag'."""
    listed = listed_objects(files, settings).join(
        seen.select("run_key"), "run_key", "left_anti"
    )
    if start_after is not None:
        listed = listed.filter(F.col("last_modified") > F.lit(start_after))
    return _arrival_rank(listed).select(
        "object_key", "etag", "last_modified", "size_bytes", "source_file_name", "batch_id",
        "arrival_rank",
    )


def advance_seen_cursor(files: DataFrame, seen: DataFrame, start_after: datetime | None,
                        keep: int = 500, settings: C.LandingSettings = C.DEFAULT_LANDING) -> DataFrame:
    """The watcher's cursor after one tick.

    Objects at or before `start_after` are marked handled without loading; the oldest new
    object is the one the tick hands on. The cursor keeps its `keep` greatest run keys."""
    listed = listed_objects(files, settings).join(seen.select("run_key"), "run_key", "left_anti")
    if start_after is not None:
        old = listed.filter(F.col("last_modified") <= F.lit(start_after)).select("run_key")
        new = listed.filter(F.col("last_modified") > F.lit(start_after))
    else:
        old = listed.limit(0).select("run_key")
        new = listed
    oldest = new.orderBy("last_modified", "object_key").limit(1).select("run_key")
    cursor = seen.select("run_key").unionByName(old).unionByName(oldest).distinct()
    return cursor.orderBy(F.col("run_key").desc()).limit(keep)


def header_names(first_line: Column) -> Column:
    """Header names after removing a leading byte-order mark and a trailing carriage
    return, each trimmed of spaces and one pair of enclosing double quotes."""
    line = F.regexp_replace(F.regexp_replace(first_line, "^\ufeff", ""), "\r$", "")

    def clean(x: Column) -> Column:
        return F.trim(F.regexp_replace(F.trim(x), '^"(.*)"$', "$1"))

    return F.transform(F.split(line, ",", -1), clean)


def check_schema_contract(headers: DataFrame, rows: DataFrame) -> DataFrame:
    """Per object: required columns missing from its header, header names that are not
    required (or repeat a required one), whether it has data rows, and the verdict."""
    required = F.array(*[F.lit(n) for n in C.SOURCE_NAMES])
    required_lower = [n.lower() for n in C.SOURCE_NAMES]
    with_rows = rows.select(F.col("source_file").alias("object_key")).distinct().withColumn(
        "has_rows", F.lit(True)
    )
    names = header_names(F.col("first_line"))
    lowered = F.transform(F.col("_names"), lambda x: F.lower(x))
    req_l = F.array(*[F.lit(n) for n in required_lower])
    missing = F.filter(required, lambda r: ~F.array_contains(F.col("_lower"), F.lower(r)))
    indexed = F.transform(F.col("_names"), lambda x, i: F.struct(x.alias("name"), i.alias("pos")))

    def is_unexpected(s: Column) -> Column:
        name_l = F.lower(s["name"])
        earlier = F.slice(F.col("_lower"), F.lit(1), s["pos"])
        return ~F.array_contains(req_l, name_l) | F.array_contains(earlier, name_l)

    unexpected = F.transform(F.filter(indexed, is_unexpected), lambda s: s["name"])
    out = (
        headers.select("object_key", "first_line")
        .withColumn("_names", names)
        .withColumn("_lower", lowered)
        .join(with_rows, "object_key", "left")
        .select(
            "object_key",
            F.when(F.col("first_line").isNull(), required).otherwise(missing).alias("missing_columns"),
            F.when(F.col("first_line").isNull(), F.array().cast("array<string>"))
            .otherwise(unexpected).alias("unexpected_columns"),
            F.coalesce(F.col("has_rows"), F.lit(False)).alias("has_rows"),
        )
    )
    return out.withColumn(
        "verdict",
        F.when(
            (F.size("missing_columns") == 0) & (F.size("unexpected_columns") == 0) & F.col("has_rows"),
            F.lit("ACCEPT"),
        ).otherwise(F.lit("REJECT")),
    )


def successful_loads(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("status") == C.STATUS_SUCCESS)


def landing_candidates(files: DataFrame, seen: DataFrame, ledger: DataFrame,
                       settings: C.LandingSettings = C.DEFAULT_LANDING) -> DataFrame:
    """Listed objects this run must decide on: not in the cursor, and with no successful
    ledger load of the same object URI and batch id."""
    done = successful_loads(ledger).select("source_s3_uri", "batch_id").distinct()
    return (
        listed_objects(files, settings)
        .join(seen.select("run_key"), "run_key", "left_anti")
        .join(done, ["source_s3_uri", "batch_id"], "left_anti")
    )


def content_fingerprints(rows: DataFrame) -> DataFrame:
    """Order-free fingerprint of each file's multiset of data rows.

    Each row is hashed from its JSON (field names included, so a null in one column never
    collides with a value in another); the per-file count and two independent 64-bit hash
    sums identify the multiset. Summing keeps this a partial-then-final aggregate, so a
    file of any size is reduced in place before the shuffle."""
    js = X.source_json()
    h1 = F.xxhash64(js).cast("decimal(20,0)")
    h2 = F.xxhash64(F.concat(js, F.lit("#"))).cast("decimal(20,0)")
    return rows.groupBy(F.col("source_file").alias("object_key")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(h1).alias("fp1"),
        F.sum(h2).alias("fp2"),
    )


def rows_of(rows: DataFrame, objects: DataFrame) -> DataFrame:
    """Data rows of the given objects only (a semi join on the object key), so a decision
    reads just the files it is about, not every row ever landed."""
    keys = objects.select(F.col("object_key").alias("source_file"))
    return rows.join(keys, "source_file", "left_semi")


def _earliest_by(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per group of `keys`, the earliest object (last_modified, then key)."""
    return df.groupBy(*keys).agg(
        F.min(F.struct("last_modified", "object_key")).alias(name)
    )


# What tells a file's content: a digest of its first line, its number of rows and two sums of row hashes.
CONTENT_KEY = ("content_line", "content_rows", "content_fp1", "content_fp2")


def file_contents(candidates: DataFrame, headers: DataFrame, rows: DataFrame) -> DataFrame:
    """(object_key, etag, last_modified) of each candidate with its content key. A run keeps
    these, so that later runs recognise copies without reading the files again."""
    zero = F.lit(0).cast("decimal(30,0)")
    return (
        candidates.select("object_key", "etag", "last_modified")
        .join(headers.select("object_key", "first_line"), "object_key", "left")
        .join(content_fingerprints(rows_of(rows, candidates)), "object_key", "left")
        .select(
            "object_key", "etag", "last_modified",
            F.coalesce(F.sha2("first_line", 256), F.lit("")).alias("content_line"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("content_rows"),
            F.coalesce("fp1", zero).alias("content_fp1"), F.coalesce("fp2", zero).alias("content_fp2"),
        )
    )


def detect_duplicate_files(candidates: DataFrame, headers: DataFrame, rows: DataFrame,
                           ledger: DataFrame) -> DataFrame:
    """For each candidate: is it a copy of a successful earlier load (same ETag), or of an
    earlier candidate (same ETag, else same first line and same multiset of rows)?"""
    return match_copies(file_contents(candidates, headers, rows), ledger).drop(*CONTENT_KEY)


def match_copies(content: DataFrame, ledger: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Duplicate matches of files by their `file_contents`; `earlier` holds those of files that
    earlier runs decided on.

    Groups are reduced to their earliest member by aggregation, so a group of copies of
    any size costs one partial aggregate, not a window over the whole group."""
    succ = successful_loads(ledger).withColumn(
        "etag", X.blank_to_null(X.unquote(F.col("source_etag")))
    ).filter(F.col("etag").isNotNull())
    latest = succ.groupBy("etag").agg(
        F.max_by(
            F.struct(
                X.blank_to_null(F.col("content_sha256")).alias("ledger_sha256"),
                F.col("source_s3_uri").alias("ledger_uri"),
            ),
            F.struct(F.col("completed_ts"), F.col("source_s3_uri"), F.col("content_sha256")),
        ).alias("_latest")
    ).select("etag", "_latest.ledger_sha256", "_latest.ledger_uri")

    met = content if earlier is None else content.unionByName(earlier.select(*content.columns))
    by_etag = _earliest_by(met, ["etag"], "_first_etag")
    by_content = _earliest_by(met, list(CONTENT_KEY), "_first_content")
    me = F.struct("last_modified", "object_key")
    out = (
        content.join(by_etag, "etag").join(by_content, list(CONTENT_KEY)).join(latest, "etag", "left")
        .withColumn("_etag_dup", F.col("_first_etag") < me)
        .withColumn("_content_dup", F.col("_first_content") < me)
    )
    matched = (
        F.when(F.col("ledger_uri").isNotNull(), F.lit("LEDGER_ETAG"))
        .when(F.col("_etag_dup"), F.lit("ETAG"))
        .when(F.col("_content_dup"), F.lit("CONTENT"))
    )
    dup_of = (
        F.when(F.col("ledger_uri").isNotNull(), F.col("ledger_uri"))
        .when(F.col("_etag_dup"), F.col("_first_etag.object_key"))
        .when(F.col("_content_dup"), F.col("_first_content.object_key"))
    )
    return out.select(
        "object_key",
        matched.isNotNull().alias("is_duplicate"),
        matched.alias("matched_by"),
        dup_of.alias("duplicate_of"),
        "ledger_sha256", *CONTENT_KEY,
    )


def file_decisions(candidates: DataFrame, headers: DataFrame, rows: DataFrame,
                   ledger: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Candidates with their decision: DUPLICATE, VALIDATION_FAILED or LOADED, plus the
    duplicate match and the header check that led to it."""
    dups = match_copies(file_contents(candidates, headers, rows), ledger, earlier)
    checks = check_schema_contract(headers.join(candidates.select("object_key"), "object_key", "left_semi"),
                                   rows_of(rows, candidates))
    out = candidates.join(dups, "object_key", "left").join(checks, "object_key", "left")
    outcome = (
        F.when(F.col("is_duplicate"), F.lit(C.OUTCOME_DUPLICATE))
        .when(F.coalesce(F.col("verdict"), F.lit("REJECT")) == "ACCEPT", F.lit(C.OUTCOME_LOADED))
        .otherwise(F.lit(C.OUTCOME_VALIDATION_FAILED))
    )
    return out.withColumn("outcome", outcome)


def listing_outcomes(files: DataFrame, seen: DataFrame, ledger: DataFrame, headers: DataFrame,
                     rows: DataFrame, settings: C.LandingSettings = C.DEFAULT_LANDING,
                     earlier: DataFrame | None = None) -> DataFrame:
    """One row per listed object (not a folder marker) with what the run does with it:
    SEEN, ALREADY_LOADED, DUPLICATE, VALIDATION_FAILED or LOADED. `earlier` holds the
    `file_contents` kept by earlier runs."""
    seen_keys = seen.select("run_key").distinct().withColumn("_seen", F.lit(True))
    done = (
        successful_loads(ledger).select("source_s3_uri", "batch_id").distinct()
        .withColumn("_done", F.lit(True))
    )
    base = (
        listed_objects(files, settings)
        .join(seen_keys, "run_key", "left")
        .join(done, ["source_s3_uri", "batch_id"], "left")
    )
    # Candidates come from the same flagged listing, so the plan builds it once.
    candidates = base.filter(F.col("_seen").isNull() & F.col("_done").isNull()).drop("_seen", "_done")
    decided = file_decisions(candidates, headers, rows, ledger, earlier).select(
        "object_key", "outcome", "matched_by", "duplicate_of", "ledger_sha256",
        "missing_columns", "unexpected_columns", "has_rows", *CONTENT_KEY,
    )
    outcome = (
        F.when(F.col("_seen"), F.lit(C.OUTCOME_SEEN))
        .when(F.col("_done"), F.lit(C.OUTCOME_ALREADY_LOADED))
        .otherwise(F.col("outcome"))
    )
    return (
        base.join(decided, "object_key", "left")
        .withColumn("outcome", outcome)
        .drop("_seen", "_done")
    )


def route_key(key: Column, outcome: Column) -> Column:
    """Destination of a handled file: the outcome's folder plus the key below landing/;
    null for other outcomes and for keys outside landing/."""
    rest = F.substring(key, len(C.LANDING_PREFIX) + 1, 1 << 30)
    dest = None
    for out, prefix in C.ROUTE_PREFIXES.items():
        cond = outcome == out
        dest = F.when(cond, F.concat(F.lit(prefix), rest)) if dest is None else dest.when(
            cond, F.concat(F.lit(prefix), rest))
    return F.when(key.startswith(C.LANDING_PREFIX), dest)


def route_processed_files(outcomes: DataFrame) -> DataFrame:
    """Destination folder of every file this run handled (loaded, duplicate or rejected)."""
    handled = outcomes.filter(F.col("outcome").isin(*C.ROUTE_PREFIXES))
    return handled.select(
        "object_key", "outcome",
        route_key(F.col("object_key"), F.col("outcome")).alias("destination_key"),
    )


def failure_message(missing: Column, unexpected: Column, has_rows: Column) -> Column:
    """Readable reason a file failed the header contract."""
    return F.concat_ws(
        "; ",
        F.when(F.size(missing) > 0, F.concat(F.lit("missing columns: "), F.array_join(missing, ", "))),
        F.when(F.size(unexpected) > 0,
               F.concat(F.lit("unexpected columns: "), F.array_join(unexpected, ", "))),
        F.when(~F.coalesce(has_rows, F.lit(False)), F.lit("no data rows")),
    )


def arrival_order(df: DataFrame) -> DataFrame:
    """Number objects oldest first (last_modified, then key)."""
    return _arrival_rank(df)


# DuckDB SQL over `landing_files` and `seen_files`: new objects after 2026-08-05 00:00 UTC.
NEW_FILES_SQL = """
WITH listed AS (
    SELECT object_key, replace(etag, '"', '') AS etag, last_modified, size_bytes
    FROM landing_files
    WHERE NOT suffix(object_key, '/')
)
SELECT object_key, etag, last_modified, size_bytes,
       regexp_extract(object_key, '[^/]*$') AS source_file_name,
       's3_' || left(etag, 12) AS batch_id,
       CAST(row_number() OVER (ORDER BY last_modified, object_key) AS INTEGER) AS arrival_rank
FROM listed
WHERE object_key || ':' || etag NOT IN (SELECT run_key FROM seen_files)
  AND last_modified > TIMESTAMPTZ '2026-08-05 00:00:00+00'
"""

# DuckDB SQL: the watcher cursor after one tick started at 2026-08-05 00:00 UTC.
ADVANCED_CURSOR_SQL = """
WITH listed AS (
    SELECT object_key || ':' || replace(etag, '"', '') AS run_key, last_modified, object_key
    FROM landing_files
    WHERE NOT suffix(object_key, '/')
), fresh AS (
    SELECT * FROM listed WHERE run_key NOT IN (SELECT run_key FROM seen_files)
), oldest AS (
    SELECT run_key FROM fresh
    WHERE last_modified > TIMESTAMPTZ '2026-08-05 00:00:00+00'
    ORDER BY last_modified, object_key
    LIMIT 1
), cursor AS (
    SELECT run_key FROM seen_files
    UNION SELECT run_key FROM fresh WHERE last_modified <= TIMESTAMPTZ '2026-08-05 00:00:00+00'
    UNION SELECT run_key FROM oldest
)
SELECT run_key FROM cursor ORDER BY run_key DESC LIMIT 500
"""

# DuckDB SQL over `file_headers` and `landing_rows`: the header contract of every object.
CHECK_SCHEMA_CONTRACT_SQL = r"""
WITH h AS (
    SELECT object_key, first_line,
           list_transform(
               string_split(regexp_replace(regexp_replace(first_line, '^\x{FEFF}', ''), '\r$', ''), ','),
               lambda x: trim(regexp_replace(trim(x), '^"(.*)"$', '\1'))) AS names
    FROM file_headers
),
req AS (
    SELECT ['Time', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12', 'V13', 'V14',
            'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23', 'V24', 'V25', 'V26', 'V27', 'V28',
            'Amount', 'Class'] AS r
),
with_rows AS (SELECT DISTINCT source_file FROM landing_rows),
checked AS (
    SELECT h.object_key,
           CASE WHEN h.first_line IS NULL THEN req.r
                ELSE list_filter(req.r, lambda c: NOT list_contains(list_transform(h.names, lambda x: lower(x)), lower(c)))
           END AS missing_columns,
           CASE WHEN h.first_line IS NULL THEN CAST([] AS VARCHAR[])
                ELSE list_filter(h.names, lambda x, i:
                        NOT list_contains(list_transform(req.r, lambda y: lower(y)), lower(x))
                        OR list_contains(list_transform(h.names[1:i - 1], lambda y: lower(y)), lower(x)))
           END AS unexpected_columns,
           w.source_file IS NOT NULL AS has_rows
    FROM h CROSS JOIN req LEFT JOIN with_rows w ON w.source_file = h.object_key
)
SELECT object_key, missing_columns, unexpected_columns, has_rows,
       CASE WHEN len(missing_columns) = 0 AND len(unexpected_columns) = 0 AND has_rows THEN 'ACCEPT' ELSE 'REJECT' END
           AS verdict
FROM checked
"""

# DuckDB SQL over the intake tables: duplicate decisions of the run's candidates, comparing
# files by their exact sorted row texts (the Spark operator uses order-free hash sums).
_ROW_TEXT = "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '~')" for c in C.SOURCE_COLUMNS) + ")"
DUPLICATE_FILES_SQL = """
WITH listed AS (
    SELECT object_key, replace(etag, '"', '') AS etag, last_modified,
           's3://example-card-landing/' || object_key AS uri,
           's3_' || left(replace(etag, '"', ''), 12) AS batch_id,
           object_key || ':' || replace(etag, '"', '') AS run_key
    FROM landing_files
    WHERE NOT suffix(object_key, '/')
),
succ AS (SELECT * FROM file_ledger WHERE status = 'SUCCESS'),
cand AS (
    SELECT l.* FROM listed l
    WHERE l.run_key NOT IN (SELECT run_key FROM seen_files)
      AND NOT EXISTS (SELECT 1 FROM succ s WHERE s.source_s3_uri = l.uri AND s.batch_id = l.batch_id)
),
sigs AS (
    SELECT source_file, list_sort(list({row_text})) AS sig FROM landing_rows GROUP BY source_file
),
content AS (
    SELECT c.object_key, c.etag, c.last_modified, coalesce(h.first_line, '~null') AS line,
           coalesce(s.sig, CAST([] AS VARCHAR[])) AS sig
    FROM cand c
    LEFT JOIN file_headers h ON h.object_key = c.object_key
    LEFT JOIN sigs s ON s.source_file = c.object_key
),
latest AS (
    SELECT etag, arg_max(uri, completed_ts) AS ledger_uri, arg_max(coalesce(sha, '~'), completed_ts) AS sha
    FROM (SELECT replace(source_etag, '"', '') AS etag, source_s3_uri AS uri, completed_ts,
                 nullif(content_sha256, '') AS sha
          FROM succ WHERE coalesce(source_etag, '') <> '')
    GROUP BY etag
),
matched AS (
    SELECT c.object_key, l.ledger_uri, nullif(l.sha, '~') AS ledger_sha256,
           (SELECT e.object_key FROM content e
            WHERE e.etag = c.etag
              AND (e.last_modified < c.last_modified OR (e.last_modified = c.last_modified AND e.object_key < c.object_key))
            ORDER BY e.last_modified, e.object_key LIMIT 1) AS etag_first,
           (SELECT e.object_key FROM content e
            WHERE e.line = c.line AND e.sig = c.sig
              AND (e.last_modified < c.last_modified OR (e.last_modified = c.last_modified AND e.object_key < c.object_key))
            ORDER BY e.last_modified, e.object_key LIMIT 1) AS content_first
    FROM content c LEFT JOIN latest l ON l.etag = c.etag
)
SELECT object_key,
       (ledger_uri IS NOT NULL OR etag_first IS NOT NULL OR content_first IS NOT NULL) AS is_duplicate,
       CASE WHEN ledger_uri IS NOT NULL THEN 'LEDGER_ETAG' WHEN etag_first IS NOT NULL THEN 'ETAG'
            WHEN content_first IS NOT NULL THEN 'CONTENT' END AS matched_by,
       CASE WHEN ledger_uri IS NOT NULL THEN ledger_uri WHEN etag_first IS NOT NULL THEN etag_first
            ELSE content_first END AS duplicate_of,
       ledger_sha256
FROM matched
""".format(row_text=_ROW_TEXT)

# DuckDB SQL: outcome and destination of every file a run handles, from the two statements above.
ROUTED_FILES_SQL = f"""
WITH dup AS ({DUPLICATE_FILES_SQL}),
hdr AS ({CHECK_SCHEMA_CONTRACT_SQL}),
listed AS (
    SELECT object_key,
           object_key || ':' || replace(etag, '"', '') IN (SELECT run_key FROM seen_files) AS is_seen,
           EXISTS (SELECT 1 FROM file_ledger s
                   WHERE s.status = 'SUCCESS' AND s.source_s3_uri = 's3://example-card-landing/' || object_key
                     AND s.batch_id = 's3_' || left(replace(etag, '"', ''), 12)) AS is_done
    FROM landing_files
    WHERE NOT suffix(object_key, '/')
),
outcomes AS (
    SELECT l.object_key,
           CASE WHEN l.is_seen THEN 'SEEN' WHEN l.is_done THEN 'ALREADY_LOADED'
                WHEN d.is_duplicate THEN 'DUPLICATE' WHEN h.verdict = 'ACCEPT' THEN 'LOADED'
                ELSE 'VALIDATION_FAILED' END AS outcome
    FROM listed l LEFT JOIN dup d ON d.object_key = l.object_key LEFT JOIN hdr h ON h.object_key = l.object_key
)
SELECT object_key, outcome,
       CASE WHEN starts_with(object_key, 'landing/') THEN
           CASE outcome WHEN 'LOADED' THEN 'archive/' WHEN 'DUPLICATE' THEN 'reject/duplicates/'
                        ELSE 'reject/validation_failed/' END || substr(object_key, 9)
       END AS destination_key
FROM outcomes
WHERE outcome IN ('LOADED', 'DUPLICATE', 'VALIDATION_FAILED')
"""
