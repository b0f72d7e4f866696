"""Landing decisions on small hand-built listings: header contract, duplicates by ETag
and by content, cursor handling and routing."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from txnrisk import config as C
from txnrisk.operators import landing

REQUIRED = ",".join(C.SOURCE_NAMES)


def ts(day: int, hour: int = 0):
    return datetime(2026, 8, day, hour, tzinfo=timezone.utc)


def headers_df(spark, rows):
    return spark.createDataFrame(rows, "object_key string, first_line string")


def rows_df(spark, keys_amounts):
    schema = "source_file string, " + ", ".join(
        f"{c} {'int' if c == 'class' else 'double'}" for c in C.SOURCE_COLUMNS)
    data = []
    for key, amount in keys_amounts:
        vals = [1.0] + [0.5] * 28 + [amount, 0]
        data.append(tuple([key] + vals))
    return spark.createDataFrame(data, schema)


def test_header_contract(spark):
    reordered = ",".join(reversed(C.SOURCE_NAMES))
    quoted = ",".join(f' "{n.upper()}" ' for n in C.SOURCE_NAMES)
    heads = headers_df(spark, [
        ("ok.csv", "\ufeff" + REQUIRED + "\r"),
        ("reordered.csv", reordered),
        ("quoted.csv", quoted),
        ("partial.csv", "Time,Amount"),
        ("extra.csv", REQUIRED + ",merchant_note"),
        ("repeat.csv", REQUIRED + ",time"),
        ("empty.csv", None),
        ("norows.csv", REQUIRED),
    ])
    rows = rows_df(spark, [(k, 1.0) for k in
                           ("ok.csv", "reordered.csv", "quoted.csv", "partial.csv", "extra.csv", "repeat.csv")])
    out = {r.object_key: r for r in landing.check_schema_contract(heads, rows).collect()}
    for k in ("ok.csv", "reordered.csv", "quoted.csv"):
        assert out[k].verdict == "ACCEPT", k
    assert out["partial.csv"].missing_columns == [n for n in C.SOURCE_NAMES if n not in ("Time", "Amount")]
    assert out["extra.csv"].unexpected_columns == ["merchant_note"]
    assert out["repeat.csv"].unexpected_columns == ["time"]
    assert out["empty.csv"].missing_columns == list(C.SOURCE_NAMES) and out["empty.csv"].unexpected_columns == []
    assert out["norows.csv"].has_rows is False and out["norows.csv"].verdict == "REJECT"


def test_duplicates_by_etag_content_and_ledger(spark):
    files = spark.createDataFrame([
        ("landing/a.csv", '"e1"', 10, ts(2), "STANDARD"),
        ("landing/a (copy).csv", '"e1"', 10, ts(3), "STANDARD"),
        ("landing/a_reupload.csv", '"e2-2"', 10, ts(4), "STANDARD"),
        ("landing/b.csv", '"e3"', 10, ts(5), "STANDARD"),
        ("landing/old.csv", '"e9"', 10, ts(6), "STANDARD"),
        ("landing/dir/", '"d41d8"', 0, ts(1), "STANDARD"),
    ], "object_key string, etag string, size_bytes bigint, last_modified timestamp, storage_class string")
    heads = headers_df(spark, [(k, REQUIRED) for k in
                               ("landing/a.csv", "landing/a (copy).csv", "landing/a_reupload.csv",
                                "landing/b.csv", "landing/old.csv")])
    rows = rows_df(spark, [("landing/a.csv", 1.0), ("landing/a.csv", 2.0), ("landing/a (copy).csv", 1.0),
                           ("landing/a (copy).csv", 2.0), ("landing/a_reupload.csv", 2.0),
                           ("landing/a_reupload.csv", 1.0), ("landing/b.csv", 1.0), ("landing/old.csv", 3.0)])
    ledger_schema = ("source_file_name string, source_s3_uri string, source_etag string, status string, "
                     "content_sha256 string, batch_id string, completed_ts timestamp")
    ledger = spark.createDataFrame([
        ("x.csv", "s3://example-card-landing/landing/x.csv", "e9", "SUCCESS", "", "s3_e9", ts(1)),
        ("y.csv", "s3://example-card-landing/landing/y.csv", "", "SUCCESS", "abc", "s3_", ts(1)),
    ], ledger_schema)
    seen = spark.createDataFrame([], "run_key string")
    cands = landing.landing_candidates(files, seen, ledger)
    assert cands.filter(F.col("object_key").endswith("/")).count() == 0
    out = {r.object_key: r for r in landing.detect_duplicate_files(cands, heads, rows, ledger).collect()}
    assert out["landing/a.csv"].is_duplicate is False
    assert (out["landing/a (copy).csv"].matched_by, out["landing/a (copy).csv"].duplicate_of) == ("ETAG", "landing/a.csv")
    assert (out["landing/a_reupload.csv"].matched_by, out["landing/a_reupload.csv"].duplicate_of) == (
        "CONTENT", "landing/a.csv")
    assert out["landing/b.csv"].is_duplicate is False
    assert out["landing/old.csv"].matched_by == "LEDGER_ETAG"
    assert out["landing/old.csv"].duplicate_of == "s3://example-card-landing/landing/x.csv"
    assert out["landing/old.csv"].ledger_sha256 is None


def test_cursor_and_discovery(spark):
    files = spark.createDataFrame([
        ("landing/a.csv", '"e1"', 1, ts(2), "STANDARD"),
        ("landing/b.csv", '"e2"', 1, ts(6), "STANDARD"),
        ("landing/c.csv", '"e3"', 1, ts(6), "STANDARD"),
        ("landing/d.csv", '"new"', 1, ts(7), "STANDARD"),
    ], "object_key string, etag string, size_bytes bigint, last_modified timestamp, storage_class string")
    seen = spark.createDataFrame([("landing/d.csv:old", ts(1))], "run_key string, recorded_at timestamp")
    start = ts(5)
    new = landing.discover_new_files(files, seen, start).orderBy("arrival_rank").collect()
    assert [(r.object_key, r.arrival_rank) for r in new] == [
        ("landing/b.csv", 1), ("landing/c.csv", 2), ("landing/d.csv", 3)]
    assert new[0].batch_id == "s3_e2" and new[0].source_file_name == "b.csv"
    cursor = sorted(r.run_key for r in landing.advance_seen_cursor(files, seen, start).collect())
    assert cursor == sorted(["landing/d.csv:old", "landing/a.csv:e1", "landing/b.csv:e2"])


def test_route_keys(spark):
    df = spark.createDataFrame([
        ("landing/2026/x (1).csv", "LOADED"), ("landing/y.csv", "DUPLICATE"),
        ("landing/z.csv", "VALIDATION_FAILED"), ("other/w.csv", "LOADED"), ("landing/s.csv", "SEEN"),
    ], "object_key string, outcome string")
    out = {r.object_key: r.destination_key for r in landing.route_processed_files(df).collect()}
    assert out == {
        "landing/2026/x (1).csv": "archive/2026/x (1).csv",
        "landing/y.csv": "reject/duplicates/y.csv",
        "landing/z.csv": "reject/validation_failed/z.csv",
        "other/w.csv": None,
    }
