"""Saved-filter matching against a brute-force Python evaluation of every filter."""

import os
import re
from datetime import date

from pyspark.sql import functions as F

from txnrisk.operators import queue as q
from txnrisk.plans.flow import IntakeFlow
from txnrisk.sources.tables import LandingInputs, read_table


def _python_match(row, req):
    def in_list(values, v):
        if not values:
            return True
        return v.lower() in {x.strip().lower() for x in values if x is not None}

    if not (in_list(req["priorities"], row["review_priority"]) and in_list(req["time_segments"], row["time_segment"])
            and in_list(req["time_windows"], row["time_window"]) and in_list(req["amount_ranges"], row["amount_range"])):
        return False
    d = row["transaction_time"].date()
    if req["date_from"] is not None and d < req["date_from"]:
        return False
    if req["date_to"] is not None and d > req["date_to"]:
        return False
    a = float(row["transaction_amount"])
    if req["amount_min"] is not None and a < req["amount_min"]:
        return False
    if req["amount_max"] is not None and a > req["amount_max"]:
        return False
    s = (req["id_search"] or "").strip()
    if s:
        try:
            return re.search(s, row["review_transaction_id"], re.IGNORECASE) is not None
        except re.error:
            return False
    return True


def test_request_matching_brute_force(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    queue = IntakeFlow(LandingInputs.load(spark, d)).queue
    requests = read_table(spark, d, "queue_requests")
    got = {(r.request_id, r.review_transaction_id) for r in
           q.match_requests(spark, queue, requests).select("request_id", "review_transaction_id").collect()}
    rows = [r.asDict() for r in queue.collect()]
    want = set()
    for req in (r.asDict() for r in requests.collect()):
        for row in rows:
            if _python_match(row, req):
                want.add((req["request_id"], row["review_transaction_id"]))
    assert got == want
    assert len(want) > 0


def test_kpis_cover_every_request_and_zero_fill(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    queue = IntakeFlow(LandingInputs.load(spark, d)).queue
    requests = read_table(spark, d, "queue_requests")
    matches = q.match_cells(spark, queue, requests)
    kpis = q.queue_kpis(matches, requests)
    assert kpis.count() == requests.count()
    snap = q.priority_snapshot(matches, requests)
    assert snap.count() == 3 * requests.count()
    prof = q.amount_range_profile(matches, requests)
    empty = prof.filter(F.col("transaction_count") == 0).first()
    assert empty.range_label == "No transactions after filters" and empty.low_amount is None
    share = q.amount_range_share(matches, requests)
    sums = share.groupBy("request_id", "measure").agg(F.sum("percentage").alias("p")).collect()
    assert all(abs(r.p - 100.0) < 1e-6 or r.p == 0.0 for r in sums)


def test_cells_give_the_figures_of_single_rows(spark, data_dir):
    """Counts, amounts and extremes by request, day and category, for all saved filters."""
    d = os.path.join(data_dir, "sf0.01")
    queue = IntakeFlow(LandingInputs.load(spark, d)).queue
    requests = read_table(spark, d, "queue_requests")
    exact = requests.withColumn("amount_min", F.when(F.col("request_id") % 3 == 0, F.lit(9.99)).otherwise(F.col("amount_min")))
    keys = ["request_id", "transaction_date", "review_priority", "amount_range", "time_segment"]

    def figures(cells):
        return {tuple(r) for r in cells.groupBy(*keys).agg(F.sum("n"), F.sum("amount"), F.min("low_amount"), F.max("high_amount")).collect()}

    cells = q.match_cells(spark, queue, exact)
    assert figures(cells) == figures(q.cells_of_matches(q.match_requests(spark, queue, exact)))
    assert {r.request_id for r in cells.select("request_id").distinct().collect()}


def test_invalid_and_blank_search(spark):
    # Made-up ids for the test.
    queue = spark.createDataFrame(
        [("txn_ab12", "High", "Night", "Off Hours", "Low")],
        "review_transaction_id string, review_priority string, time_segment string, time_window string, "
        "amount_range string",
    ).withColumn("transaction_time", F.lit("2026-08-02 01:00:00").cast("timestamp_ntz")).withColumn(
        "transaction_amount", F.lit(12.5).cast("decimal(18,2)"))
    requests = spark.createDataFrame([
        (1, None, None, None, None, None, None, None, None, "(unclosed", 10),
        (2, [], [], [], [], None, None, None, None, "  ", 10),
        (3, ["high "], ["NIGHT"], None, None, date(2026, 8, 2), date(2026, 8, 2), 12.5, 12.5, "AB1", 10),
        (4, ["Critical"], None, None, None, None, None, None, None, None, 10),
        (5, None, None, None, None, date(2026, 8, 3), date(2026, 8, 1), None, None, None, 10),
    ], "request_id long, priorities array<string>, time_segments array<string>, time_windows array<string>, "
       "amount_ranges array<string>, date_from date, date_to date, amount_min double, amount_max double, "
       "id_search string, row_limit int")
    got = sorted(r.request_id for r in q.match_requests(spark, queue, requests).collect())
    assert got == [2, 3]


def test_queue_export_csv(spark, tmp_path):
    from txnrisk.sinks.export import QUEUE_EXPORT_HEADINGS, export_csv

    # Made-up queue rows for the test.
    df = spark.createDataFrame(
        [("High", "txn_1", None, "12.50"), ("Low", "txn_2", "Night", None)],
        "review_priority string, review_transaction_id string, time_segment string, transaction_amount string",
    )
    heads = [h for h in QUEUE_EXPORT_HEADINGS if h[0] in df.columns]
    out = str(tmp_path / "export")
    export_csv(df, out, heads, quote_all=True, line_sep="\r\n", single_file=True)
    part = [p for p in os.listdir(out) if p.endswith(".csv")][0]
    text = open(os.path.join(out, part), newline="").read()
    lines = text.split("\r\n")
    assert lines[0] == '"Review Priority","Transaction ID","Transaction Amount","Time Segment"'
    assert lines[1] == '"High","txn_1","12.50",""'
