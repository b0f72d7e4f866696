"""Reports on what each delivered file changed, against plain computations on made-up rows."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from txnrisk.operators import deliveries, quality
from txnrisk.sinks.export import export_queue, read_queue_export
from txnrisk.session import new_run_dir

FILES = [(f"landing/{n}.csv", datetime(2026, 8, d), f"b{n}", f"{n}.csv") for n, d in (("late", 9), ("a", 1), ("b", 1), ("c", 5))]


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    held = {(f"t{random.integers(60)}", FILES[random.integers(4)]) for _ in range(150)}
    return [(i, date(2026, 8, int(i[1:]) % 7 + 1), Decimal(i[1:]) / 100, f[2], f[3]) for i, f in sorted(held)]


@pytest.fixture(scope="module")
def tables(spark, rows):
    schema = "transaction_id string, transaction_date date, amount decimal(18,2), batch_id string, source_file string"
    return (spark.createDataFrame(rows, schema),
            spark.createDataFrame(FILES, "object_key string, last_modified timestamp, batch_id string, source_file_name string"))


def test_restated_days(tables, rows):
    expected, counts, amounts = set(), Counter(), Counter()
    for key, _, batch, _ in sorted(FILES, key=lambda f: (f[1], f[0])):
        own = [r for r in rows if r[3] == batch]
        for day in {r[1] for r in own}:
            n, amount = sum(r[1] == day for r in own), sum(r[2] for r in own if r[1] == day)
            expected.add((key, day, counts[day], amounts[day], counts[day] + n, amounts[day] + amount, counts[day] > 0))
            counts[day] += n
            amounts[day] += amount
    assert {tuple(r) for r in deliveries.restated_daily_figures(*tables).collect()} == expected


def test_overlapping_files(tables, rows):
    expected = set()
    for a, b in combinations(sorted(FILES, key=lambda f: (f[1], f[0])), 2):
        ids = [{r[0]: r[2] for r in rows if r[3] == f[2]} for f in (a, b)]
        if both := ids[0].keys() & ids[1].keys():
            expected.add((a[0], b[0], len(both), sum(ids[0][i] for i in both), 100 * len(both) / len(ids[1])))
    assert {tuple(r) for r in deliveries.overlapping_deliveries(*tables).collect()} == expected


def test_scores_against_past_fraud(spark):
    rows = [(0, "Legitimate")] * 6 + [(3, "Fraud")] + [(9, "Fraud")] * 2 + [(9, "Legitimate")]
    table = spark.createDataFrame(rows, "review_score int, fraud_label string")
    found = {r.review_score: tuple(r)[1:] for r in quality.risk_band_validation(table).collect()}
    assert sorted(found) == list(range(10))
    assert found[9] == ("High", 3, 2, pytest.approx(200 / 3), 30.0, pytest.approx(200 / 3))
    assert found[3] == ("Medium", 1, 1, 100.0, 40.0, 100.0)
    assert found[1] == ("Low", 0, 0, None, 40.0, 100.0)
    assert found[0][4:] == (100.0, 100.0)
    assert {tuple(r)[1:] for r in quality.risk_band_validation(table.limit(0)).where("review_score = 0").collect()} == {
        ("Low", 0, 0, None, None, None)}


def test_changed_row_is_noticed(spark):
    silver = spark.createDataFrame([("b", "f", "t1", 1), ("b", "f", "t2", 2), ("c", "f", "t1", 1)],
                                   "batch_id string, source_file string, transaction_id string, amount int")
    raw = silver.replace(2, 3, ["amount"])
    assert {(r.batch_id, r.silver_rows, r.raw_rows, r.check_status) for r in quality.reconcile_published(silver, raw).collect()} == {
        ("b", 2, 2, "FAIL"), ("c", 1, 1, "PASS")}


def test_queue_export_comes_back_in_order(spark):
    """More rows than one file holds, with ties, nulls and repeated rows."""
    rows = [(("High", "Low", "Medium")[i % 3], f'txn "{i % 700}", é', datetime(2026, 8, 1, i % 24), Decimal(i % 90), "Low", "Night",
             "Off Hours", i % 2, None if i % 5 else i / 7, i % 11 / 10) for i in range(2000)] * 2
    table = spark.createDataFrame(rows, "review_priority string, review_transaction_id string, transaction_time timestamp_ntz, "
                                        "transaction_amount decimal(18,2), amount_range string, time_segment string, time_window string, "
                                        "rapid_repeat_indicator int, amount_deviation_score double, amount_percentile_rank double")
    path = new_run_dir(spark, "test-export")
    export_queue(table.repartition(6), path)
    found = [tuple(r) for r in read_queue_export(spark, path, table.schema).orderBy("line_number").collect()]
    assert [r[0] for r in found] == list(range(1, 4001))

    def order(r):
        return ({"High": 1, "Medium": 2, "Low": 3}[r[0]], -r[7], -r[9], -r[2].timestamp(), r[1], r[8] is None, -(r[8] or 0))

    assert [r[1:] for r in found] == sorted(rows, key=order)
