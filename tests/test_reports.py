"""Queue and Gold reports against straightforward pandas computations on sf0.001."""

import os

import pandas as pd
import pytest

from txnrisk import config as C
from txnrisk.operators import gold
from txnrisk.operators import queue as q
from txnrisk.plans.flow import IntakeFlow
from txnrisk.sources.tables import LandingInputs, read_table


@pytest.fixture(scope="module")
def flow(spark, data_dir):
    return IntakeFlow(LandingInputs.load(spark, os.path.join(data_dir, "sf0.001")))


def test_top_review_queue_order_and_limits(spark, data_dir, flow):
    requests = read_table(spark, os.path.join(data_dir, "sf0.001"), "queue_requests")
    matches = q.match_requests(spark, flow.queue, requests)
    got = q.top_review_queue(matches).toPandas()
    m = matches.toPandas()
    rank = {p: i for i, p in enumerate(C.PRIORITIES, start=1)}
    m["_r"] = m["review_priority"].map(lambda p: rank.get(p, 4))
    m = m.sort_values(["request_id", "_r", "rapid_repeat_indicator", "amount_percentile_rank", "transaction_time",
                       "review_transaction_id"], ascending=[True, True, False, False, False, True])
    for rid, g in m.groupby("request_id"):
        n = int(min(max(g["rows_wanted"].iloc[0], 25), 500))
        want = list(g["review_transaction_id"].head(n))
        mine = list(got[got.request_id == rid].sort_values("position")["review_transaction_id"])
        assert mine == want, rid
        assert list(got[got.request_id == rid].sort_values("position")["position"]) == list(range(1, len(want) + 1))


def test_filter_domains_order(flow):
    got = flow.queue.transform(q.filter_domains).toPandas()
    qdf = flow.queue.toPandas()
    for cat, preferred in C.PREFERRED_FILTER_VALUES.items():
        present = set(qdf[cat].dropna())
        want = [v for v in preferred if v in present] + sorted(present - set(preferred))
        mine = list(got[got.category == cat].sort_values("position")["value"])
        assert mine == want, cat
    bounds = dict(zip(got["category"], got["value"]))
    assert bounds["min_date"] == str(qdf["transaction_time"].min().date())
    assert bounds["max_amount"] == f"{qdf['transaction_amount'].max():.2f}"


def test_time_segment_comparison_sums(flow):
    risk = flow.risk_time
    got = gold.time_segment_comparison(risk).toPandas()
    r = risk.toPandas()
    for dim in ("time_segment", "time_window"):
        overall = r.groupby(dim).agg(n=("transaction_count", "sum"), a=("transaction_amount", "sum"))
        sub = got[(got.dimension == dim) & got.review_priority.isna()].set_index("dimension_value")
        assert set(sub.index) == set(overall.index)
        for v, row in overall.iterrows():
            assert sub.loc[v, "transaction_count"] == row.n
            assert float(sub.loc[v, "transaction_amount"]) == pytest.approx(float(row.a))
            assert float(sub.loc[v, "average_transaction_amount"]) == pytest.approx(float(row.a) / row.n, abs=1e-6)
        per = got[(got.dimension == dim) & got.review_priority.notna()]
        assert len(per) == len(r.groupby([dim, "review_priority"]))


def test_rank_and_top_cells(flow):
    ranked = gold.rank_amount_ranges(flow.buckets).toPandas().sort_values("position")
    b = flow.buckets.toPandas().sort_values(
        ["high_review_priority_count", "transaction_count", "amount_range"], ascending=[False, False, True])
    assert list(ranked["amount_range"]) == list(b["amount_range"])
    cells = gold.top_risk_time_cells(flow.risk_time).toPandas().sort_values("position")
    r = flow.risk_time.toPandas().sort_values(
        ["transaction_count", "time_segment", "time_window", "amount_range", "review_priority"],
        ascending=[False, True, True, True, True]).head(100)
    assert list(cells["transaction_count"]) == list(r["transaction_count"])
    assert list(cells["time_segment"] + cells["amount_range"]) == list(r["time_segment"] + r["amount_range"])
