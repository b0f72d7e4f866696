"""The study of other repeat windows against plain loops over the scored rows."""

from helpers import bronze_rows

from txnrisk.operators import silver
from txnrisk.sinks.staging import stage


def test_repeat_windows_equal_plain_loops(spark):
    times = [0, 4, 4, 20, 70, 75, 400, 640, 4000, 4300, 4301, 7900]
    made_up = [{"time": float(t), "amount": [950.0, 3.0][i % 5 == 3], "feature_seed": i % 3, "class": i % 2} for i, t in enumerate(times)]
    scored = stage(spark, silver.silver_transactions(bronze_rows(spark, made_up)), "test-silver")
    rows = sorted(silver.pattern_key(scored).collect(), key=lambda r: (r.time, r.transaction_id))
    study = {(r.rapid_window_seconds, r.pattern_window_seconds): r for r in silver.repeat_window_study(scored).collect()}
    assert len(study) == 12
    for (rapid, pattern), found in study.items():
        assert found.rapid_repeat_count == sum(a.amount == b.amount and b.time - a.time <= rapid for a, b in zip(rows, rows[1:]))
        assert found.repeated_pattern_count == sum(
            any(a is not b and a.pattern_key == b.pattern_key and 0 <= b.time - a.time <= pattern for a in rows) for b in rows)
        assert found.high_count + found.medium_count + found.low_count == len(rows)
    usual = study[10, 300]
    assert usual.changed_count == 0 and usual.high_count == sum(r.review_priority == "High" for r in rows)
    assert usual.high_fraud_count == sum(r.review_priority == "High" and r.fraud_label == "Fraud" for r in rows)
    assert study[300, 3600].changed_count > 0
    nothing = silver.repeat_window_study(scored.limit(0)).collect()
    assert len(nothing) == 12 and not any(sum(r[2:]) for r in nothing)
