"""The first Silver candidates of every batch against a plain sort of its rows."""

import os

from txnrisk import config as C
from txnrisk.plans import queries
from txnrisk.plans.flow import IntakeFlow
from txnrisk.sources.tables import LandingInputs


def test_first_candidates_of_every_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    silver = IntakeFlow(LandingInputs.load(spark, folder)).silver.toPandas()
    silver["rank"] = silver["review_priority"].map(C.PRIORITIES.index)
    silver = silver.sort_values(["rank", "rapid_repeat_flag", "amount", "transaction_timestamp", "transaction_id"],
                                ascending=[True, False, False, False, True])
    expected = {key: list(rows["transaction_id"].head(3)) for key, rows in silver.groupby(list(C.BATCH_KEY))}
    got = {}
    for r in queries.top_silver_candidates(spark, folder, n=3).orderBy("position").collect():
        got.setdefault((r.batch_id, r.source_file), []).append(r.transaction_id)
    assert got == expected
