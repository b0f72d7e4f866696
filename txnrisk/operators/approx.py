"""Approximate per-batch amount percentile from one quantile sketch per batch.

For very large batches this replaces the exact rank (counts per distinct amount and
prefix sums) with a single aggregate: a Greenwald-Khanna sketch of K+1 quantiles per
batch (`percentile_approx`, relative rank error 1/accuracy), joined back to the rows.
A row's share of smaller amounts is read off the sketch as the midpoint between the
quantile levels that bracket its amount, so the error is at most
(0.5 / K + 1 / accuracy) * n / (n - 1): below 0.006 with the defaults for any n >= 2.
The estimate never decreases with the amount and equal amounts get equal values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import config as C

B = list(C.BATCH_KEY)


def approx_amount_percentile(silver: DataFrame, levels: int = 200, accuracy: int = 10_000) -> DataFrame:
    qs = F.array(*[F.lit(i / levels) for i in range(levels + 1)])
    sketch = silver.groupBy(*B).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(F.col("amount").cast("double"), qs, accuracy).alias("_q"),
    )
    below = F.size(F.filter(F.col("_q"), lambda q: q < F.col("amount").cast("double")))
    share = (below - F.lit(0.5)) / F.lit(levels) * F.col("_n") / (F.col("_n") - 1)
    est = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)))
    return silver.join(sketch, B).select(*B, "transaction_id", est.cast("double").alias("approx_percentile"))
