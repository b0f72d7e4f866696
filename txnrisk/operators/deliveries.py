"""What each delivered file did to the published figures: days that it restated, and
transactions that it shares with other files.

`files` are the loaded landing files (object_key, last_modified, batch_id, source_file_name);
`published` are RAW rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import config as C

B = list(C.BATCH_KEY)
MONEY = "decimal(28,2)"


def _keyed(files: DataFrame) -> DataFrame:
    return files.select("object_key", "last_modified", "batch_id", F.col("source_file_name").alias("source_file"))


def restated_daily_figures(published: DataFrame, files: DataFrame) -> DataFrame:
    """Per file and transaction date: count and amount of that date before and after the file,
    in order of arrival. `restated` marks dates that had figures before.

    Rows are added up by file and date first, so the running sums go over one row per file."""
    own = published.groupBy(*B, "transaction_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").cast(MONEY).alias("_amount"))
    earlier = (Window.partitionBy("transaction_date").orderBy("last_modified", "object_key")
               .rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(0).cast(MONEY)
    sums = own.join(_keyed(files), B).withColumns({
        "count_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0)),
        "amount_before": F.coalesce(F.sum("_amount").over(earlier).cast(MONEY), zero),
    })
    return sums.select(
        "object_key", "transaction_date", "count_before", "amount_before",
        (F.col("count_before") + F.col("_n")).alias("count_after"),
        (F.col("amount_before") + F.col("_amount")).cast(MONEY).alias("amount_after"),
        (F.col("count_before") > 0).alias("restated"),
    )


def overlapping_deliveries(published: DataFrame, files: DataFrame) -> DataFrame:
    """Per pair of files with transactions in common: their number, their amount (each taken
    once) and their share of the later file.

    Transactions are first added up by the exact set of files that hold them. Pairs are formed
    once for each such set, not for each transaction."""
    arrival = F.struct("last_modified", "object_key", "_rows")
    sizes = published.groupBy(*B).agg(F.count(F.lit(1)).alias("_rows"))
    known = sizes.join(_keyed(files), B)
    holders = (published.select("transaction_id", "amount", *B).join(known, B)
               .groupBy("transaction_id").agg(F.first("amount").alias("amount"), F.sort_array(F.collect_set(arrival)).alias("_in")))
    shared = (holders.filter(F.size("_in") > 1).groupBy("_in")
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount")))
    earlier = shared.select("*", F.posexplode("_in").alias("_place", "_earlier"))
    pairs = earlier.select("_n", "_amount", "_earlier", F.explode(F.expr("slice(_in, _place + 2, size(_in))")).alias("_later"))
    return pairs.groupBy("_earlier", "_later").agg(F.sum("_n").alias("_n"), F.sum("_amount").alias("_amount")).select(
        F.col("_earlier.object_key").alias("earlier_key"), F.col("_later.object_key").alias("later_key"),
        F.col("_n").alias("shared_transactions"), F.col("_amount").cast(MONEY).alias("repeated_amount"),
        (F.lit(100.0) * F.col("_n") / F.col("_later._rows")).alias("shared_percentage"),
    )
