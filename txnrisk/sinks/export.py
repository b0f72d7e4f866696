"""CSV export of a queue view or a query result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.operators.ordering import ordered_position
from txnrisk.operators.queue import working_order

# Display headings of the queue export, in column order.
QUEUE_EXPORT_HEADINGS: tuple[tuple[str, str], ...] = (
    ("review_priority", "Review Priority"),
    ("review_transaction_id", "Transaction ID"),
    ("transaction_time", "Transaction Time"),
    ("transaction_amount", "Transaction Amount"),
    ("amount_range", "Amount Range"),
    ("time_segment", "Time Segment"),
    ("time_window", "Time Window"),
    ("rapid_repeat_indicator", "Rapid Repeat Indicator"),
    ("amount_deviation_score", "Amount Deviation Score"),
    ("amount_percentile_rank", "Amount Percentile Rank"),
)


def export_csv(df: DataFrame, path: str, headings: Sequence[tuple[str, str]] | None = None,
               quote_all: bool = False, line_sep: str = "\n", single_file: bool = False) -> None:
    """Write `df` as headed CSV; null is written as an empty field.

    `headings` selects and renames columns; `quote_all` with `line_sep="\\r\\n"` gives the
    quoted, CRLF form of the web export. Output is one file per partition unless
    `single_file`, which is only meant for small, already filtered results."""
    out = df.select(*[df[c].alias(h) for c, h in headings]) if headings else df
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite").option("header", True).option("quoteAll", quote_all)
     .option("escape", '"').option("nullValue", "").option("emptyValue", "")
     .option("lineSep", line_sep).csv(path))


def export_queue(queue: DataFrame, path: str) -> None:
    """Write the whole review queue in working order as headed CSV files.

    Rows are sorted by ranges: every task sorts one stretch of the order and writes its own
    file, and the files' names follow the order. `queue` is the normalized queue."""
    rows = queue.orderBy(*working_order(), F.col("amount_deviation_score").desc_nulls_last())
    export_csv(rows, path, QUEUE_EXPORT_HEADINGS)


def read_queue_export(spark: SparkSession, path: str, queue_schema: T.StructType) -> DataFrame:
    """Data rows of an export with their line_number over all of its files in name order.

    Large files are read in pieces. Rows are numbered within each piece, and pieces are lined up
    by file name and offset."""
    columns = T.StructType([T.StructField(heading, queue_schema[name].dataType) for name, heading in QUEUE_EXPORT_HEADINGS])
    rows = spark.read.schema(columns).option("header", True).option("escape", '"').option("nullValue", "").csv(path).select(
        *[F.col(heading).alias(name) for name, heading in QUEUE_EXPORT_HEADINGS],
        F.struct(F.col("_metadata.file_name"), F.col("_metadata.file_block_start")).alias("_piece"),
        F.monotonically_increasing_id().alias("_at"))
    return ordered_position(rows, F.col("_piece"), [F.col("_at")], "line_number", kind="bigint").select(
        "line_number", *[name for name, _ in QUEUE_EXPORT_HEADINGS])
