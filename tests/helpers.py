"""Builders of small Bronze inputs for tests."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from txnrisk import config as C

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "class" else T.DoubleType()) for c in C.SOURCE_COLUMNS]
    + [
        T.StructField("load_ts", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_s3_uri", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("pipeline_run_id", T.StringType()),
    ]
)


def bronze_rows(spark: SparkSession, rows: list[dict], batch: str = "s3_aaaaaaaaaaaa",
                source_file: str = "f.csv"):
    """Bronze rows from dicts of source values; features default to a row-specific value."""
    out = []
    for i, r in enumerate(rows):
        vals = {c: None for c in C.SOURCE_COLUMNS}
        for j, f in enumerate(C.FEATURE_COLUMNS, start=1):
            vals[f] = float(r.get("feature_seed", i)) + j / 1000.0
        vals["class"] = 0
        vals.update({k: v for k, v in r.items() if k in C.SOURCE_COLUMNS})
        out.append(tuple(vals[c] for c in C.SOURCE_COLUMNS) + (
            datetime(2026, 10, 1, tzinfo=timezone.utc), r.get("source_file", source_file),
            "s3://example-card-landing/landing/" + r.get("source_file", source_file),
            r.get("batch_id", batch), date(2026, 10, 1), "bronze_" + r.get("batch_id", batch),
        ))
    return spark.createDataFrame(out, BRONZE_SCHEMA)
