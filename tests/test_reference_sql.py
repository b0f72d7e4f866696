"""Queries with a DuckDB statement of their result, compared on the sf0.01 tables."""

import os
from datetime import timezone
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
import pytest

from txnrisk.operators import bronze, landing, ledger
from txnrisk.plans import queries as Q

CASES = [
    ("batch_manifest", Q.batch_manifest, bronze.BATCH_MANIFEST_SQL),
    ("check_schema_contract", Q.check_schema_contract, landing.CHECK_SCHEMA_CONTRACT_SQL),
    ("detect_duplicate_files", Q.detect_duplicate_files, landing.DUPLICATE_FILES_SQL),
    ("route_processed_files", Q.route_processed_files, landing.ROUTED_FILES_SQL),
    ("discover_new_files", Q.discover_new_files, landing.NEW_FILES_SQL),
    ("advance_seen_cursor", Q.advance_seen_cursor, landing.ADVANCED_CURSOR_SQL),
    ("current_file_status", Q.current_file_status, ledger.CURRENT_FILE_STATUS_SQL),
    ("unfinished_file_loads", Q.unfinished_file_loads, ledger.UNFINISHED_LOADS_SQL),
]


def _value(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return "|".join(str(x) for x in v)
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, (int, float, Decimal)) and not isinstance(v, bool):
        return repr(float(v))
    return str(v)


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if c.endswith("_date"):
            out[c] = s.map(lambda v: None if v is None or v is pd.NaT else str(pd.Timestamp(v).date()))
        elif pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert(timezone.utc).dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        else:
            out[c] = s.map(_value)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


@pytest.mark.parametrize("name,func,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_dir, name, func, sql):
    d = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("landing_rows", "landing_files", "file_headers", "file_ledger", "seen_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = con.execute(sql).df()
    got = func(spark, d).toPandas()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want) > 0
    pd.testing.assert_frame_equal(_norm(got), _norm(want), check_dtype=False)
