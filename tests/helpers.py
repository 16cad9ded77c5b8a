"""Shared test utilities: DuckDB views over the test tables and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLE_NAMES = ["stops", "invoices", "surveys", "phases", "region_lookup"]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        # DuckDB results come back through pandas, which widens dates to midnight.
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str, columns) -> Counter:
    pdf = con.execute(sql).df()
    pdf = pdf.astype(object).where(pd.notnull(pdf), None)
    return rows_of(pdf.to_dict("records"), columns)


def assert_same(df, con, sql: str) -> int:
    """Assert that a Spark DataFrame and a DuckDB query hold the same multiset of rows."""
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
