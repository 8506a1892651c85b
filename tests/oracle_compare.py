"""Row-set comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

TABLES = ("listing_messages", "bronze_records", "fact_listings", "listing_dumps", "valuation_requests",
          "price_predictions", "silver_history", "silver_scores", "model_runs")

# Columns whose value is the run time, so no two runs agree on them.
RUN_TIME_COLUMNS = {"as_of_utc"}
RUN_TIME_QUERIES = {"location_stats", "condition_stats", "bedroom_analysis", "year_built_trends"}


def duckdb_for(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, date) and not isinstance(v, datetime):
        return datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _sortable(x):
    if x is None:
        return (0, 0.0, "")
    if isinstance(x, bool):
        return (1, float(x), "")
    if isinstance(x, (int, float)):
        return (1, float(f"{float(x):.9g}"), "")
    return (2, 0.0, repr(x))


def _key(row):
    return tuple(_sortable(x) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql, cols):
    pdf = con.execute(sql).df()
    missing = [c for c in cols if c not in pdf.columns]
    if missing:
        raise AssertionError(f"the SQL lacks columns {missing}")
    return [tuple(_norm(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)]


def compare(name, df, con, sql, max_report=5):
    """Return a list of differences (empty when the row multisets agree)."""
    drop = RUN_TIME_COLUMNS if name in RUN_TIME_QUERIES else ()
    cols, got = spark_rows(df, drop)
    want = duck_rows(con, sql, cols)
    problems = []
    if len(got) != len(want):
        problems.append(f"{name}: {len(got)} rows, the SQL gives {len(want)}")
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        if not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"{name}: got {g} want {w}")
            if len(problems) >= max_report:
                break
    return problems


def data_dir(sf: str) -> str:
    """The folder of one scale of the test tables, below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
