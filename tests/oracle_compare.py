"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime, timezone

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, digits):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm_value(x, digits)) for k, x in v.items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple((k, _norm_value(x, digits)) for k, x in v.asDict().items())
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def rows_of_spark(df, digits=6):
    rows = df.collect()
    return [tuple(_norm_value(r[i], digits) for i in range(len(r))) for r in rows]


def rows_of_duckdb(con, sql, digits=6):
    cur = con.execute(sql)
    return [tuple(_norm_value(v, digits) for v in row) for row in cur.fetchall()]


def _key(row):
    return tuple((x is None, "" if x is None else repr(type(x).__name__), x if x is not None else 0)
                 for x in row)


def assert_same_rows(got, want, rel=1e-6):
    """Same multiset of rows, floats equal within ``rel`` relative tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_sorted = sorted(got, key=lambda r: repr(_coarse(r)))
    want_sorted = sorted(want, key=lambda r: repr(_coarse(r)))
    for g, w in zip(got_sorted, want_sorted):
        assert len(g) == len(w), f"width {len(g)} != {len(w)}"
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)) and b is not True and b is not False:
                assert math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-9), f"{g} != {w}"
            else:
                assert a == b, f"{g} != {w}"


def _coarse(row):
    # Sort on values with floats cut to 4 significant digits so tiny
    # differences do not change the row order of the two sides.
    out = []
    for x in row:
        if isinstance(x, float):
            out.append(float(f"{x:.4g}"))
        else:
            out.append(x)
    return tuple(out)


def compare(df, base_dir, sql, digits=9, rel=1e-6):
    con = duckdb_over(base_dir)
    assert list(df.columns) == [d[0] for d in con.execute(sql).description], (
        f"columns {df.columns} != {[d[0] for d in con.execute(sql).description]}")
    assert_same_rows(rows_of_spark(df, digits), rows_of_duckdb(con, sql, digits), rel)
