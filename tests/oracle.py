"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "global_events", "shop_products", "shop_orders", "shop_order_items", "shop_order_payments",
    "invoice_payments", "invoices", "shop_inventory_logs", "shop_promotions",
    "shop_promotion_usages", "shop_reviews", "shop_review_votes", "request_response_logs", "service_requests",
    "interactions", "user_payment_methods",
]


def _connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    """Run ``sql`` with every table of ``root`` registered as a view under its name."""
    return _connect(root).execute(sql).fetchdf()


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Column names and exact Python rows of ``sql`` over the tables of ``root``."""
    cur = _connect(root).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm_value(v):
    """A plain, comparable Python value: timestamps as naive UTC text, floats rounded."""
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm_value(x)) for k, x in v.items()))
    if isinstance(v, np.ndarray) or isinstance(v, (list, tuple)):
        items = list(v)
        # DuckDB returns maps as lists of {"key", "value"} structs.
        if items and all(isinstance(x, dict) and set(x) == {"key", "value"} for x in items):
            return tuple(sorted((str(x["key"]), _norm_value(x["value"])) for x in items))
        return tuple(_norm_value(x) for x in items)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts is pd.NaT:
            return None
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        # A date read back as midnight compares equal to the same date.
        return ts.isoformat().removesuffix("T00:00:00")
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalized_rows(rows, columns=None) -> list[tuple]:
    """Rows (tuples, or a pandas frame with ``columns``) normalised and sorted."""
    if isinstance(rows, pd.DataFrame):
        rows = rows[columns].astype(object).itertuples(index=False, name=None)
    out = [tuple(_norm_value(x) for x in rec) for rec in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, tolerance: float) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, (int, float)) and not isinstance(b, bool):
        return abs(a - b) <= tolerance * max(1.0, abs(b))
    if isinstance(a, int) and isinstance(b, float) and not isinstance(a, bool):
        return abs(a - b) <= tolerance * max(1.0, abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tolerance) for x, y in zip(a, b))
    return a == b


def differences(spark_df, sql: str, root: str, tolerance: float = 1e-6, limit: int = 5) -> list[str]:
    """Human-readable differences between the Spark rows and the DuckDB rows; empty when equal."""
    cols = spark_df.columns
    want_cols, want_rows = duckdb_rows(sql, root)
    if want_cols != cols:
        return [f"columns {cols} != {want_cols}"]
    got = normalized_rows([tuple(r) for r in spark_df.collect()])
    want = normalized_rows(want_rows)
    if len(got) == len(want) and all(_close(g, w, tolerance) for g, w in zip(got, want)):
        return []
    want_text = {str(r) for r in want}
    got_text = {str(r) for r in got}
    out = [f"row count {len(got)} (spark) vs {len(want)} (sql)"]
    out += [f"spark only: {r}" for r in got if str(r) not in want_text][:limit]
    out += [f"sql only: {r}" for r in want if str(r) not in got_text][:limit]
    if len(out) == 1:
        out += [f"first differing: {g} vs {w}" for g, w in zip(got, want)
                if not _close(g, w, tolerance)][:limit]
    return out


def assert_same(spark_df, sql: str, root: str, tolerance: float = 1e-6):
    diffs = differences(spark_df, sql, root, tolerance)
    assert not diffs, "\n".join(diffs)
