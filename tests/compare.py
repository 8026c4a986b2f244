"""Helpers to compare Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RAW_NAMES = [
    "products_raw", "retailers_raw", "marketing_campaigns_raw", "marketing_performance_raw",
    "platform_funnel_events_raw", "retail_pos_weekly_raw", "pos_baseline_history_raw",
    "promo_calendar_raw", "taxonomy_lookup_raw", "taxonomy_supplement",
    "ai_taxonomy_suggestions_raw",
]


def duck_connection(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def diff_frames(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, tol: float = 1e-6) -> str | None:
    """None when both frames hold the same multiset of rows; else a description."""
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        return f"columns differ:\n{list(spark_pdf.columns)}\n{list(ref_pdf.columns)}"
    a, b = rows_of(spark_pdf), rows_of(ref_pdf)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return (f"row counts differ: {len(a)} vs {len(b)}; only spark: {list(sa - sb)[:3]}; "
                f"only reference: {list(sb - sa)[:3]}")
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (int, float)):
                if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                    return f"value differs: {ra} vs {rb}"
            elif x != y:
                return f"row differs: {ra} vs {rb}"
    return None
