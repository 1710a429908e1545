"""Row-set comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

PROJECT_TABLES = ["products", "thresholds", "batches", "raw_materials", "concessions",
                  "customer_orders", "temperature_logs", "request_log", "sop_documents",
                  "sop_documents_earlier", "erp_exports", "questions", "trace_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    """Sort key: exact values first, floats coarsely, so near-equal rows align."""
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    coarse = tuple(round(x) for x in row if isinstance(x, float))
    return exact, coarse


def _decimals(x: float) -> int:
    text = repr(x)
    return len(text.split(".")[1]) if "." in text and "e" not in text else 0


def _close(a, b) -> bool:
    """Equal, or floats equal up to 1e-9 relative, or one last-place unit of a
    value rounded to at most four decimals (a rounding-edge difference)."""
    if isinstance(a, float) and isinstance(b, float):
        if abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b)):
            return True
        places = max(_decimals(a), _decimals(b))
        return places <= 4 and abs(a - b) <= 10 ** -places * 1.000001
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()),
                  key=_key)


def assert_same_rows(spark_df, con, sql: str, digits: int = 9) -> None:
    got = spark_rows(spark_df, digits)
    want = duck_rows(con, sql, digits)
    cols = spark_df.columns
    want_cols = [d[0] for d in con.execute(sql).description]
    assert cols == want_cols, f"columns differ: {cols} vs {want_cols}"
    bad = [(w, g) for w, g in zip(want, got) if not _close(w, g)]
    if len(got) != len(want) or bad:
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"first differences (expected, got): {bad[:5]}")
