"""Compare a Spark result with the DuckDB statement that states it."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

from fareline.plans import statements


def data_root() -> Path:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view named after it."""
    con = duckdb.connect()
    for p in Path(data_dir).glob("*.parquet"):
        con.sql(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    rel = duck(data_dir).sql(statements.statement(name))
    return list(rel.columns), [tuple(norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_matches(df, data_dir: str, name: str, ordered: bool = False, rel: float = 1e-9) -> int:
    cols_s, rows_s = spark_rows(df)
    cols_d, rows_d = duck_rows(data_dir, name)
    assert cols_s == cols_d, (cols_s, cols_d)
    assert len(rows_s) == len(rows_d), (len(rows_s), len(rows_d))
    if not ordered:
        rows_s = sorted(rows_s, key=_key)
        rows_d = sorted(rows_d, key=_key)
    for i, (a, b) in enumerate(zip(rows_s, rows_d)):
        for col, x, y in zip(cols_s, a, b):
            assert close(x, y, rel), f"row {i} column {col}: spark={x!r} duckdb={y!r}\n{a}\n{b}"
    return len(rows_s)
