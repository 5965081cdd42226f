"""DuckDB statements that state what several queries return.

Each statement lives in ``sql/<name>.sql`` and reads the raw tables as views
named after them (``yellow_trips``, ``trip_events``). Shared relations
(projected, enriched, clean and model rows) are defined once in their own
files and prepended as common table expressions, so every statement is a
self-contained query. Rounding half away from zero to 2 places, with values within
1e-6 of a half taken as the half, is written
``round(CAST(x + 1e-6 * sign(x) AS DECIMAL(38, 9)), 2)``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared relations, in dependency order.
BASE_RELATIONS = (
    "trip_columns",
    "trip_features",
    "clean_trips",
    "fare_model_frame",
    "bucket_model_frame",
    "enriched_trip_events",
)


@cache
def _read(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(body).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """The full DuckDB statement for ``name``, shared relations included."""
    body = _read(name)
    bases = BASE_RELATIONS[: BASE_RELATIONS.index(name)] if name in BASE_RELATIONS else BASE_RELATIONS
    ctes = [f"{rel} AS (\n{_read(rel)}\n)" for rel in bases if (SQL_DIR / f"{rel}.sql").exists()]
    prefix = "WITH " + ",\n".join(ctes) + "\n" if ctes else ""
    return prefix + body
