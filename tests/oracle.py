"""Helpers that compare an analysis with the DuckDB SQL stating what it returns."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb

EXPECTED_DIR = Path(__file__).resolve().parents[1] / "orderlens" / "plans" / "expected"
TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews", "buyers", "products", "category_names", "sellers")


def expected_sql(name: str) -> str:
    return (EXPECTED_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in EXPECTED_DIR.glob("*.sql"))


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, Decimal):
        return (2, format(v.normalize(), "f") if v == v.to_integral() else format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (3, repr(round(v, 9)))
    if isinstance(v, int):
        return (2, str(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    return (5, str(v))


def normalize(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, root: str, name: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(root, expected_sql(name))
    got_rows = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    a, b = normalize(got_rows), normalize(expected)
    if a == b:
        return True, f"{len(a)} rows equal"
    only_a = [r for r in a if r not in b][:5]
    only_b = [r for r in b if r not in a][:5]
    return False, f"{len(a)} vs {len(b)} rows; spark only {only_a}; sql only {only_b}"
