"""Helpers shared by the tests: DuckDB over the Parquet tables and order-free comparison."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("catalog_scrape", "us_cities", "ca_cities", "world_cities", "person_names", "order_export", "price_list",
          "part", "customer")


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("0",)
    if isinstance(v, float):
        return ("0",) if math.isnan(v) else ("1", round(v, 9))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return ("2", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return ("3", text[:10] if text.endswith("T00:00:00") else text)
    if isinstance(v, bool):
        return ("4", int(v))
    if isinstance(v, int):
        return ("1", round(float(v), 9))
    return ("5", str(v))


def rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    return sorted(tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows(got), rows(expected)
    assert len(a) == len(b)
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:3]


def within_4se(count: int, total: int, p: float) -> bool:
    se = math.sqrt(max(p * (1 - p), 1e-12) / total)
    return abs(count / total - p) <= 4 * se + 1e-12
