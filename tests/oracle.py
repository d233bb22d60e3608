"""DuckDB runs of expected-result statements, and multiset comparison of query results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


class OracleDB:
    """A DuckDB connection with one view per stored table of a folder."""

    def __init__(self, folder: str, tables: list[str]):
        self.con = duckdb.connect()
        for t in tables:
            path = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(path):
                self.con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")

    def rows(self, sql: str) -> tuple[list[str], list[tuple]]:
        cur = self.con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, oracle: OracleDB, sql: str, digits: int = 6):
    """The Spark result equals the SQL result as a multiset (floats to ``digits`` places)."""
    cols, expected = oracle.rows(sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    a, b = as_multiset(got, digits), as_multiset(expected, digits)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"rows differ; expected but missing {missing}; unexpected {extra}")
