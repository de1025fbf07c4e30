"""Compare a Spark result with a DuckDB query over the same landing tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

LANDING = [
    "user_rows", "course_rows", "campaign_rows", "campaign_note_rows", "enrollment_rows",
    "payment_rows",
]


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in LANDING:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))) if v == v.to_integral_value() or True else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("float", "nan")
        return ("float", round(v, 9))
    if isinstance(v, int):
        return ("dec", str(decimal.Decimal(v).quantize(decimal.Decimal("0.01"))))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def normalized_rows(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def differences(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5):
    """(spark-only rows, duckdb-only rows, column names match)."""
    left = normalized_rows(tuple(r) for r in spark_df.collect())
    result = con.sql(sql)
    right = normalized_rows(result.fetchall())
    same_columns = list(spark_df.columns) == list(result.columns)
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return only_left, only_right, same_columns
