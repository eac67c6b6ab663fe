"""Row-set comparison of a Spark result with a DuckDB result."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "applications",
    "legacy_applications",
    "submissions",
    "posting_pages",
    "status_changes",
    "star_toggles",
    "edits",
    "refresh_requests",
    "deletions",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=repr)


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """'' when equal, else a short description of the difference."""
    rel = con.sql(sql)
    duck_cols = [c.lower() for c in rel.columns]
    spark_cols = [c.lower() for c in spark_df.columns]
    if duck_cols != spark_cols:
        return f"columns differ: spark {spark_cols} vs sql {duck_cols}"
    left = rows_of(spark_df.collect())
    right = rows_of(rel.fetchall())
    if left == right:
        return ""
    only_left = [r for r in left if r not in set(right)][:limit]
    only_right = [r for r in right if r not in set(left)][:limit]
    return f"{len(left)} vs {len(right)} rows; spark only {only_left}; sql only {only_right}"
