"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import functions as F

TABLES = ["borrowers", "borrower_lines", "applications", "reviews", "decision_log"]


def copy_with_odd_labels(spark, folder: str, to: str) -> str:
    """The borrower tables and applications of ``folder``, with made-up export lines whose label is -1."""
    for t in ("borrowers", "applications"):
        spark.read.parquet(os.path.join(folder, f"{t}.parquet")).write.parquet(os.path.join(to, f"{t}.parquet"))
    lines = spark.read.parquet(os.path.join(folder, "borrower_lines.parquet"))
    odd = spark.range(10**7, 10**7 + 40).select(
        F.col("id").alias("line_id"), F.lit("made-up.csv").alias("file_name"), (F.col("id") % 100).alias("line_no"),
        F.concat(F.col("id").cast("string"), F.lit(",-1,0.08,69,1,0.3,2000,5,0,0,0,2")).alias("line"))
    lines.unionByName(odd.select(*[F.col(f.name).cast(f.dataType) for f in lines.schema])).write.parquet(
        os.path.join(to, "borrower_lines.parquet"))
    return to


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    return v


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}")
        return (1, repr(v))
    return tuple(key(v) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, columns: list[str] | None = None) -> None:
    """The Spark result equals the SQL result as a bag of rows (floats within 1e-9)."""
    cols = columns or spark_df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()), key=_sort_key)
    sql_cols, sql_rows = duckdb_rows(folder, sql)
    index = [sql_cols.index(c) for c in cols]
    want = sorted((tuple(_norm(r[i]) for i in index) for r in sql_rows), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w), f"row differs:\n spark {g}\n sql   {w}"
