"""Helpers shared by the tests: hand-built rows and DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from parcelytics.schemas import TABLES


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame with a raw table's schema; unspecified columns are NULL."""
    schema = TABLES[table].schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def duck(root: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, digits):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, bool):
        return (1, str(int(v)))
    if isinstance(v, (int, float, decimal.Decimal)):
        return (2, f"{round(float(v), digits):.{digits}f}")
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    return (4, str(v))


def assert_same_as_sql(df, con, sql: str, digits: int = 6):
    names = [d[0] for d in con.execute(sql).description]
    assert df.columns == names
    got = sorted(tuple(_norm(x, digits) for x in r) for r in df.collect())
    want = sorted(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
