"""Order-insensitive comparison of a Spark result with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["regions", "markets", "media", "channel_mapping", "country_mapping", "hit_processing_parameters",
          "assets", "metadata_fields", "metadata_field_values", "client_hits", "audience", "audience_sheet_rows", "report_labels",
          "audience_history"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def as_bag(rows, cols: list[str]) -> Counter:
    return Counter(tuple(_norm(r[i]) for i in range(len(cols))) for r in rows)


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return f"columns differ: spark={got_cols} sql={cols}"
    got = as_bag([tuple(r) for r in spark_df.collect()], cols)
    exp = as_bag(expected, cols)
    if got == exp:
        return None
    extra = list((got - exp).elements())[:limit]
    missing = list((exp - got).elements())[:limit]
    return (f"rows spark={sum(got.values())} sql={sum(exp.values())}; "
            f"only in spark: {extra}; only in sql: {missing}")
