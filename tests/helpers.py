"""Comparison helpers for tests: order-insensitive, doubles rounded."""

import math
from datetime import UTC, datetime

import duckdb

TABLES = ["population", "customer_base", "mailout_train", "mailout_test", "mailout_replies",
          "feature_dictionary"]


def norm(value, digits=9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(norm(v, digits) for v in value)
    return value


def normalised(rows, digits=9):
    out = [tuple(norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.sql(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
