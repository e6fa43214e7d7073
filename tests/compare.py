"""Order-insensitive comparison of Spark rows with DuckDB rows over the same tables."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["sites", "index_pages", "article_pages", "stored_articles", "reviews", "matrix_a", "matrix_b",
          "dense_rows", "documents"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def same_rows(spark_rows, sql_rows):
    a = sorted((norm(tuple(r)) for r in spark_rows), key=repr)
    b = sorted((norm(tuple(r)) for r in sql_rows), key=repr)
    return a == b
