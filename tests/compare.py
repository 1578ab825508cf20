"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("trending_lines", "category_docs", "movies", "ratings", "digit_train", "digit_test")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        # DuckDB dates arrive as midnight timestamps through pandas.
        return v.date() if v.time() == datetime.time(0) else v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same(spark_df, duck_df: pd.DataFrame):
    cols = list(spark_df.columns)
    assert cols == list(duck_df.columns), (cols, list(duck_df.columns))
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    exp = rows_of(duck_df.replace({np.nan: None}).to_dict("records"), cols)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
