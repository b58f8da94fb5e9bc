"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            path = os.path.join(tables_dir, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value, digits: int):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float) or isinstance(value, np.floating):
        if math.isnan(value):
            return None
        rounded = float(f"{float(value):.{digits}g}") + 0.0
        return int(rounded) if rounded.is_integer() else rounded
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        ts = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return ts.to_pydatetime().isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time()).isoformat()
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, digits) for v in value)
    if value is pd.NaT or (not isinstance(value, str) and pd.isna(value)):
        return None
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    """Rows with values made comparable, ordered by their values rounded to ``digits``."""
    keyed = []
    for record in pdf[columns].itertuples(index=False, name=None):
        exact = tuple(_norm(v, 17) for v in record)
        key = tuple((v is None, str(v)) for v in (_norm(v, digits) for v in record))
        keyed.append((key, exact))
    return [exact for _, exact in sorted(keyed, key=lambda kv: kv[0])]


def same_frames(got: pd.DataFrame, want: pd.DataFrame, digits: int = 6) -> bool:
    """True when both frames hold the same multiset of rows (numbers to 1e-9)."""
    columns = list(want.columns)
    a, b = rows_of(got, columns, digits), rows_of(want, columns, digits)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def assert_same_rows(spark_df, tables_dir: str, sql: str, digits: int = 6) -> None:
    """Same column names and the same multiset of rows (rows ordered by values rounded to ``digits`` significant digits, numbers compared to 1e-9)."""
    got = spark_df.toPandas()
    want = duckdb_result(tables_dir, sql)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    columns = list(got.columns)
    got_rows = rows_of(got, columns, digits)
    want_rows = rows_of(want, columns, digits)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    for a, b in zip(got_rows, want_rows):
        assert _close(a, b), (columns, a, b)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
