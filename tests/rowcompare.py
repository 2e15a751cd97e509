"""Compare a Spark result with a DuckDB result as multisets of rows."""

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["course_snapshot", "course_activity", "rec_eval", "scene_eval", "ratings", "user_export", "user_export_next",
          "roster_csv", "app_log", "score_bands", "engagement", "face_encodings", "enrolled_faces"]


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2 ** 53 else v
    if getattr(v, "ndim", 0):
        v = v.tolist()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float)
                 else (2, str(v)) for v in row)


def rows_of(df: pd.DataFrame, columns):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def assert_same(spark_df, duck_df: pd.DataFrame, rel=1e-6, abs_=1e-6):
    columns = spark_df.columns
    assert [c.lower() for c in columns] == [c.lower() for c in duck_df.columns], \
        (columns, list(duck_df.columns))
    duck_df = duck_df.copy()
    duck_df.columns = columns
    left = rows_of(spark_df.toPandas(), columns)
    right = rows_of(duck_df, columns)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (a, b)
            else:
                assert x == y, (a, b)
