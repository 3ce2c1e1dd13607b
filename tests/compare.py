"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("incident_reports", "incident_csv", "event_lines", "report_lines", "metric_logs",
          "metric_polls")


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))
                                        and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x, digits) for x in list(v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def as_bag(df: pd.DataFrame, columns: list[str], digits: int = 10) -> Counter:
    rows = df[columns].astype(object).where(df[columns].notna(), None).itertuples(index=False)
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    return a == b


def _pair_up(only_spark: Counter, only_duck: Counter, rel: float) -> tuple[Counter, Counter]:
    """Match leftover rows that differ only in floats within a relative tolerance."""
    left, right = Counter(only_spark), Counter(only_duck)
    for row in list(left.elements()):
        for other in right:
            if right[other] and len(other) == len(row) and all(
                    _close(a, b, rel) for a, b in zip(row, other)):
                left[row] -= 1
                right[other] -= 1
                break
    return +left, +right


def assert_same_rows(spark_df, duck_df: pd.DataFrame, digits: int = 10, rel: float = 1e-9) -> None:
    columns = list(spark_df.columns)
    assert list(duck_df.columns) == columns, (list(duck_df.columns), columns)
    left = as_bag(spark_df.toPandas(), columns, digits)
    right = as_bag(duck_df, columns, digits)
    only_spark, only_duck = _pair_up(left - right, right - left, rel)
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}")
