"""Metric time series: means, change points, rebasing, extension, zero trimming.

A series can be very large (one operator may report a third of all polls), so
nothing here sorts a whole series in one task.  Points are sorted inside time
buckets of a series; one row per bucket carries what a point needs to know
from outside its bucket: the value before it, the series' first time, and
whether the series ends there.  Every other job is an aggregate per series
(combined before the shuffle) joined back on the series key, where adaptive
execution broadcasts the small side or splits skew.

``order`` must start with the time column and must tell all points of a series
apart, or which of two equal ones comes last is left open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600.0


def _order_key(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _with_neighbours(points: DataFrame, series: list[str], order: list[str], value: str, time: str,
                     bucket_seconds: float) -> DataFrame:
    """``*series, *order, value`` with ``changed``, ``is_last`` and the series' ``first_time``.

    ``changed`` marks the first point of a series and each point whose value differs from the
    one before.  Points are shuffled once, by series and bucket, for the sort and the bucket rows.
    """
    keys = ["_series", "_bucket"]
    rest = [c for c in dict.fromkeys([time, *order, value])]
    placed = points.select(
        F.struct(*series).alias("_series"),  # as one struct, null parts compare as equal
        F.floor(F.col(time) / F.lit(bucket_seconds)).alias("_bucket"), *rest).repartition(*keys)
    in_bucket = Window.partitionBy(*keys).orderBy(*order)
    local = placed.select("*", F.lag(F.struct(F.col(value).alias("v"))).over(in_bucket).alias("_prev"),
                          F.lead(F.lit(True)).over(in_bucket).isNull().alias("_ends"))
    in_series = Window.partitionBy("_series").orderBy("_bucket")
    buckets = placed.groupBy(*keys).agg(
        F.max_by(F.col(value), _order_key(order)).alias("_last"), F.min(time).alias("_start"))
    edges = buckets.select(
        *keys, F.lag(F.struct(F.col("_last").alias("v"))).over(in_series).alias("_edge"),
        F.lead(F.lit(True)).over(in_series).isNull().alias("_closing"),
        F.first("_start").over(in_series).alias("first_time"))
    before = F.coalesce("_prev", "_edge")
    return local.join(edges, keys, "left").select(
        *[F.col(f"_series.{c}").alias(c) for c in series], *rest, "first_time",
        (before.isNull() | (F.col(value) != before["v"])).alias("changed"),
        (F.col("_ends") & F.col("_closing")).alias("is_last"))


def series_mean(points: DataFrame, series: list[str], value: str = "value") -> DataFrame:
    """``*series, points, mean``: count and plain mean of every series."""
    return points.groupBy(*series).agg(F.count(F.lit(1)).alias("points"),
                                       F.avg(value).alias("mean"))


def change_points(points: DataFrame, series: list[str], order: list[str], value: str = "value",
                  keep_last: bool = False, time: str = "ts_s",
                  bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The first point of each series and every point whose value differs from the previous.

    With ``keep_last`` the series' last point is kept too.
    """
    marked = _with_neighbours(points, series, order, value, time, bucket_seconds)
    keep = F.col("changed") | F.col("is_last") if keep_last else F.col("changed")
    return marked.filter(keep).drop("changed", "is_last", "first_time")


def rebased_change_points(points: DataFrame, series: list[str], order: list[str],
                          duration: float | None = None, value: str = "value", time: str = "ts_s",
                          bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Change points and last points as ``*series, t, value``, ``t`` from the series' first point.

    With ``duration``, a series that ends before it gains the point ``(duration, last value)``.
    """
    marked = _with_neighbours(points, series, order, value, time, bucket_seconds)
    t = F.col(time) - F.col("first_time")
    own = F.struct(t.alias("t"), F.col(value).alias("value"))
    out = F.array(own)
    if duration is not None:
        end = F.lit(float(duration))
        held = F.struct(end.alias("t"), F.col(value).alias("value"))
        out = F.when(F.col("is_last") & (t < end), F.array(own, held)).otherwise(out)
    return marked.filter(F.col("changed") | F.col("is_last")).select(*series, F.inline_outer(out))


def trim_leading_zeros(points: DataFrame, series: list[str], order: list[str],
                       value: str = "value") -> DataFrame:
    """Drop the points before each series' first non-zero value; all-zero series vanish."""
    first = (points.filter(F.col(value) != 0).groupBy(*series)
             .agg(F.min(_order_key(order)).alias("_first_key")))
    return (points.join(first, series, "inner")
            .filter(_order_key(order) >= F.col("_first_key")).drop("_first_key"))


def thin_and_rebase(points: Column, duration: float) -> Column:
    """Within one bounded array of ``(seq, ts_s, value)`` sorted by ``seq``: the first point,
    each change, the last point, as ``(t, value)`` with ``t`` from the first point, plus
    ``(duration, last value)`` when the last ``t`` is below ``duration``."""
    n = F.size(points)
    first_ts = F.get(points, 0)["ts_s"]
    kept = F.filter(F.transform(points, lambda p, i: F.struct(
        (p["ts_s"] - first_ts).alias("t"), p["value"].alias("value"),
        ((i == 0) | (i == n - 1) | (p["value"] != F.get(points, i - 1)["value"])).alias("keep"))),
        lambda p: p["keep"])
    pts = F.transform(kept, lambda p: F.struct(p["t"].alias("t"), p["value"].alias("value")))
    last = F.get(pts, F.size(pts) - 1)
    tail = F.when(last["t"] < F.lit(duration), F.array(F.struct(
        F.lit(float(duration)).alias("t"), last["value"].alias("value"))))
    return F.concat(pts, F.coalesce(tail, F.array().cast("array<struct<t:double,value:double>>")))
