"""Top-N per group and ranking lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(counts: DataFrame, by: list[str], key: str = "reason", count: str = "cnt",
          n: int = 3) -> DataFrame:
    """The ``n`` highest counts per group, ranked 1..n by count desc, then key asc.

    Ties never extend the list.  Spark plans this with a per-group limit
    before the window sort, so each group's sort holds at most ``n`` rows per
    input partition.
    """
    order = Window.partitionBy(*by).orderBy(F.col(count).desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= n).select(*by, F.col("rank").cast("int"), key, count)


def ranked_lists(top: DataFrame, by: list[str], key: str = "reason", count: str = "cnt",
                 name: str = "ranking") -> DataFrame:
    """One row per group with its ranking as an array of ``(key, count)`` in rank order.

    Input is the output of :func:`top_n`, so every array holds at most n entries.
    """
    gathered = (top.groupBy(*by)
                .agg(F.array_sort(F.collect_list(F.struct("rank", key, count))).alias("_r")))
    return gathered.select(*by, F.transform("_r", lambda r: F.struct(
        r[key].alias(key), r[count].alias(count))).alias(name))


def bands_side_by_side(lists: DataFrame, by: str = "window_start", band: str = "band",
                       ranking: str = "ranking", names: tuple[str, str] = ("AM", "PM")) -> DataFrame:
    """One row per window with each band's ranking as its own column (empty if absent).

    A conditional aggregate over the window replaces a full outer join of the
    two bands: one shuffle, and a missing band simply stays empty.
    """
    element = lists.schema[ranking].dataType
    empty = F.array().cast(element)
    aggs = [F.coalesce(F.first(F.when(F.col(band) == n, F.col(ranking)), ignorenulls=True), empty)
            .alias(n.lower()) for n in names]
    return lists.groupBy(by).agg(*aggs)


def rankings_by_window(top: DataFrame, by: str = "window_start", band: str = "band",
                       key: str = "reason", count: str = "cnt",
                       names: tuple[str, str] = ("AM", "PM")) -> DataFrame:
    """One row per window with each band's ranking as its own array, from :func:`top_n` rows.

    A single aggregate per window gathers at most n entries per band, and the
    per-band arrays are cut from it, so no second shuffle or join is needed.
    """
    gathered = top.groupBy(by).agg(
        F.array_sort(F.collect_list(F.struct(band, "rank", key, count))).alias("_r"))

    def of_band(name: str):
        return lambda r: r[band] == name

    cols = [F.transform(F.filter("_r", of_band(n)), lambda r: F.struct(
        r[key].alias(key), r[count].alias(count))).alias(n.lower()) for n in names]
    return gathered.select(by, *cols)
