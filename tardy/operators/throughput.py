"""Records that a streaming job's operators read and wrote, from the rates in their logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardy.sources.metric_logs import MISSING_NAME

RECORDS_IN, RECORDS_OUT = "numRecordsInPerSecond", "numRecordsOutPerSecond"
BUCKET_SECONDS = 3600.0


def held_seconds(points: DataFrame, bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """``points`` with ``held``: seconds until the next point of the same log and metric, 0 for the last.

    Points are put in order within time buckets; one row per bucket tells the one before it when the
    next point comes, so a long series never has to fit in one task.
    """
    keys = ["log", "metric_id", "bucket"]
    points = points.withColumn("bucket", F.floor(F.col("ts_s") / bucket_seconds))
    following = F.lead("start").over(Window.partitionBy("log", "metric_id").orderBy("bucket"))
    buckets = points.groupBy(*keys).agg(F.min("ts_s").alias("start")).select(*keys, following.alias("following"))
    inside = F.lead("ts_s").over(Window.partitionBy(*keys).orderBy("ts_s", "seq", "value"))
    return (points.withColumn("inside", inside).join(buckets, keys)
            .withColumn("held", F.coalesce(F.coalesce("inside", "following") - F.col("ts_s"), F.lit(0.0)))
            .drop("bucket", "inside", "following"))


def operator_throughput(logs: DataFrame, points: DataFrame,
                        bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """``operator, name, logs, records_in, records_out, seconds``: one row per operator with a log.

    ``logs`` holds ``log, file_name, name``, ``points`` ``log, seq, metric_id, ts_s, value``. An operator
    is a file name up to its first point; it may have a log for each subtask. A rate holds until the
    next point of its series.
    """
    is_in, is_out = (F.col("metric_id").endswith(name) for name in (RECORDS_IN, RECORDS_OUT))
    records = F.col("value") * F.col("held")
    by_log = held_seconds(points.where(is_in | is_out), bucket_seconds).groupBy("log").agg(
        F.sum(F.when(is_in, records)).alias("records_in"), F.sum(F.when(is_out, records)).alias("records_out"),
        F.min("ts_s").alias("first"), F.max("ts_s").alias("last"))
    named = F.min(F.when(F.col("name") != MISSING_NAME, F.col("name")))
    return (logs.withColumn("operator", F.substring_index("file_name", ".", 1)).join(by_log, "log", "left")
            .groupBy("operator")
            .agg(F.coalesce(named, F.lit(MISSING_NAME)).alias("name"), F.count(F.lit(1)).alias("logs"),
                 *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("records_in", "records_out")],
                 (F.max("last") - F.min("first")).alias("seconds")))
