"""Where delays come from and how revisions of reports move the averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.functions.labels import normalize_label
from tardy.operators.cleaning import clean_delay_events, tag_delay_rows
from tardy.plans.average_delay import average_delays, avg_delay_report
from tardy.sources.tables import INCIDENT_COLUMNS, read_table


def latest_versions(reports: DataFrame) -> DataFrame:
    """One row per ``report_id``: the one with the highest ``last_updated_on``, compared as text."""
    others = [c for c in reports.columns if c not in ("report_id", "last_updated_on")]
    newest = F.max(F.struct("last_updated_on", *others)).alias("newest")
    return reports.groupBy("report_id").agg(newest).select(
        "report_id", *[F.col(f"newest.{c}") for c in others])


def incident_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily average delay per area over all report versions beside that over the latest ones."""
    reports = read_table(spark, data_dir, "incident_reports", *INCIDENT_COLUMNS, "last_updated_on")
    latest = average_delays(clean_delay_events(latest_versions(reports)).events)
    latest = latest.select("window_start", "boro", F.col("avg_delay_min").alias("latest_avg_delay_min"),
                           F.col("events").alias("latest_events"))
    return (avg_delay_report(spark, data_dir).join(latest, ["window_start", "boro"], "left")
            .withColumn("latest_events", F.coalesce("latest_events", F.lit(0).cast("bigint"))))


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and average delay per area, route and run type, and the minutes each group adds to
    its area's average. Missing routes form the group ``''``."""
    reports = read_table(spark, data_dir, "incident_reports", *INCIDENT_COLUMNS, "route_no",
                         "run_type")
    events = tag_delay_rows(reports).where("reject_reason IS NULL").select(
        normalize_label(F.col("boro")).alias("boro"),
        F.coalesce(F.btrim("route_no", F.lit(" ")), F.lit("")).alias("route_no"), "run_type",
        "delay_min")
    groups = events.groupBy("boro", "route_no", "run_type").agg(
        F.count(F.lit(1)).alias("events"), F.avg("delay_min").alias("avg_delay_min"),
        F.sum("delay_min").alias("minutes"))
    of_area = F.sum("events").over(Window.partitionBy("boro"))
    return groups.withColumn("boro_part_min", F.col("minutes") / of_area).drop("minutes")
