"""What stands out in the reports: unusual days, schools that lose most time, buses due for repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.functions.labels import normalize_label
from tardy.functions.timefn import MS_PER_DAY, epoch_millis, parse_event_time
from tardy.operators.cleaning import tag_delay_rows
from tardy.operators.windows import tumble
from tardy.plans.average_delay import DAY, cleaned_delays
from tardy.plans.profiles import latest_versions
from tardy.sources.tables import INCIDENT_COLUMNS, read_table

USUAL_DAYS = 30
BUCKET_DAYS = 30
BREAKDOWN = "Breakdown"


def trailing_averages(events: DataFrame, days: int = USUAL_DAYS) -> DataFrame:
    """Each area's daily average beside its average over the ``days`` days before.

    Every event of those days weighs the same; days without events add nothing. Only one row per
    area and day goes through the trailing window.
    """
    daily = events.groupBy(tumble("occurred_on", DAY).alias("window"), "boro").agg(
        F.avg("delay_min").alias("avg_delay_min"), F.count(F.lit(1)).alias("events"),
        F.sum("delay_min").alias("minutes"))
    daily = daily.select(F.col("window.start").alias("window_start"), "boro", "avg_delay_min", "events",
                         "minutes").withColumn("day", F.unix_date(F.to_date("window_start")))
    before = Window.partitionBy("boro").orderBy("day").rangeBetween(-days, -1)
    usual_events = F.coalesce(F.sum("events").over(before), F.lit(0))
    return (daily.withColumn("usual_events", usual_events)
            .withColumn("usual_delay_min", F.sum("minutes").over(before) / F.nullif("usual_events", F.lit(0)))
            .select("window_start", "boro", "avg_delay_min", "events", "usual_delay_min", "usual_events",
                    (F.col("avg_delay_min") / F.nullif("usual_delay_min", F.lit(0.0))).alias("ratio")))


def delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily average delay per area against the 30 days before."""
    return trailing_averages(cleaned_delays(spark, data_dir).events)


def impact_by_school(reports: DataFrame) -> DataFrame:
    """Reports, minutes lost and main reason per school code, from the reports' latest versions.

    A report counts in full, once, for every school it lists. Reasons are counted per school before
    the most frequent one is picked, so a school in every report costs one row per reason and task.
    """
    codes = F.transform(F.split("schools_serviced", ","), lambda code: F.btrim(code, F.lit(" ")))
    kept = tag_delay_rows(reports).where("reject_reason IS NULL").select(
        F.array_distinct(F.filter(codes, lambda code: code != "")).alias("schools"),
        F.when(F.col("reason") != "", normalize_label("reason")).alias("reason"), "delay_min")
    by_reason = (kept.select(F.explode_outer("schools").alias("school"), "reason", "delay_min")
                 .where("school IS NOT NULL").groupBy("school", "reason")
                 .agg(F.count(F.lit(1)).alias("reports"), F.sum("delay_min").alias("minutes")))
    most = F.min(F.when(F.col("reason").isNotNull(), F.struct(-F.col("reports"), "reason")))
    return (by_reason.groupBy("school")
            .agg(F.sum("reports").alias("reports"), F.sum("minutes").alias("total_delay_min"),
                 most.alias("most"))
            .select("school", "reports", "total_delay_min",
                    (F.col("total_delay_min") / F.col("reports")).alias("avg_delay_min"),
                    F.col("most.reason").alias("main_reason")))


def school_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time that late buses cost each school, with the most frequent cause."""
    reports = read_table(spark, data_dir, "incident_reports", *INCIDENT_COLUMNS, "last_updated_on",
                         "schools_serviced")
    return impact_by_school(latest_versions(reports))


def breakdown_intervals(events: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Each breakdown with the time since the bus's last one and its reports in between.

    ``events`` holds ``report_id, bus_no, occurred_on, is_breakdown``. A bus's reports are put in order
    within buckets of ``bucket_days``; one row per bucket then carries the number of reports and the
    last breakdown on to later buckets, so a busy bus never has to fit in one task.
    """
    bucket = F.floor(F.unix_date(F.to_date("occurred_on")) / bucket_days)
    events = events.withColumns({"bucket": bucket, "ms": epoch_millis("occurred_on")})
    in_order = Window.partitionBy("bus_no", "bucket").orderBy("occurred_on", "report_id")
    rows = events.withColumn("place", F.row_number().over(in_order))
    breakdown = F.when(F.col("is_breakdown"), F.struct("place", "ms"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.last(breakdown, ignorenulls=True).over(earlier))
    buckets = rows.groupBy("bus_no", "bucket").agg(F.count(F.lit(1)).alias("n"),
                                                   F.max(breakdown).alias("last"))
    before = Window.partitionBy("bus_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    last = F.when(F.col("last").isNotNull(), F.struct(
        (F.col("offset") + F.col("last.place")).alias("place"), F.col("last.ms").alias("ms")))
    carried = buckets.withColumn("last", last).select(
        "bus_no", "bucket", "offset", F.last("last", ignorenulls=True).over(before).alias("carried"))
    previous_place = F.coalesce(F.col("offset") + F.col("inside.place"), "carried.place", F.lit(0))
    since = F.col("ms") - F.coalesce("inside.ms", "carried.ms")
    return (rows.where("is_breakdown").join(carried, ["bus_no", "bucket"])
            .select("report_id", "bus_no", "occurred_on", (since / MS_PER_DAY).alias("days_since_last"),
                    (F.col("offset") + F.col("place") - previous_place - 1).alias("late_between")))


def repeat_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every breakdown in the reports' latest versions, with what came before it."""
    reports = read_table(spark, data_dir, "incident_reports", "report_id", "last_updated_on", "bus_no",
                         "occurred_on", "breakdown_or_late")
    events = latest_versions(reports).where("bus_no <> ''").select(
        "report_id", "bus_no", parse_event_time("occurred_on").alias("occurred_on"),
        F.coalesce(F.col("breakdown_or_late") == BREAKDOWN, F.lit(False)).alias("is_breakdown"))
    return breakdown_intervals(events.where("occurred_on IS NOT NULL"))
