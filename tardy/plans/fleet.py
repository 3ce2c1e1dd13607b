"""Planning figures for buses and companies, from the latest version of each report."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.functions.labels import normalize_label
from tardy.functions.timefn import MAX_EPOCH_MS, MS_PER_DAY, epoch_millis, from_epoch_millis
from tardy.operators.cleaning import tag_delay_rows
from tardy.plans.profiles import latest_versions
from tardy.sources.tables import INCIDENT_COLUMNS, read_table

BUCKET_DAYS = 30
GROUPINGS = ("month", "boro", "operator_name")


def latest_delays(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``occurred_on, boro, delay_min`` and ``columns`` of the latest reports with a readable delay."""
    reports = read_table(spark, data_dir, "incident_reports", *INCIDENT_COLUMNS, "last_updated_on", *columns)
    return tag_delay_rows(latest_versions(reports)).where("reject_reason IS NULL").select(
        F.col("event_time").alias("occurred_on"), normalize_label("boro").alias("boro"), "delay_min", *columns)


def _before(*keys: str, order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def with_uncovered_part(spans: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """``boro, start, stop`` and ``opens``: from where no earlier span of the same bus covers this one.

    ``spans`` holds ``boro, bus_no, start, stop`` in milliseconds. The parts from
    ``opens`` to ``stop``, where that is later, are disjoint and cover the same moments. Spans are put in order within buckets of days, and one row per bucket tells later
    ones how far the bus is covered, so a busy bus never has to fit in one task.
    """
    keys = ["boro", "bus_no", "bucket"]
    spans = spans.withColumn("bucket", F.floor(F.col("start") / (bucket_days * MS_PER_DAY)))
    reach = spans.groupBy(*keys).agg(F.max("stop").alias("reach")).select(
        *keys, F.max("reach").over(_before("boro", "bus_no", order="bucket")).alias("carried"))
    inside = F.max("stop").over(_before(*keys, order="start"))
    return (spans.withColumn("inside", inside).join(reach, keys)
            .select("boro", "start", "stop", F.greatest("start", "inside", "carried").alias("opens")))


def peaks_by_day(reports: DataFrame) -> DataFrame:
    """Per area and day, the most buses late at once at the time of a report, and the first such time.

    ``reports`` holds ``boro, bus_no, occurred_on, delay_min``. A bus is late from a report's time for
    its delay and counts once however many of its reports overlap; delays run on into later days.
    """
    start = epoch_millis("occurred_on")
    # No timestamp lies beyond this limit, so it shortens no delay.
    length = F.least(F.round(F.col("delay_min") * 60_000), F.lit(float(MAX_EPOCH_MS))).cast("bigint")
    spans = reports.select("boro", "bus_no", start.alias("start"), (start + length).alias("stop"))
    late = F.when(F.col("opens") < F.col("stop"), 1).otherwise(0)
    changes = with_uncovered_part(spans).select("boro", F.inline_outer(F.array(*[
        F.struct(ms.alias("ms"), change.cast("bigint").alias("change"), F.lit(n).alias("reports"))
        for ms, change, n in ((F.col("start"), F.lit(0), 1), (F.col("opens"), late, 0),
                                    (F.col("stop"), -late, 0))])))
    moments = (changes.groupBy("boro", "ms").agg(F.sum("change").alias("change"), F.sum("reports").alias("reports"))
               .withColumn("day", F.floor(F.col("ms") / MS_PER_DAY)))
    days = moments.groupBy("boro", "day").agg(F.sum("change").alias("change")).select(
        "boro", "day", F.coalesce(F.sum("change").over(_before("boro", order="day")), F.lit(0)).alias("carried"))
    in_day = Window.partitionBy("boro", "day").orderBy("ms").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumn("buses", F.sum("change").over(in_day)).where("reports > 0").join(days, ["boro", "day"])
    peak = F.max(F.struct((F.col("buses") + F.col("carried")).alias("buses"), (-F.col("ms")).alias("ms")))
    return (counted.groupBy("boro", "day").agg(F.sum("reports").alias("reports"), peak.alias("peak"))
            .select(from_epoch_millis(F.col("day") * MS_PER_DAY).alias("window_start"), "boro", "reports",
                    F.col("peak.buses").alias("peak_buses"),
                    from_epoch_millis(-F.col("peak.ms")).alias("peak_at")))


def buses_late_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most buses that each area had late at the same moment of a day."""
    return peaks_by_day(latest_delays(spark, data_dir, "bus_no").where("bus_no <> ''"))


def compared_companies(reports: DataFrame) -> DataFrame:
    """Each company's average delay beside the one expected for its areas, run types and hours.

    A report's expected delay is the average over all companies' reports of the same area, run type
    and hour. Reports are added up per company and such group first; only those sums are shuffled.
    """
    group = ["boro", "run_type", "hour"]
    sums = (reports.groupBy("operator_name", "boro", "run_type", F.hour("occurred_on").alias("hour"))
            .agg(F.count(F.lit(1)).alias("reports"), F.sum("delay_min").alias("minutes")))
    alike = Window.partitionBy(*group)
    usual = F.sum("minutes").over(alike) / F.sum("reports").over(alike)
    return (sums.withColumn("expected", usual * F.col("reports")).groupBy("operator_name")
            .agg(F.sum("reports").alias("reports"), F.sum("minutes").alias("minutes"),
                 F.sum("expected").alias("expected"))
            .select("operator_name", "reports", (F.col("minutes") / F.col("reports")).alias("avg_delay_min"),
                    (F.col("expected") / F.col("reports")).alias("expected_delay_min"),
                    (F.col("minutes") / F.nullif("expected", F.lit(0.0))).alias("ratio")))


def company_delay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average delay per company, allowing for where and when it drives."""
    return compared_companies(latest_delays(spark, data_dir, "operator_name", "run_type"))


def _smallest_reaching(part: int, whole: int) -> Column:
    """The smallest delay that at least ``part`` of ``whole`` reports of the group don't exceed."""
    return F.min(F.when(F.col("upto") * whole >= F.col("total") * part, F.col("delay_min")))


def delay_statistics(reports: DataFrame) -> DataFrame:
    """Counts, averages, exact medians and 90th percentiles for every subset of GROUPINGS.

    Equal delays of a company, area and month become one row with a count before the subsets are
    formed, so even the grand total orders distinct delays only.
    """
    month = F.trunc("occurred_on", "month").alias("month")
    counted = reports.groupBy(month, "boro", "operator_name", "delay_min").agg(F.count(F.lit(1)).alias("n"))
    subsets = [[*subset, "delay_min"] for size in range(4) for subset in combinations(GROUPINGS, size)]
    by = {"by_month": "month", "by_boro": "boro", "by_company": "operator_name"}
    keys = [*by, *GROUPINGS]
    sums = counted.groupingSets(subsets, *GROUPINGS, "delay_min").agg(
        F.sum("n").alias("n"), *[(F.grouping(column) == 0).alias(name) for name, column in by.items()])
    upto = Window.partitionBy(*keys).orderBy("delay_min").rowsBetween(Window.unboundedPreceding, 0)
    placed = sums.withColumns({"upto": F.sum("n").over(upto), "total": F.sum("n").over(Window.partitionBy(*keys))})
    return placed.groupBy(*keys).agg(
        F.sum("n").alias("reports"), (F.sum(F.col("delay_min") * F.col("n")) / F.sum("n")).alias("avg_delay_min"),
        _smallest_reaching(1, 2).alias("median_delay_min"), _smallest_reaching(9, 10).alias("p90_delay_min"))


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay figures by month, area and company with all subtotals, in one table."""
    return delay_statistics(latest_delays(spark, data_dir, "operator_name"))
