"""The history of each report: every version, the span in which it held and what it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.sources.sinks import write_table
from tardy.sources.tables import read_table


def version_history(reports: DataFrame) -> DataFrame:
    """One row per report and ``last_updated_on``, with ``version, valid_from, valid_to, changed``.

    Rows equal in both are copies and count once. ``changed`` names the columns that differ from the
    version before; it is empty for a first version.
    """
    values = [c for c in reports.columns if c not in ("report_id", "last_updated_on")]
    versions = reports.groupBy("report_id", F.col("last_updated_on").alias("valid_from")).agg(
        F.max(F.struct(*values)).alias("now"))
    in_order = Window.partitionBy("report_id").orderBy("valid_from")
    versions = versions.select("*", F.row_number().over(in_order).alias("version"),
                               F.lead("valid_from").over(in_order).alias("valid_to"),
                               F.lag("now").over(in_order).alias("before"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in values]))
    changed = F.when(F.col("version") > 1, changed).otherwise(F.array().cast("array<string>"))
    # In a projection with the columns it compares, this expression would make the optimizer derive
    # a constraint for every combination of them; a one-element generator keeps it apart.
    versions = versions.select("*", F.inline_outer(F.array(F.struct(changed.alias("changed")))))
    return versions.select("report_id", "version", "valid_from", "valid_to", "changed",
                           *[F.col(f"now.{c}").alias(c) for c in values])


def extended_history(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """``history`` with a later delivery of reports, as if all had come at once.

    Only reports that the delivery holds are put in order again. Versions may arrive in any order.
    """
    delivered = delivery.select("report_id").distinct()
    known = (history.join(delivered, "report_id", "left_semi")
             .withColumnRenamed("valid_from", "last_updated_on").select(*delivery.columns))
    return history.join(delivered, "report_id", "left_anti").unionByName(
        version_history(known.union(delivery)))


def report_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every report."""
    return version_history(read_table(spark, data_dir, "incident_reports"))


def run_version_history(spark: SparkSession, data_dir: str, out_dir: str,
                        history_dir: str | None = None) -> None:
    """Write the history of the reports in ``data_dir``, added to that in ``history_dir`` if given.

    ``out_dir`` is a new folder, so readers of the earlier history are not disturbed.
    """
    reports = read_table(spark, data_dir, "incident_reports")
    write_table(version_history(reports) if history_dir is None
                else extended_history(spark.read.parquet(history_dir), reports), out_dir)
