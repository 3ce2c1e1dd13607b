"""One typed table of incidents from the `;`-separated CSV exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.timefn import parse_event_time
from tardy.operators.cleaning import delay_of
from tardy.plans.csv_exports import csv_records
from tardy.sources.incident_csv import MIN_FIELDS
from tardy.sources.sinks import computed_once, write_table

# The export's columns in the order of its fields.
COLUMNS = ["school_year", "report_id", "run_type", "bus_no", "route_no", "reason", "schools",
           "occurred_on", "created_on", "boro", "operator_name", "delay_text", "students_on_bus",
           "notified_schools", "notified_parents", "alerted_office", "informed_on", "incident_no",
           "last_updated_on", "breakdown_or_late", "age_group"]
TIMES = ["occurred_on", "created_on", "informed_on", "last_updated_on"]
NOTICES = ["notified_schools", "notified_parents", "alerted_office"]


def _whole_number(text: Column, kind: str) -> Column:
    """ASCII digits as a number, null if it doesn't fit."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast(kind))


def tagged_records(records: DataFrame) -> DataFrame:
    """Export records with ``id`` as a number and why a record is set aside, or null."""
    number = _whole_number(F.get("fields", COLUMNS.index("report_id")), "bigint")
    return records.withColumn("id", number).withColumn(
        "reject_reason", F.when(F.size("fields") < MIN_FIELDS, "short").when(F.isnull("id"), "report_id"))


def current_incidents(tagged: DataFrame) -> DataFrame:
    """The current record of each report, typed, with its delay in minutes.

    It is the one updated last, compared as text; of several, the one in the highest file and row.
    """
    updated = F.nullif(F.get("fields", COLUMNS.index("last_updated_on")), F.lit(""))
    newest = F.max(F.struct(updated.alias("updated"), "file_id", "line_no", "fields"))
    rows = (tagged.where("reject_reason IS NULL").groupBy("id").agg(newest.alias("newest"))
            .select("id", *[F.nullif(F.get("newest.fields", i), F.lit("")).alias(name)
                            for i, name in enumerate(COLUMNS)]))
    rows = rows.withColumns({
        "report_id": F.col("id"), "schools": F.split("schools", ",", -1),
        "students_on_bus": _whole_number(F.col("students_on_bus"), "int"),
        **{c: parse_event_time(c) for c in TIMES},
        **{c: F.when(F.col(c) == "Yes", True).when(F.col(c) == "No", False) for c in NOTICES}})
    minutes = F.when(F.col("delay_text").isNotNull(), delay_of(F.col("delay_text"), F.col("occurred_on")))
    return rows.select(*COLUMNS, minutes.alias("delay_min"))


def load_incident_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents of all CSV exports."""
    return current_incidents(tagged_records(csv_records(spark, data_dir, whole=True)))


def run_load_exports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed table, and the records set aside with the reason."""
    tagged = tagged_records(csv_records(spark, data_dir, whole=True))
    with computed_once(tagged):
        write_table(current_incidents(tagged), f"{out_dir}/incidents")
        write_table(tagged.where("reject_reason IS NOT NULL")
                    .select("file_id", "line_no", "record", "reject_reason"), f"{out_dir}/rejected")
