"""Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INCIDENT_COLUMNS = ("report_id", "occurred_on", "boro", "reason", "delay_text")


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, optionally projecting columns.

    Projection and later filters are pushed into the Parquet scan by Catalyst,
    so only the named columns are ever read.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw incident reports, restricted to the columns the delay jobs use."""
    return read_table(spark, data_dir, "incident_reports", *INCIDENT_COLUMNS)
