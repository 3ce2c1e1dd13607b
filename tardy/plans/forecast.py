"""How late a bus will be, learnt from earlier reports."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.labels import normalize_label
from tardy.operators.cleaning import tag_delay_rows
from tardy.plans.profiles import latest_versions
from tardy.session import checkpoint_root
from tardy.sources.tables import INCIDENT_COLUMNS, read_table

CUTOFF = "2020-09-01 00:00:00"
TEXT_FIELDS = ["reason", "boro", "run_type", "operator_name", "breakdown_or_late", "age_group", "route_no"]
HASHED_FEATURES = 4096
MAX_LOG_MINUTES = 20


def forecast_rows(reports: DataFrame) -> DataFrame:
    """Cleaned reports with the fields that are known before the delay is over; null counts as ''."""
    kept = tag_delay_rows(reports).where("reject_reason IS NULL")
    time = F.col("event_time")
    return kept.select(
        "report_id", time.alias("occurred_on"), normalize_label("boro").alias("area"), "delay_min",
        *[F.coalesce(c, F.lit("")).alias(c) for c in TEXT_FIELDS],
        F.hour(time).cast("string").alias("hour"), F.dayofweek(time).cast("string").alias("weekday"),
        F.month(time).cast("string").alias("month"), F.log1p("delay_min").alias("log_min"))


def train_forecast(rows: DataFrame) -> PipelineModel:
    """Linear regression of the delay's logarithm on hashed fields, shifted to the median.

    Hashing gives unseen values a prediction too. Long delays weigh little on a logarithmic scale, and
    the shift makes half of the learning reports' delays shorter than predicted.
    """
    fields = [*TEXT_FIELDS, "hour", "weekday", "month"]
    model = Pipeline(stages=[
        FeatureHasher(inputCols=fields, outputCol="features", numFeatures=HASHED_FEATURES),
        LinearRegression(labelCol="log_min", regParam=0.01, solver="l-bfgs", standardization=False),
    ]).fit(rows)
    error = F.col("log_min") - F.col("prediction")
    shift = model.transform(rows).agg(F.percentile_approx(error, 0.5)).first()[0]
    minutes = f"greatest(0D, expm1(least(prediction + {shift!r}D, {MAX_LOG_MINUTES}D)))"
    return PipelineModel([*model.stages, SQLTransformer(
        statement=f"SELECT *, {minutes} AS predicted_min FROM __THIS__")])


def delay_forecast(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                   model_dir: str | None = None) -> DataFrame:
    """Predicted and actual minutes of every report from ``cutoff`` on.

    The model learns from all earlier reports and is saved in ``model_dir``, a new folder, by default
    under the session's checkpoint folder. Without earlier reports there are no rows.
    """
    reports = read_table(spark, data_dir, "incident_reports", *INCIDENT_COLUMNS, "last_updated_on",
                         *[c for c in TEXT_FIELDS if c not in INCIDENT_COLUMNS])
    rows = forecast_rows(latest_versions(reports))
    at = F.lit(cutoff).cast("timestamp_ntz")
    learning, later = rows.where(F.col("occurred_on") < at), rows.where(F.col("occurred_on") >= at)
    columns = ["report_id", "occurred_on", F.col("area").alias("boro"), "delay_min"]
    if learning.isEmpty():
        return later.limit(0).select(*columns, F.lit(0.0).alias("predicted_min"))
    model_dir = model_dir or f"{checkpoint_root(spark).rstrip('/')}/delay-forecast-{uuid.uuid4().hex}"
    train_forecast(learning).save(model_dir)
    return PipelineModel.load(model_dir).transform(later).select(*columns, "predicted_min")
