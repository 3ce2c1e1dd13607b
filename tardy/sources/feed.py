"""Space-separated feed lines: decoding and encoding.

Delay lines are ``<epoch ms> <area> <minutes>`` and reason lines
``<epoch ms> <reason>``.  A line is split at every single white-space
character, so doubled blanks leave empty fields; fields beyond those a stream
needs are ignored.  Both streams are decoded in one pass over the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions.numbers import parse_decimal
from tardy.functions.timefn import epoch_millis, from_epoch_millis

DELAY, REASON = "delay", "reason"


def decode_feed_lines(lines: DataFrame) -> DataFrame:
    """Decode every line of both streams and flag the ones that read.

    Returns ``line_id, stream, batch_no, line, occurred_on, label, delay_min,
    valid``; ``label`` is the area for delay lines and the reason otherwise.
    """
    fields = F.split(F.col("line"), r"\s", -1)
    stamp = F.get(fields, 0)
    label = F.get(fields, 1)
    minutes = parse_decimal(F.get(fields, 2))
    ms = F.when(stamp.rlike(r"^-?[0-9]+$"), stamp.try_cast("long"))
    occurred = from_epoch_millis(ms)
    is_delay = F.col("stream") == DELAY
    valid = (occurred.isNotNull() & label.isNotNull() & (label != "")
             & (is_delay & minutes.isNotNull() | (F.col("stream") == REASON)))
    return lines.select(
        "line_id", "stream", "batch_no", "line",
        occurred.alias("occurred_on"), label.alias("label"),
        F.when(is_delay, minutes).alias("delay_min"),
        F.coalesce(valid, F.lit(False)).alias("valid"))


def decode_delay_lines(lines: DataFrame) -> DataFrame:
    """Typed delay events ``line_id, batch_no, occurred_on, boro, delay_min``."""
    decoded = decode_feed_lines(lines.filter(F.col("stream") == DELAY))
    return decoded.filter("valid").select(
        "line_id", "batch_no", "occurred_on", F.col("label").alias("boro"), "delay_min")


def decode_reason_lines(lines: DataFrame) -> DataFrame:
    """Typed reason events ``line_id, batch_no, occurred_on, reason``."""
    decoded = decode_feed_lines(lines.filter(F.col("stream") == REASON))
    return decoded.filter("valid").select(
        "line_id", "batch_no", "occurred_on", F.col("label").alias("reason"))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines their stream's decoder rejects (blank lines included)."""
    return decode_feed_lines(lines).filter(~F.col("valid")).select(
        "line_id", "stream", "batch_no", "line")


def encode_line(occurred_on: Column | str, *values: Column | str) -> Column:
    """Feed line for an event: epoch milliseconds, then the values, blank-separated.

    Values are written as their string form; pass doubles through
    :func:`tardy.functions.numbers.plain_decimal_text` so that they stay plain
    decimals the decoder reads back to the same value.
    """
    parts = [epoch_millis(occurred_on).cast("string")]
    parts += [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.concat_ws(" ", *parts)
