"""Raw throughput logs and polls.

A log body is an optional JSON header object followed by JSON arrays written
back to back: a samples array ``[{"id": ..., "value": "..."}, ...]`` and then a
one-string time array ``["<epoch seconds>"]``.  Where each log is one row, all of
its parsing is done with array expressions inside that row.  Log files are read in
byte ranges instead, with one row per poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.sources.text_ranges import numbered, read_ranges

# Numbers written as text in throughput logs and polls.
METRIC_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
MISSING_NAME = "missing"
# Where a poll ends and the next array begins.
POLL_END = '"]['


def metric_number(text: Column) -> Column:
    """Double value of number text, or null when it does not read as a finite decimal."""
    value = text.try_cast("double")
    return F.when(text.rlike(METRIC_NUMBER) & (F.abs(value) < F.lit(float("inf"))), value)


def poll_time(text: Column) -> Column:
    """Epoch seconds from time text: trimmed, with a decimal comma read as a point."""
    return metric_number(F.translate(F.trim(text), ",", "."))


def _header_end(body: Column) -> Column:
    return F.locate("}[", body)  # 1-based position of the header's closing brace, 0 if none


def log_name(body: Column) -> Column:
    """Operator name from the JSON header, or ``missing``."""
    end = _header_end(body)
    header = F.try_parse_json(F.when(end > 0, body.substr(F.lit(1), end)))
    name = F.try_variant_get(header, "$.name", "variant")
    is_object = F.schema_of_variant(header).startswith("OBJECT")
    is_text = F.schema_of_variant(name) == "STRING"
    return F.coalesce(F.when(is_object & is_text, F.try_variant_get(header, "$.name", "string")),
                      F.lit(MISSING_NAME))


def _split_arrays(body: Column) -> Column:
    """The text after the header, cut at every ``][``."""
    end = _header_end(body)
    rest = F.when(end > 0, body.substr(end + 1, F.length(body))).otherwise(body)
    return F.split(rest, r"\]\[", -1)


def _pieces(pieces: Column) -> Column:
    """Each cut piece as JSON array text, with its JSON kind.

    ``pieces`` must be a plain column reference: it is used inside the lambda,
    where an expression would be re-evaluated for every element.
    """
    last = F.size(pieces) - 1
    texts = F.transform(pieces, lambda p, i: F.concat(
        F.when(i > 0, F.lit("[")).otherwise(F.lit("")), p,
        F.when(i < last, F.lit("]")).otherwise(F.lit(""))))
    return F.transform(texts, lambda t: F.struct(
        t.alias("text"),
        F.coalesce(F.schema_of_variant(F.try_parse_json(t)), F.lit("")).alias("kind")))


def _polls(kinds: Column) -> Column:
    """Array of ``struct(seq, samples, time)``: each samples array followed by a time.

    ``kinds`` must be a plain column reference (not an expression), because it
    is looked up by index inside the lambda.
    """
    last = F.size(kinds) - 1

    def is_samples(k: Column) -> Column:
        return k["kind"].startswith("ARRAY<OBJECT") | (
            (k["kind"] == "ARRAY<VOID>") & (F.json_array_length(k["text"]) == 0))

    def is_time(k: Column) -> Column:
        return (k["kind"] == "ARRAY<STRING>") & (F.json_array_length(k["text"]) == 1)

    starts = F.filter(F.sequence(F.lit(0), F.greatest(last - 1, F.lit(0))),
                      lambda i: (i < last) & is_samples(F.get(kinds, i)) & is_time(F.get(kinds, i + 1)))
    return F.transform(starts, lambda i, k: F.struct(
        k.cast("int").alias("seq"),
        F.get(kinds, i)["text"].alias("samples"),
        F.get(kinds, i + 1)["text"].alias("time")))


def sample_points(samples_text: Column) -> Column:
    """Array of ``struct(metric_id, value)`` for samples with a text id and a numeric value."""
    items = F.try_variant_get(F.try_parse_json(samples_text), "$", "array<variant>")
    pairs = F.transform(items, lambda x: F.struct(
        F.when(F.schema_of_variant(F.try_variant_get(x, "$.id", "variant")) == "STRING",
               F.try_variant_get(x, "$.id", "string")).alias("metric_id"),
        metric_number(F.try_variant_get(x, "$.value", "string")).alias("value")))
    return F.filter(pairs, lambda p: p["metric_id"].isNotNull() & p["value"].isNotNull())


def log_headers(logs: DataFrame) -> DataFrame:
    """``log_id, file_name, name`` for each log."""
    return logs.select("log_id", "file_name", log_name(F.col("body")).alias("name"))


def _polls_in(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys, p``: the polls in each row's ``_cut`` pieces; ``p.seq`` counts them from 0."""
    pieces = texts.select(*keys, _pieces(F.col("_cut")).alias("_kinds"))
    return (pieces.select(*keys, F.explode_outer(_polls(F.col("_kinds"))).alias("p"))
            .filter(F.col("p").isNotNull()))


def _points_of(polls: DataFrame, *keys: str) -> DataFrame:
    """``keys, metric_id, ts_s, value``: one row per complete sample of a poll."""
    timed = polls.select(*keys, F.get(F.from_json(F.col("p.time"), "array<string>"), 0).alias("time_text"),
                         F.col("p.samples").alias("samples"))
    points = timed.select(*keys, poll_time(F.col("time_text")).alias("ts_s"),
                          F.explode_outer(sample_points(F.col("samples"))).alias("s"))
    return points.filter(F.col("ts_s").isNotNull() & F.col("s").isNotNull()).select(
        *keys, F.col("s.metric_id").alias("metric_id"), "ts_s", F.col("s.value").alias("value"))


def log_points(logs: DataFrame) -> DataFrame:
    """``log_id, name, seq, metric_id, ts_s, value``: one row per complete sample."""
    cut = logs.select("log_id", log_name(F.col("body")).alias("name"),
                      _split_arrays(F.col("body")).alias("_cut"))
    polls = _polls_in(cut, "log_id", "name").withColumn("seq", F.col("p.seq"))
    return _points_of(polls, "log_id", "name", "seq")


def log_file_points(spark: SparkSession, path: str) -> DataFrame:
    """``file, name, seq, metric_id, ts_s, value``: the points of the log files at ``path``.

    A poll's time array is the only one that ends in ``"]``, so files are cut behind it and many
    tasks read one log; only a poll has to fit in memory. Otherwise as :func:`log_points`.
    """
    parts = numbered(read_ranges(spark, path, POLL_END), "part_no", total="parts")
    first, last = F.col("part_no") == 0, F.col("part_no") + 1 == F.col("parts")
    # The separator took the end of the time array and the start of the next array.
    text = F.concat(F.when(first, "").otherwise("["), "text", F.when(last, "").otherwise('"]'))
    parts = parts.select("file", "block", "at", first.alias("first"), text.alias("text"))
    cut = F.when(F.col("first"), _split_arrays(F.col("text"))).otherwise(
        F.split("text", r"\]\[", -1))
    polls = _polls_in(parts.select("file", "block", "at", cut.alias("_cut")), "file", "block", "at")
    names = parts.filter("first").select("file", log_name(F.col("text")).alias("name"))
    return (_points_of(numbered(polls, "seq"), "file", "seq").join(names, "file")
            .select("file", "name", F.col("seq").cast("int").alias("seq"), "metric_id", "ts_s", "value"))


def log_file_headers(spark: SparkSession, path: str) -> DataFrame:
    """``file, file_name, name`` for each log file at ``path``, those without text included."""
    starts = read_ranges(spark, path, POLL_END).where("block = 0").groupBy("file").agg(
        F.min_by("text", "at").alias("text"))
    # Only the files' names are read here, not their content.
    file_name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    files = spark.read.format("binaryFile").load(path).select(
        F.col("_metadata.file_path").alias("file"), file_name.alias("file_name"))
    return files.join(starts, "file", "left").select(
        "file", "file_name", F.coalesce(log_name(F.col("text")), F.lit(MISSING_NAME)).alias("name"))


def poll_points(polls: DataFrame) -> DataFrame:
    """``poll_id, sample_no, source, metric_id, ts_s, value`` from polls already split into rows.

    ``sample_no`` is the sample's place in its poll.  Repeated deliveries of a poll carry the same
    ``poll_id`` and count once.
    """
    unique = polls.dropDuplicates(["poll_id"])
    points = unique.select("poll_id", "source", poll_time(F.col("polled_at")).alias("ts_s"),
                           F.posexplode("samples").alias("sample_no", "s"))
    return points.select(
        "poll_id", "sample_no", "source", F.col("s.id").alias("metric_id"), "ts_s",
        metric_number(F.col("s.value")).alias("value"),
    ).filter(F.col("ts_s").isNotNull() & F.col("metric_id").isNotNull() & F.col("value").isNotNull())
