"""The incoming feed kept as files by stream and event day, few and of limited size.

An archive folder holds ``data``, where files are only ever added, and ``log``, one small file for each
change: the data files that it adds and those that they replace. A change becomes visible with its log
file, as a whole. Readers list the log once, so that they see a merge completely or not at all, and a
micro-batch that a restarted stream repeats is recognised by its number in the log. Files that a merge
replaced stay in place for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tardy.operators.joins import join_small
from tardy.session import checkpoint_root
from tardy.sources.feed import decode_feed_lines
from tardy.streaming.jobs import LINE_SCHEMA, job_checkpoint

MAX_BYTES = 1 << 30
MERGE_EVERY = 50
# Parts are cut by line and come out unequal; this share of the size limit leaves room for that.
FILL = 0.8
GROUP = ["stream", "event_day"]
FILE_SCHEMA = "line_id bigint, batch_no bigint, line string, stream string, event_day date, part int, run string"
LOG_SCHEMA = "source string, batch_id bigint, added boolean, file string, bytes bigint, stream string, event_day date"


def _log(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(f"{archive_dir}/log")


def _record(changes: DataFrame, archive_dir: str) -> None:
    """Publish changes in one file, which appears as a whole."""
    changes.select(*[c.split()[0] for c in LOG_SCHEMA.split(", ")]).coalesce(1).write.mode("append").parquet(
        f"{archive_dir}/log")


def _add_files(lines: DataFrame, archive_dir: str, source: str | None = None,
               batch_id: int | None = None) -> DataFrame:
    """Write lines with ``part`` to new files, one per stream, day and part; returns their log rows."""
    run = uuid.uuid4().hex
    # With a given number, small partitions are not joined into one task that writes all files in turn.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (lines.repartition(tasks, *GROUP, "part").write.partitionBy(*GROUP, "part")
     .parquet(f"{archive_dir}/data/run={run}"))
    written = (lines.sparkSession.read.schema(FILE_SCHEMA).option("basePath", f"{archive_dir}/data")
               .parquet(f"{archive_dir}/data/run={run}"))
    return written.select(
        F.lit(source).cast("string").alias("source"), F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(True).alias("added"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("bytes"), *GROUP).distinct()


def _parts(max_bytes: int) -> Column:
    """Files for ``size`` bytes: one if they fit, else enough to stay within the limit."""
    return F.when(F.col("size") <= max_bytes, 1).otherwise(F.ceil(F.col("size") / (max_bytes * FILL)))


def _in_parts(lines: DataFrame, sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Deal the lines of each stream and day out to as many parts as their ``size`` needs."""
    key = F.struct(*GROUP).alias("group")  # as one struct, null days compare as equal
    dealt = join_small(lines.select("line_id", "batch_no", "line", *GROUP, key),
                       sizes.select(key, _parts(max_bytes).alias("parts")), ["group"], "inner")
    return dealt.select("line_id", "batch_no", "line", *GROUP,
                        F.pmod(F.xxhash64("line_id", "line"), "parts").cast("int").alias("part"))


def current_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """``file, bytes, stream, event_day`` of the files that hold the archive now."""
    changes = _log(spark, archive_dir).where("file IS NOT NULL")
    return changes.groupBy("file", "bytes", *GROUP).agg(F.bool_and("added").alias("held")).where("held").drop("held")


def _lines_of(spark: SparkSession, archive_dir: str, files: DataFrame) -> DataFrame:
    paths = [r.file for r in files.select("file").toLocalIterator()]
    if not paths:
        return spark.createDataFrame([], f"{FILE_SCHEMA}, file string")
    return (spark.read.schema(FILE_SCHEMA).option("basePath", f"{archive_dir}/data").parquet(*paths)
            .select("*", F.col("_metadata.file_path").alias("file")))


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """``stream, event_day, line_id, batch_no, line, file``: every archived line once.

    Filters on stream and day skip files. The driver gets the list of files, as for any table.
    """
    return _lines_of(spark, archive_dir, current_files(spark, archive_dir)).select(
        *GROUP, "line_id", "batch_no", "line", "file")


def merge_files(spark: SparkSession, archive_dir: str, max_bytes: int = MAX_BYTES) -> None:
    """Merge the small files of each stream and day; one job at a time may do so.

    Files over half the size limit stay as they are, unless all files of the day fit into one.
    A line's bytes are thus written again only until its file is half full.
    """
    day = Window.partitionBy(*GROUP)
    total = F.sum("bytes").over(day)
    small = current_files(spark, archive_dir).withColumn("total", total).where(
        (F.col("total") <= max_bytes) | (F.col("bytes") <= max_bytes / 2))
    small = small.withColumns({"n": F.count("file").over(day), "size": F.sum("bytes").over(day)})
    # Stored, so that lines that arrive meanwhile can't change the choice.
    checkpoint_root(spark)
    small = small.where("n > 1").where(_parts(max_bytes) < F.col("n")).checkpoint()
    if small.isEmpty():
        return
    lines = _in_parts(_lines_of(spark, archive_dir, small), small.select(*GROUP, "size").distinct(), max_bytes)
    added = _add_files(lines, archive_dir)
    replaced = small.select(F.lit(None).cast("string").alias("source"), F.lit(None).cast("bigint").alias("batch_id"),
                            F.lit(False).alias("added"), "file", "bytes", *GROUP)
    _record(added.unionByName(replaced), archive_dir)


def start_archive(spark: SparkSession, source_dir: str, archive_dir: str, checkpoint_dir: str | None = None,
                  max_bytes: int = MAX_BYTES, merge_every: int = MERGE_EVERY,
                  files_per_batch: int = 1000) -> StreamingQuery:
    """Archive all lines of the feed files at ``source_dir`` until none is left unread.

    Lines are kept unchanged, also late, blank and unreadable ones; those without a readable time have
    no event day. Small files are merged every ``merge_every`` micro-batches. Started again with the
    same folders, the job goes on where it stopped.
    """
    checkpoint = job_checkpoint(spark, checkpoint_dir, "archive", source_dir, archive_dir)
    spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.mode("ignore").parquet(f"{archive_dir}/log")

    def keep(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        done = (F.col("source") == checkpoint) & (F.col("batch_id") == batch_id)
        if _log(session, archive_dir).where(done).isEmpty():
            day = F.when(F.col("valid"), F.to_date("occurred_on"))
            lines = decode_feed_lines(batch).withColumn("event_day", day)
            # Plain text is larger than the files will be, so a very large batch stays within the limit.
            sizes = lines.groupBy(*GROUP).agg(F.sum(F.octet_length("line") + 16).alias("size"))
            _record(_add_files(_in_parts(lines, sizes, max_bytes), archive_dir, checkpoint, batch_id), archive_dir)
        if (batch_id + 1) % merge_every == 0:
            merge_files(session, archive_dir, max_bytes)

    feed = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))
    return (feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep)
            .trigger(availableNow=True).start())


def run_archive(spark: SparkSession, source_dir: str, archive_dir: str, max_bytes: int = MAX_BYTES) -> None:
    """Archive the feed files that are new since the last run, then merge small files."""
    start_archive(spark, source_dir, archive_dir, max_bytes=max_bytes).awaitTermination()
    merge_files(spark, archive_dir, max_bytes)


def archived_days(spark: SparkSession, archive_dir: str) -> DataFrame:
    """What the archive holds of each stream and event day, and in how many files."""
    return read_archive(spark, archive_dir).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.length("line")).alias("chars"),
        F.min("batch_no").alias("first_batch"), F.max("batch_no").alias("last_batch"),
        F.count_distinct("file").alias("files"))


def archive_feed(spark: SparkSession, data_dir: str, archive_dir: str | None = None,
                 max_bytes: int = MAX_BYTES) -> DataFrame:
    """Archive the feed table ``event_lines`` as a stream and list the archive's days.

    The archive stays in ``archive_dir``, by default a new folder under the session's checkpoint folder.
    """
    archive_dir = archive_dir or f"{checkpoint_root(spark).rstrip('/')}/archive-{uuid.uuid4().hex}"
    # As a pattern, the path may name a single file as well as a folder.
    run_archive(spark, f"{data_dir.rstrip('/')}/event_lines.parquet*", archive_dir, max_bytes)
    return archived_days(spark, archive_dir)
