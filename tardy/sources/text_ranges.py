"""Text files read in byte ranges by many tasks, with every record's place in its file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_ranges(spark: SparkSession, path: str, separator: str = "\n") -> DataFrame:
    """``file, block, at, text``: what lies between separators in the files at ``path``.

    Files are cut every ``spark.sql.files.maxPartitionBytes``; the task whose range holds a
    record's first byte reads all of it. ``block`` is the start of that range in the file, ``at``
    orders the records of a range.
    """
    rows = spark.read.text(path, lineSep=separator)
    return rows.select(F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("at"), F.col("value").alias("text"))


def numbered(rows: DataFrame, name: str, total: str | None = None) -> DataFrame:
    """Add the rows' numbers from 0 in their files, in order of ``block`` and ``at``.

    A column ``total``, if named, gets the number of the file's rows.

    Rows are counted within each range and the counts added up over the ranges of a file, so no
    task puts a whole file in order.
    """
    in_range = Window.partitionBy("file", "block").orderBy("at")
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("file", "block").count().select(
        "file", "block", F.coalesce(F.sum("count").over(in_file), F.lit(0)).alias("before"),
        *([F.sum("count").over(Window.partitionBy("file")).alias(total)] if total else []))
    return (rows.withColumn(name, F.row_number().over(in_range) - 1).join(before, ["file", "block"])
            .withColumn(name, F.col(name) + F.col("before")).drop("before"))
