"""Shards along a Hilbert curve, so that each file covers a small range of several columns at once.

Every sort column is quantised by its own quantiles, the cell numbers become one place on a Hilbert
curve, and the rows are cut into equal runs in curve order. A filter on any of the columns then
skips most files by their minimum and maximum. Only DataFrame functions are used.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.batches import documents, stored

SHARDS = 16
BITS = 5
NUMBER_BYTES = 7
STATE_BITS = 16
# Positions that monotonically_increasing_id leaves for the rows of a partition.
ROW_BITS = 33


def curve_steps(columns: int) -> list[int]:
    """What one bit of every column adds to the place on the curve, and the state it leads to.

    A state is the corner where the curve enters a cube and an axis it turns around. Bit i of
    ``half`` is set in the upper half of column i; index ``state << columns | half`` holds
    ``sub-cube << STATE_BITS | next state``.
    """
    size = 1 << columns

    def turned(value: int, by: int) -> int:
        by %= columns
        return (value << by | value >> (columns - by)) & (size - 1)

    def gray(value: int) -> int:
        return value ^ value >> 1

    number = {gray(i): i for i in range(size)}
    steps = []
    for state in range(size * columns):
        corner, axis = divmod(state, columns)
        for half in range(size):
            cube = number[turned(half ^ corner, -axis - 1)]
            entry = gray((cube - 1) // 2 * 2) if cube else 0
            odd = cube if cube % 2 else max(cube - 1, 0)
            ones = (odd ^ (odd + 1)).bit_length() - 1  # trailing ones: the axis of the next move
            following = (corner ^ turned(entry, axis + 1)) * columns + (axis + ones + 1) % columns
            steps.append(cube << STATE_BITS | following)
    return steps


def curve_place(cells: list[Column], bits: int = BITS) -> Column:
    """Place of a cell on the Hilbert curve through 2**bits cells along each of the columns.

    The fold carries ``place << STATE_BITS | state`` from the highest bit to the lowest.
    """
    n, steps = len(cells), F.lit(curve_steps(len(cells)))

    def descend(reached: Column, level: Column) -> Column:
        half = sum(F.getbit(cell, level).cast("int") * (1 << i) for i, cell in enumerate(cells))
        state = reached.bitwiseAND((1 << STATE_BITS) - 1)
        place = F.shiftleft(F.shiftright(reached, STATE_BITS), STATE_BITS + n)
        return place + steps[(state * (1 << n) + half).cast("int")]

    levels = F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1))
    return F.shiftright(F.aggregate(levels, F.lit(0).cast("bigint"), descend), STATE_BITS)


def as_numbers(rows: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as a number in the same order: of a text, the bytes after what all texts share."""
    texts = [c for c in columns if rows.schema[c].dataType.typeName() == "string"]
    ends = rows.agg(*[f(rows[c]).alias(f"{f.__name__}{i}") for i, c in enumerate(texts)
                      for f in (F.min, F.max)]).first() if texts else ()
    shared = {c: len(os.path.commonprefix([(x or "").encode() for x in ends[2 * i:2 * i + 2]]))
              for i, c in enumerate(texts)}

    def number(name: str) -> Column:
        if name not in shared:
            return rows[name].cast("double")
        start = F.substring(rows[name].cast("binary"), shared[name] + 1, NUMBER_BYTES)
        return F.conv(F.rpad(F.hex(start), 2 * NUMBER_BYTES, "0"), 16, 10).cast("double")

    return [number(c) for c in columns]


def quantised(rows: DataFrame, columns: list[str], bits: int = BITS) -> list[Column]:
    """For each column the number of its 2**bits - 1 quantiles below the value; null counts as 0."""
    numbers = as_numbers(rows, columns)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    quantiles = rows.agg(*[F.percentile_approx(n, shares).alias(f"q{i}")
                           for i, n in enumerate(numbers)]).first()

    def below(number: Column, bounds: list[float] | None) -> Column:
        """A column of nulls has no quantiles."""
        count = F.size(F.filter(F.lit(bounds or [0.0]), lambda bound: bound < number))
        return F.when(number.isNull(), 0).otherwise(count)

    return list(map(below, numbers, quantiles))


def shard_rows(rows: DataFrame, sort_columns: list[str], shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: equal runs along the curve through ``sort_columns``.

    Shards differ by one row at most; slots count from 0 within a shard. Sort columns are numbers
    or texts; null sorts first. Rows with equal values stay in input order and may be split, so a
    value that many rows share never fills one task. An empty table gives no rows.
    """
    place = curve_place(quantised(rows, sort_columns))
    order = ["place", "input_row"]
    placed = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"),
                         place.alias("place"), F.monotonically_increasing_id().alias("input_row"))
    ordered = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order)
                     .select("row", F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", ROW_BITS)
    sizes = ordered.groupBy(part.alias("part")).count().orderBy("part").collect()
    before, total = [], 0
    for part_number, count in sizes:  # one row for each partition
        before.append((part_number, total))
        total += count
    before = ordered.sparkSession.createDataFrame(before, "part long, before long")
    rank = F.col("before") + F.col("at").bitwiseAND((1 << ROW_BITS) - 1)
    ranked = (ordered.withColumn("part", part).join(F.broadcast(before), "part")
              .select("row", rank.alias("rank"), F.lit(total).alias("total"), F.lit(shards).alias("n")))
    return (ranked.withColumn("shard", F.expr("int(rank * n div total)"))
            .select("row.*", "shard",
                    F.expr("rank - (shard * total + n - 1) div n").alias("slot")))


def write_shards(rows: DataFrame, sort_columns: list[str], folder: str, shards: int = SHARDS) -> None:
    """Write ``shard_rows`` as Parquet files in curve order, in one new folder for each shard."""
    (shard_rows(rows, sort_columns, shards).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, by language, source and length."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang", "source", "n_chars")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"), "lang", "source", "n_chars")
    return (shard_rows(rows, ["lang", "source", "n_chars"])
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
