"""Arrow batches in and out of Spark tasks, and small helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.session import checkpoint_root
from tardy.sources.tables import read_table

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
               "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
               "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
BATCH_BYTES = 2_000_000


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns.items())


def batch_of(columns: dict[str, str], values: dict) -> pa.RecordBatch:
    """A batch whose columns follow ``columns`` (name to SQL type) from lists or arrays."""
    arrays = [values[name] if isinstance(values[name], pa.Array)
              else pa.array(values[name], ARROW_TYPES[kind]) for name, kind in columns.items()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def slices_of(batch: pa.RecordBatch, text_at: int | None, struct: str | None = None,
              limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch that hold about ``limit`` bytes of text each.

    ``text_at`` is the text's place among the columns, or among the fields of column ``struct``.
    """
    if text_at is None or not batch.num_rows:
        yield batch
        return
    texts = batch.column(struct).field(text_at) if struct else batch.column(text_at)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    group = np.cumsum(sizes, dtype=np.int64) // limit
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(starts, starts[1:]):
        yield batch.slice(start, stop - start)


def map_batches(df: DataFrame, columns: dict[str, str],
                make: Callable[[], Callable[[pa.RecordBatch], dict]]) -> DataFrame:
    """Turn every batch of ``df`` into a batch of ``columns``.

    ``make`` runs once in each task and returns the function that maps a batch to column values,
    so tables and models are prepared once per task. Where ``df`` has a column ``text``, a batch
    holds about BATCH_BYTES of it, so long texts do not add up in memory.
    """
    text_at = df.columns.index("text") if "text" in df.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for part in slices_of(batch, text_at):
                if part.num_rows:
                    yield batch_of(columns, step(part))

    return df.mapInArrow(run, ddl(columns))


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's texts, with null read as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", *columns)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns an operator reads, under fixed names."""
    return docs.select(docs[id_col].cast("bigint").alias("doc_id"),
                       docs[text_col].cast("string").alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there from now on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def remainder(id_column: str, divisor: int):
    """crc32 of the id as text, modulo ``divisor``; null ids give null."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor


def unpacked(df: DataFrame, columns: list[str], text_col: str, new_text: str) -> DataFrame:
    """Columns of the struct ``row`` with the text replaced; ``n_chars`` follows the new length."""
    def value(name: str):
        if name == text_col:
            return F.col(new_text)
        return F.length(new_text).cast("bigint") if name == "n_chars" else F.col("row")[name]

    return df.select(*[value(name).alias(name) for name in columns])
