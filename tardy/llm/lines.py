"""Removal of lines that many documents share (menus, notices, boilerplate)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.batches import (batch_of, ddl, documents, id_and_text, slices_of, stored,
                               unpacked)

BLANKS = b" \t\n\x0b\x0c\r"
MIN_CHARS = 40
MIN_DOCUMENTS = 5
LINE_COLUMNS = {"doc_id": "bigint", "high": "bigint", "low": "bigint"}


def line_key(line: bytes) -> bytes:
    """The line without blanks at its ends and with A-Z in lower case."""
    return line.strip(BLANKS).lower()


def key_hash(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line's key, or None if the key is shorter than ``min_chars``."""
    key = line_key(line)
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct key of at least ``min_chars`` code points."""
    def run(batches):
        for batch in (part for whole in batches for part in slices_of(whole, 1)):
            owners, hashes = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                    batch.column("text").to_pylist()):
                keys = {key_hash(line, min_chars) for line in (text or "").encode().split(b"\n")}
                keys.discard(None)
                hashes.extend(keys)
                owners.extend([doc_id] * len(keys))
            halves = np.frombuffer(b"".join(hashes), dtype=">i8").astype("int64").reshape(-1, 2)
            yield batch_of(LINE_COLUMNS, {"doc_id": owners, "high": pa.array(halves[:, 0]),
                                          "low": pa.array(halves[:, 1])})

    return docs.mapInArrow(run, ddl(LINE_COLUMNS))


def shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                 min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per document, the hashes of the lines it loses: ``doc_id, drop`` (array of binary).

    The distinct count combines in the map tasks and shuffles on (line, document) first, so a line
    that a third of all documents hold is spread over all tasks; the repeated lines are stored, so
    that the join with them is planned anew and can split such a line too.
    """
    lines = long_lines(docs.where("doc_id IS NOT NULL"), min_chars)
    repeated = stored(lines.groupBy("high", "low")
                      .agg(F.countDistinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
                      .where(F.col("n") >= min_documents).drop("n"))
    lost = lines.join(repeated, ["high", "low"]).where("doc_id <> keeper")
    return (lost.groupBy("doc_id")
            .agg(F.collect_set(F.struct("high", "low")).alias("found"))
            .select(F.col("doc_id").alias("drop_id"), F.col("found.high").alias("high"),
                    F.col("found.low").alias("low")))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every input row as struct ``row`` with ``kept`` text, ``n_lines`` and ``n_dropped``.

    A line's key is the line without blanks at its ends, A-Z lower-cased. Keys of at least
    ``min_chars`` code points that at least ``min_documents`` documents hold lose all their lines
    except in the largest id that holds them; the other lines stay, in order. Rows that repeat an
    id count as one document; rows without an id count for nothing and keep all lines. A null or
    empty text is one empty line. Input columns may have any names: they stay inside ``row``.
    """
    drops = shared_lines(id_and_text(docs, id_col, text_col), min_chars, min_documents)
    rows = docs.select(docs[id_col].cast("bigint").alias("doc_id"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    joined = rows.join(drops, rows["doc_id"] == drops["drop_id"], "left").drop("doc_id", "drop_id")
    text_at = docs.columns.index(text_col)
    row_type = joined.schema["row"].dataType.simpleString()

    def run(batches):
        for batch in (part for whole in batches for part in slices_of(whole, text_at, "row")):
            kept, total, dropped = [], [], []
            for text, high, low in zip(batch.column("row").field(text_at).to_pylist(),
                                       batch.column("high").to_pylist(),
                                       batch.column("low").to_pylist()):
                lines = (text or "").encode().split(b"\n")
                stay = lines
                if high:
                    drop = np.array([high, low], dtype=">i8").T.tobytes()
                    drop = {drop[i:i + 16] for i in range(0, len(drop), 16)}
                    stay = [line for line in lines if key_hash(line, min_chars) not in drop]
                kept.append(b"\n".join(stay).decode())
                total.append(len(lines))
                dropped.append(len(lines) - len(stay))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                 pa.array(dropped, pa.int64())], names=["row", "kept", "n_lines", "n_dropped"])

    return joined.mapInArrow(run, f"row {row_type}, kept string, n_lines bigint, n_dropped bigint")


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with shared lines removed from ``text``; a text left without lines is empty."""
    return unpacked(drop_shared_lines(docs), docs.columns, "text", "kept")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of lines, number dropped and SHA-256 of the text that stays."""
    cleaned = drop_shared_lines(documents(spark, data_dir, "doc_id", "text"))
    return cleaned.select("row.doc_id", "n_lines", "n_dropped",
                          F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
