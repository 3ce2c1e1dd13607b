"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tardy.llm.language import with_known_language
from tardy.llm.lines import without_shared_lines
from tardy.llm.near_copies import without_near_copies
from tardy.llm.packing import pack_documents
from tardy.llm.personal_data import without_personal_data
from tardy.session import checkpoint_root
from tardy.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    return with_known_language(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove long lines that five or more documents share from all but one of them."""
    return without_shared_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in texts by the name of its kind."""
    return without_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces, with token ids, in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; results between stages go to the shared folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
