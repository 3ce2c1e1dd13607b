"""Text scores from a hashed maximum-entropy language model.

A word's probability has three factors: its class given the words before it, its slot within the
class given class and words before, and its share of the slot by corpus counts. The first two are
log-linear in hashed n-gram and skip features. Tasks train on their own documents by gradient
steps and their weights are averaged; scoring runs in sparse numpy batches.

Texts are read once and kept as chunks: word numbers per document and the chunk's distinct words.
"""

from __future__ import annotations

import itertools
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.batches import batch_of, ddl, documents, id_and_text, slices_of, stored, texts_of
from tardy.session import checkpoint_root

CHUNK_BYTES = 32_000_000
CLASSES = SLOTS = 16
CONTEXTS = 4096
CLASS_FEATURES = 4
SLOT_FEATURES = 2
STEP_TOKENS = 16_384
RATE = 0.3
WEIGHT_BLOCKS = 24
END = b""

CHUNK_COLUMNS = {"chunk": "bigint", "doc_ids": "array<bigint>", "held_out": "binary",
                 "sizes": "binary", "tokens": "binary", "hashes": "binary", "cells": "binary",
                 "contexts": "binary", "counts": "binary"}
PART_COLUMNS = {"bucket": "int", "chunk": "bigint", "hashes": "binary", "cells": "binary",
                "counts": "binary"}
COUNT_COLUMNS = {"bucket": "int", "chunk": "bigint", "counts": "binary", "cell_counts": "binary"}
SCORE_COLUMNS = {"doc_id": "bigint", "held_out": "boolean", "n_tokens": "bigint",
                 "n_known": "bigint", "base_score": "double", "score": "double"}


def word_cell(word: bytes) -> int:
    """Class (from the word's end) and slot (from its start) in one byte."""
    return zlib.crc32(word[-2:]) % CLASSES * SLOTS + zlib.crc32(word[:2]) % SLOTS


def read_chunk(doc_ids: list, texts: list[str], held_out: np.ndarray) -> dict:
    """Values of CHUNK_COLUMNS but ``chunk``: lower-case words of the texts, each text with an end."""
    numbers: dict[bytes, int] = defaultdict(itertools.count().__next__)
    tokens, sizes = [], []
    for text in texts:
        words = text.encode().lower().split()
        words.append(END)
        sizes.append(len(words))
        tokens.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
    tokens, vocabulary = np.concatenate(tokens), list(numbers)
    training = tokens[np.repeat(~held_out, sizes)]
    hashes = b"".join([xxhash.xxh64_digest(w) for w in vocabulary])
    return {"doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "held_out": held_out,
            "sizes": np.array(sizes, np.uint32), "tokens": tokens,
            "hashes": np.frombuffer(hashes, np.uint64),
            "cells": np.array([word_cell(w) for w in vocabulary], np.uint8),
            "contexts": np.array([zlib.crc32(w[-3:]) % CONTEXTS for w in vocabulary], np.uint16),
            "counts": np.bincount(training, minlength=len(vocabulary)).astype(np.uint32)}


def as_row(columns: dict[str, str], values: dict) -> pa.RecordBatch:
    """One row; arrays become binary values."""
    return batch_of(columns, {k: v if isinstance(v, pa.Array) else
                              [v.tobytes() if isinstance(v, np.ndarray) else v]
                              for k, v in values.items()})


def stored_chunks(docs: DataFrame, fold: int, folds: int) -> DataFrame:
    """Documents as chunks, written to the shared folder; ids with crc32 % folds = fold held out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, number = [], [], 0, 0
        for batch in itertools.chain((p for b in batches for p in slices_of(b, 1)), [None]):
            if batch is not None:
                ids += batch.column("doc_id").to_pylist()
                texts += texts_of(batch)
                size += batch.column("text").nbytes
            if texts and (batch is None or size >= CHUNK_BYTES):
                held_out = np.array([i is not None and zlib.crc32(str(i).encode()) % folds == fold
                                     for i in ids])
                yield as_row(CHUNK_COLUMNS, read_chunk(ids, texts, held_out)
                             | {"chunk": (TaskContext.get().partitionId() << 32) + number})
                ids, texts, size, number = [], [], 0, number + 1

    path = f"{checkpoint_root(docs.sparkSession)}/chunks-{uuid.uuid4().hex}"
    (id_and_text(docs).mapInArrow(run, ddl(CHUNK_COLUMNS))
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def corpus_counts(chunks: DataFrame) -> tuple[DataFrame, int]:
    """For each chunk, how often its words occur in all training texts, in parts by word hash.

    A part of the words goes to each bucket, whose task adds the counts of equal words and answers
    every chunk. ``cell_counts`` (tokens and distinct words of each cell) stands on one row for
    each bucket. Also returns the number of buckets.
    """
    spark = chunks.sparkSession
    words = chunks.agg(F.sum(F.length("hashes") / 8)).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(words // 5_000_000) + 1)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            hashes, cells = np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["cells"], np.uint8)
            counts = np.frombuffer(row["counts"], np.uint32)
            for bucket, members in enumerate(by_bucket(hashes, buckets)):
                if len(members):
                    yield as_row(PART_COLUMNS, {
                        "bucket": bucket, "chunk": row["chunk"], "hashes": hashes[members],
                        "cells": cells[members], "counts": counts[members]})

    def add(table: pa.Table) -> pa.Table:
        hashes, cells, counts = (
            np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
            for name, kind in (("hashes", np.uint64), ("cells", np.uint8), ("counts", np.uint32)))
        _, first, member = np.unique(hashes, return_index=True, return_inverse=True)
        total = np.bincount(member, counts).astype(np.int64)
        of_cell = np.array([np.bincount(cells[first], total, CLASSES * SLOTS),
                            np.bincount(cells[first], total > 0, CLASSES * SLOTS)], np.int64)
        answers, at, rows = total[member], 0, []
        for bucket, chunk, part in zip(*(table.column(n).to_pylist()
                                         for n in ("bucket", "chunk", "hashes"))):
            rows.append(as_row(COUNT_COLUMNS, {
                "bucket": bucket, "chunk": chunk, "counts": answers[at:at + len(part) // 8],
                "cell_counts": None if at else of_cell}))
            at += len(part) // 8
        return pa.Table.from_batches(rows)

    parts = chunks.select("chunk", "hashes", "cells", "counts").mapInArrow(split, ddl(PART_COLUMNS))
    return stored(parts.groupBy("bucket").applyInArrow(add, ddl(COUNT_COLUMNS))), buckets


def by_bucket(hashes: np.ndarray, buckets: int) -> list[np.ndarray]:
    """For each bucket the places of its hashes, in order."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    return np.split(np.argsort(bucket, kind="stable"),
                    np.cumsum(np.bincount(bucket, minlength=buckets))[:-1])


def zero_weights() -> list[np.ndarray]:
    return [np.zeros((CLASS_FEATURES, CONTEXTS, CLASSES), np.float32),
            np.zeros((SLOT_FEATURES, CLASSES * CONTEXTS // 4, SLOTS), np.float32)]


def features(tokens: np.ndarray, starts: np.ndarray, cells: np.ndarray, contexts: np.ndarray):
    """Targets and feature rows of every token, for the class and for the slot within it.

    Class features: the word before, the two words before as one, and the second and third word
    before on their own; slot features: the class with the word before and with the second before.
    """
    before = []
    context = contexts[tokens].astype(np.int64)
    for back in (1, 2, 3):
        shifted = np.zeros(len(tokens), np.int64)
        shifted[back:] = context[:-back] if back < len(tokens) else 0
        for offset in range(back):
            inside = starts + offset
            shifted[inside[inside < len(tokens)]] = 0
        before.append(shifted)
    cell = cells[tokens].astype(np.int64)
    kind, slot = cell // SLOTS, cell % SLOTS
    one, two, three = before
    return ((kind, [one, (one * 31 + two * 7 + 1) % CONTEXTS, two, three]),
            (slot, [kind * (CONTEXTS // 4) + one % (CONTEXTS // 4),
                    kind * (CONTEXTS // 4) + two % (CONTEXTS // 4)]))


def log_softmax(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    logits = weights[0][rows[0]]
    for table, row in zip(weights[1:], rows[1:]):
        logits += table[row]
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def ascend(weights: np.ndarray, squares: np.ndarray, target: np.ndarray,
           rows: list[np.ndarray]) -> None:
    """One gradient step: observed minus expected outcomes of each feature, scaled by its history."""
    gradient = -np.exp(log_softmax(weights, rows))
    gradient[np.arange(len(target)), target] += 1
    width = weights.shape[2]
    for table, square, row in zip(weights, squares, rows):
        place = (row[:, None] * width + np.arange(width)).ravel()
        total = np.bincount(place, gradient.ravel(), table.size).reshape(table.shape)
        square += total * total
        table += RATE * total / np.sqrt(square + 1e-8)


def document_starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes, dtype=np.int64) - sizes


def train(chunks: DataFrame, rounds: int = 1) -> list[np.ndarray]:
    """Weights averaged over tasks by their number of training tokens, after each round."""
    weights = zero_weights()
    columns = {"block": "int", "salt": "int", "n": "double", "weights": "binary"}
    for _ in range(rounds):
        shared = chunks.sparkSession.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = [w.copy() for w in shared.value], 0
            squares = [np.zeros_like(w) for w in own]
            for row in rows_of(batches):
                sizes = np.frombuffer(row["sizes"], np.uint32)
                learned = np.repeat(~np.frombuffer(row["held_out"], bool), sizes)
                parts = features(np.frombuffer(row["tokens"], np.uint32), document_starts(sizes),
                                 np.frombuffer(row["cells"], np.uint8),
                                 np.frombuffer(row["contexts"], np.uint16))
                places = np.flatnonzero(learned)
                for start in range(0, len(places), STEP_TOKENS):
                    chosen = places[start:start + STEP_TOKENS]
                    for table, square, (target, rows) in zip(own, squares, parts):
                        ascend(table, square, target[chosen], [r[chosen] for r in rows])
                seen += len(places)
            if seen:
                flat = np.concatenate([w.ravel() for w in own])
                salt = TaskContext.get().partitionId() % 64
                for block, part in enumerate(np.split(flat, WEIGHT_BLOCKS)):
                    yield as_row(columns, {"block": block, "salt": salt, "n": float(seen),
                                           "weights": part * np.float32(1)})

        def average(table: pa.Table) -> pa.Table:
            n = table.column("n").to_numpy()
            total = sum(w * np.frombuffer(v, np.float32).astype(float)
                        for w, v in zip(n, table.column("weights").to_pylist()))
            return pa.Table.from_batches([as_row(columns, {
                "block": table.column("block")[0].as_py(), "salt": 0, "n": float(n.sum()),
                "weights": (total / n.sum()).astype(np.float32)})])

        averaged = (chunks.select("sizes", "held_out", "tokens", "cells", "contexts")
                    .mapInArrow(run, ddl(columns))
                    .groupBy("block", "salt").applyInArrow(average, ddl(columns))
                    .groupBy("block").applyInArrow(average, ddl(columns)).collect())
        if averaged:
            flat = np.concatenate([np.frombuffer(r["weights"], np.float32)
                                   for r in sorted(averaged, key=lambda r: r["block"])])
            first, second = np.split(flat, [weights[0].size])
            weights = [first.reshape(weights[0].shape), second.reshape(weights[1].shape)]
    return weights


def score_documents(docs: DataFrame, fold: int = 2, folds: int = 7) -> DataFrame:
    """Score all texts with what the texts that are not held out teach.

    One row per input row: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are lower-cased words (A-Z only) and one end for each text, so a null or empty
    text has one. ``base_score`` is the sum of log10((c + 1) / (N + V + 1)) with the corpus counts
    of training tokens, ``score`` the log10 probability by the model. Rows without an id are
    training rows. Without training texts all words are unknown and both scores follow the same
    formulas with empty counts.
    """
    chunks = stored_chunks(docs, fold, folds)
    counts, buckets = corpus_counts(chunks)
    cells = np.zeros((2, CLASSES * SLOTS), np.int64)
    for row in counts.where("cell_counts IS NOT NULL").select("cell_counts").toLocalIterator():
        cells += np.frombuffer(row[0], np.int64).reshape(cells.shape)
    train_tokens, distinct = (int(x) for x in cells.sum(axis=1))
    weights = docs.sparkSession.sparkContext.broadcast(train(chunks))
    of_cell = np.log10(cells.sum(axis=0) + 1.0)

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = next(rows_of(iter(chunk.to_batches())))
        sizes, tokens = (np.frombuffer(row[c], np.uint32) for c in ("sizes", "tokens"))
        hashes, starts = np.frombuffer(row["hashes"], np.uint64), document_starts(sizes)
        cell = np.frombuffer(row["cells"], np.uint8)
        count, places = np.zeros(len(hashes), np.int64), by_bucket(hashes, buckets)
        for bucket, part in zip(answers.column("bucket").to_pylist(),
                                answers.column("counts").to_pylist()):
            count[places[bucket]] = np.frombuffer(part, np.int64)
        log_count = np.log10(count + 1.0)
        model = (log_count - of_cell[cell])[tokens]
        parts = features(tokens, starts, cell, np.frombuffer(row["contexts"], np.uint16))
        for table, (target, rows) in zip(weights.value, parts):
            for start in range(0, len(tokens), STEP_TOKENS):
                step = slice(start, start + STEP_TOKENS)
                found = log_softmax(table, [r[step] for r in rows])
                model[step] += found[np.arange(len(found)), target[step]] / np.log(10)
        return pa.Table.from_batches([batch_of(SCORE_COLUMNS, {
            "doc_id": row["doc_ids"], "held_out": np.frombuffer(row["held_out"], bool),
            "n_tokens": sizes.astype(np.int64),
            "n_known": np.add.reduceat((count > 0)[tokens].astype(np.int64), starts),
            "base_score": (np.add.reduceat(log_count[tokens], starts)
                           - sizes * np.log10(train_tokens + distinct + 1.0)),
            "score": np.add.reduceat(model, starts)})])

    scored = (chunks.drop("counts").groupBy("chunk")
              .cogroup(counts.select("chunk", "bucket", "counts").groupBy("chunk"))
              .applyInArrow(score, ddl(SCORE_COLUMNS)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(train_tokens).cast("bigint").alias("train_tokens"), "base_score",
                         "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document by a model of those that are not held out."""
    return score_documents(documents(spark, data_dir))
