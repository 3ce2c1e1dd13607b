"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two 64-bit fingerprints that differ in at most three bits meet at a variant: one that differs in at
most two bits from the first and in at most one from the second, half the distance rounded up and
down, where both bits of the pair lie in the same half of the fingerprint. Every fingerprint emits
its variants, those of a value meet in one task, and colliding fingerprints are linked after their
distance is checked. The work for each fingerprint is fixed, however many resemble it.

Variants with two changed bits in one half share the other half, so a fingerprint is shuffled once
for all of them and the task that receives it spells them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.batches import (batch_of, ddl, documents, id_and_text, map_batches, stored,
                               texts_of)
from tardy.llm.components import forest, roots

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
ROWS_PER_TASK = 1_000_000
VARIANT_COLUMNS = {"task": "int", "fingerprint": "bigint", "middle": "bigint", "half": "int"}
BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)
HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000))


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: a bit is set if over half of the shingle hashes have it set."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends, at = [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], SEED)
                       for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:])])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (signed 64-bit) for every row; null and empty texts have 0."""
    def make():
        def step(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch.column("doc_id"),
                    "fingerprint": [simhash(t, shingle_words) for t in texts_of(batch)]}
        return step

    return map_batches(id_and_text(docs, id_col, text_col),
                       {"doc_id": "bigint", "fingerprint": "bigint"}, make)


def emit_variants(distinct: DataFrame, tasks: int) -> DataFrame:
    """Send fingerprints to the tasks of their variants (``task, fingerprint, middle, half``).

    ``middle`` is the fingerprint itself or with one bit changed; ``half`` is the half whose bits
    the receiving task changes further, so the task follows from the other half of ``middle``.
    """
    def make():
        def step(batch: pa.RecordBatch) -> dict:
            own = np.asarray(batch.column("fingerprint")).view(np.uint64)
            values, middles, halves = [], [], []
            for half, other in ((0, 1), (1, 0)):
                changes = np.concatenate([[np.uint64(0)], BIT[(BIT & HALVES[other]) != 0]])
                middles.append((own[:, None] ^ changes).ravel())
                values.append(np.repeat(own, len(changes)))
                halves.append(np.full(len(values[-1]), half, np.int32))
            values, middles, halves = map(np.concatenate, (values, middles, halves))
            fixed = np.where(halves == 0, middles & HALVES[1], middles & HALVES[0])
            fixed = (fixed ^ (fixed >> np.uint64(32)) ^ halves.astype(np.uint64)
                     ) * np.uint64(0x9E3779B97F4A7C15)
            return {"task": ((fixed >> np.uint64(33)) % np.uint64(tasks)).astype(np.int32),
                    "fingerprint": values.view(np.int64), "middle": middles.view(np.int64),
                    "half": halves}
        return step

    return map_batches(distinct, VARIANT_COLUMNS, make)


def meet(own: np.ndarray, middle: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints, at most three bits apart, that share a variant.

    All that differ from a variant in at most one bit, and all that differ in two, are linked to
    the first of the former: as few links as there are members.
    """
    left, right = [own[:0]], [own[:0]]
    for side in (0, 1):
        chosen = half == side
        bits = BIT[(BIT & HALVES[side]) != 0]
        whole = chosen & (own == middle)
        centres = np.unique(own[whole])
        near = np.concatenate([middle[chosen], *(centres ^ bit for bit in bits)])
        source = np.concatenate([own[chosen], *(centres for _ in bits)])
        order = np.argsort(near, kind="stable")
        near, source = near[order], source[order]
        first = np.concatenate([[True], near[1:] != near[:-1]]) if len(near) else np.zeros(0, bool)
        leader = source[first][np.cumsum(first) - 1] if len(near) else source
        left.append(source[leader != source])
        right.append(leader[leader != source])
        variants, leaders = near[first], source[first]
        if not len(variants):
            continue
        # A table of hashed variants rules most lookups out before the search.
        size = np.uint64(64 - max(10, int(len(variants)).bit_length() + 3))
        mix = np.uint64(0xC2B2AE3D27D4EB4F)
        seen = np.zeros(1 << int(np.uint64(64) - size), bool)
        seen[(variants * mix) >> size] = True
        for i, j in combinations(range(len(bits)), 2):
            changed = centres ^ (bits[i] | bits[j])
            hit = np.flatnonzero(seen[(changed * mix) >> size])
            place = np.minimum(np.searchsorted(variants, changed[hit]), len(variants) - 1)
            found = (variants[place] == changed[hit]) & (leaders[place] != centres[hit])
            left.append(centres[hit[found]])
            right.append(leaders[place[found]])
    left, right = np.concatenate(left), np.concatenate(right)
    close = np.bitwise_count(left ^ right) <= MAX_BITS
    return left[close], right[close]


def linked(distinct: DataFrame) -> DataFrame:
    """Links between distinct fingerprints (``high, low``), a spanning forest from each task."""
    tasks = max(1, -(-distinct.count() * 66 // ROWS_PER_TASK),
                int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        own, middle = (table.column(c).to_numpy().view(np.uint64) for c in ("fingerprint", "middle"))
        nodes, root = forest(*(x.view(np.int64) for x in
                               meet(own, middle, table.column("half").to_numpy())))
        yield batch_of({"high": "bigint", "low": "bigint"},
                       {"high": nodes[nodes != root], "low": root[nodes != root]})

    variants = emit_variants(distinct, tasks).repartition(tasks, "task")
    return variants.mapInArrow(run, ddl({"high": "bigint", "low": "bigint"}))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: ``doc_id, fingerprint, component_id``.

    Fingerprints link at three or fewer differing bits; ``component_id`` is the smallest id that
    links reach, the row's own included. Equal texts and repeated rows share a fingerprint. Texts
    without words have fingerprint 0 and link like any other. Rows without an id get the id of
    their component, null if no row of it has one. Other columns are not read.
    """
    marks = stored(fingerprints(docs, id_col, text_col, shingle_words))
    least = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    root = roots(linked(least.select("fingerprint")))
    placed = (least.join(root, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    smallest = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    of_mark = placed.join(smallest, "root").select("fingerprint", "component_id")
    return marks.join(of_mark, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near copies: the one with the smallest id.

    Of rows that repeat an id one stays. Rows without an id cannot be named as copies and stay.
    """
    found = near_copies(docs)
    keep = found.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       docs["doc_id"].cast("bigint").alias("row_id"))
    kept = rows.join(keep, rows["row_id"] == keep["kept_id"], "left_semi")
    once = kept.groupBy("row_id").agg(F.first("row").alias("row")).select("row")
    return once.union(rows.where("row_id IS NULL").select("row")).select("row.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and component of every document."""
    found = near_copies(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
