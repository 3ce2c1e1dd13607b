"""Stretches of a text that repeat with a fixed period, such as a looping generator leaves.

Words of a text are suffix starts. Neighbours in suffix order are united by decreasing length of the
prefix they share, as Kruskal's algorithm unites vertices by edge weight. Classes keep their
positions in order, so each union shows which positions become neighbours: two that lie no further
apart than the prefix they share start a run with their distance as its period.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.batches import id_and_text, map_batches

MIN_WORDS = 12
RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
COLUMNS = {"doc_id": "bigint", "n_words": "bigint",
           "runs": "array<struct<start:bigint,length:bigint,period:bigint>>", "collapsed": "string"}
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def repeats_itself(hashes: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """For each text, whether some ``width`` consecutive words may occur in it twice.

    ``hashes`` are those of all texts' words. Equal hashes of different words only add a text.
    """
    n = len(hashes) - width + 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found = np.zeros(len(sizes), bool)
    if n > 0:
        window = owner[:n].astype(np.uint64)
        for i in range(width):
            window = window * MULTIPLIER + hashes[i:i + n]
            window ^= window >> np.uint64(32)
        inside = owner[:n] == owner[width - 1:]
        window, owner = window[inside], owner[:n][inside]
        ordered = np.sort(window)
        found[owner[np.isin(window, ordered[1:][ordered[1:] == ordered[:-1]])]] = True
    return found


def suffix_neighbours(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions next to each other in suffix order and the number of words both start with.

    Ranks of stretches of 1, 2, 4, … words come from ranks of their halves, until all differ.
    """
    n = len(words)
    ranks = [np.append(words + 1, 0).astype(np.int32)]
    while (width := 1 << len(ranks) - 1) < n and ranks[-1].max() < n:
        later = np.zeros(n, np.int64)
        later[:n - width] = ranks[-1][width:n]
        _, rank = np.unique(ranks[-1][:n] * np.int64(n + 1) + later, return_inverse=True)
        ranks.append(np.append(rank + 1, 0).astype(np.int32))
    order = np.argsort(ranks[-1][:n])
    left, right = order[:-1], order[1:]
    a, b, shared = left.copy(), right.copy(), np.zeros(n - 1, np.int64)
    for level in reversed(range(len(ranks))):
        step = (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
        a, b, shared = a + step, b + step, shared + step
    return left, right, shared


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Maximal runs as (start, length, smallest period), by start and then period.

    ``words`` numbers a text's distinct words from 0. A run is at least ``min_words`` long and
    twice its period.
    """
    if len(words) < 2:
        return []
    left, right, shared = suffix_neighbours(words)
    chosen = np.flatnonzero(shared >= (min_words + 1) // 2)
    chosen = chosen[np.argsort(-shared[chosen], kind="stable")]
    leader: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    runs: dict[tuple[int, int], int] = {}

    def leader_of(position: int) -> int:
        while (above := leader.setdefault(position, position)) != position:
            leader[position] = position = leader[above]
        return position

    def start_run(first: int, second: int, length: int) -> None:
        period = second - first
        total = period + length
        if (period <= length and total >= min_words
                and (not first or words[first - 1] != words[second - 1])):
            runs[first, total] = min(period, runs.get((first, total), period))

    for a, b, length in zip(*(x[chosen].tolist() for x in (left, right, shared))):
        a, b = leader_of(a), leader_of(b)
        more, fewer = members.setdefault(a, [a]), members.setdefault(b, [b])
        if len(more) < len(fewer):
            a, b, more, fewer = b, a, fewer, more
        for position in fewer:
            place = bisect_left(more, position)
            if place:
                start_run(more[place - 1], position, length)
            if place < len(more):
                start_run(position, more[place], length)
        for position in fewer:
            insort(more, position)
        leader[b] = a
        del members[b]
    return sorted((start, total, period) for (start, total), period in runs.items())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """One row per input row: ``doc_id, n_words, runs, collapsed``.

    Words are separated by ASCII white space. A run is a stretch of at least ``min_words`` words,
    and of two periods, whose words repeat after ``period`` words and which no neighbouring word
    extends; ``start`` counts words from 0. ``collapsed`` is the text without the words that only
    repeat a run's first period, with one blank between words. Null and empty texts have no words
    and no runs; repeated rows give repeated results; other columns are not read.
    """
    def make():
        def step(batch: pa.RecordBatch) -> dict:
            texts = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            hashes = np.concatenate([np.fromiter(map(hash, words), np.int64, len(words))
                                     for words in texts]).view(np.uint64)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for i in np.flatnonzero(repeats_itself(hashes, sizes, (min_words + 1) // 2)):
                numbers = {word: number for number, word in enumerate(dict.fromkeys(texts[i]))}
                runs[i] = find_runs(np.fromiter(map(numbers.get, texts[i]), np.int64, sizes[i]),
                                    min_words)
                keep = np.ones(sizes[i], bool)
                for start, length, period in runs[i]:
                    keep[start + period:start + length] = False
                texts[i] = [texts[i][j] for j in np.flatnonzero(keep)]
            return {"doc_id": batch.column("doc_id"), "n_words": sizes,
                    "runs": pa.array([[dict(zip(("start", "length", "period"), run)) for run in found]
                                      for found in runs], pa.list_(RUN)),
                    "collapsed": [b" ".join(words).decode() for words in texts]}
        return step

    return map_batches(id_and_text(docs, id_col, text_col), COLUMNS, make)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and hashes of all runs and of what stays."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (periodic_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"),
                    (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.shorter")).alias("period"),
                    F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))

