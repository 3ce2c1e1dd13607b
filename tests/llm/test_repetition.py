"""Periodic runs against trying every period, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tardy.llm import repetition

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def runs_of(words, min_words=12):
    """Every maximal stretch that repeats with some period, with its smallest one."""
    best = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, 2 * period):
                best.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in best.items())


def looping_text(dice: random.Random) -> list[str]:
    words = [dice.choice(["a", "b", "é", "B"][:dice.randint(1, 4)]) for _ in range(dice.randint(1, 70))]
    start = dice.randrange(len(words))
    period = 1 + (len(words) - start) // dice.randint(2, 8)
    if dice.random() < 0.6:
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_runs_match_trying_every_period(min_words):
    dice = random.Random(6)
    for _ in range(1500):
        words = looping_text(dice)
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
        found = repetition.find_runs(np.array([numbers[w] for w in words]), min_words)
        assert found == runs_of(words, min_words), words


def test_report_of_odd_texts(spark):
    dice = random.Random(7)
    rows = [(i, " \n".join(looping_text(dice)), "x", None) for i in range(200)]
    rows += [(1000, None, None, None), (1001, "", None, None), (None, "\t ", None, None),
             (1002, "long " * 200_000, None, None), (3, "tick tock " * 9 + "tick", None, None), rows[0]]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, repetition.run_report(frame).collect()), key=str)
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().decode().split()
        runs = runs_of(words) if len(words) < 1000 else [(0, len(words), 1)]
        drop = {i for start, length, period in runs for i in range(start + period, start + length)}
        first = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        texts = ("".join(f"{a},{b},{c}\n" for a, b, c in runs),
                 " ".join(w for i, w in enumerate(words) if i not in drop))
        expected.append((doc_id, len(runs), *(first or (None,) * 3),
                         first and 1000 * first[1] // first[2],
                         *[hashlib.sha256(t.encode()).hexdigest() for t in texts]))
    assert found == sorted(expected, key=str)


def test_no_texts(spark):
    assert repetition.periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
