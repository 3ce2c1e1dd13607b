"""Delay-text and event-time rules against plain Python statements of them, on random texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tardy.functions.delay import delay_minutes

TOKEN = re.compile(r"([0-9]+(?:[./][0-9]+)*)([^0-9]*)")


def brute_force(text: str | None) -> float | None:
    if text is None:
        return None
    if re.fullmatch(r"[0-9]+", text):
        return float(text)
    values = []
    for match in TOKEN.finditer(text):
        number, tail = match.group(1), match.group(2)
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", number):
            value = float(number)
        elif re.fullmatch(r"[0-9]+/[0-9]+", number):
            top, bottom = number.split("/")
            if float(bottom) == 0:
                return None
            value = float(top) / float(bottom)
        else:
            return None
        values.append(value * 60 if ("h" in tail or "H" in tail) else value)
    if not values:
        return 0.0
    total = 0.0
    for value in values:
        total += value
    return total / len(values) if ("-" in text or "/" in text) else total


def test_random_texts_match_brute_force(spark):
    rng = random.Random(2024)
    pieces = ["0", "1", "2", "5", "15", "30", "45", ".", "/", "-", " ", "h", "H", "hr", "min",
              "Min", "MINS", "est", ":", "x", "٣", "00", "1/2", "1.5"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 7))) for _ in range(3000)]
    texts += ["46-60 Min", "38 MINS", "10-15 min", "1-2 hours", "45min-1hr", ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.v for r in df.select("text", delay_minutes(F.col("text")).alias("v")).collect()}
    for text in texts:
        want = brute_force(text)
        value = got[text]
        if want is None:
            assert value is None, text
        else:
            assert value is not None and abs(value - want) <= 1e-12 * max(1.0, abs(want)), text


def _brute_event_time(text):
    import datetime as dt

    if text is None or not re.fullmatch(
            r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}", text):
        return None
    try:
        base = dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return base + dt.timedelta(milliseconds=int(text[20:23].ljust(3, "0")))


def test_random_event_times_match_brute_force(spark):
    from tardy.functions.timefn import parse_event_time

    rng = random.Random(7)
    texts = []
    for _ in range(2000):
        stamp = (f"{rng.randint(1990, 2030):04d}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}"
                 f"{rng.choice('TT T')}{rng.randint(0, 24):02d}:{rng.randint(0, 60):02d}:"
                 f"{rng.randint(0, 60):02d}")
        fraction = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 7)))
        texts.append(stamp + (("." + fraction) if fraction or rng.random() < 0.5 else ""))
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.ts for r in df.select("text", parse_event_time("text").alias("ts")).collect()}
    for text in texts:
        assert got[text] == _brute_event_time(text), text
