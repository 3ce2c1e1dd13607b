"""Sharding along a Hilbert curve, on made-up rows."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tardy.llm import sharding

SCHEMA = "doc_id long, lang string, size double, shard string, place long"


@pytest.mark.parametrize("columns,bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_moves_to_a_neighbouring_cell_at_every_step(spark, columns, bits):
    names = [f"c{i}" for i in range(columns)]
    cells = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=columns)),
                                  ", ".join(f"{n} int" for n in names))
    place = sharding.curve_place([F.col(n) for n in names], bits)
    found = {r["place"]: r[:columns] for r in cells.select(*names, place.alias("place")).collect()}
    assert sorted(found) == list(range(1 << bits * columns))
    for i in range(len(found) - 1):
        assert sum(abs(a - b) for a, b in zip(found[i], found[i + 1])) == 1


@pytest.fixture(scope="module")
def rows(spark):
    dice = random.Random(8)
    made = [(i, dice.choice(["site/a", "site/b", "site/cé", "site/d", None]),
             dice.choice([None, float("nan"), dice.gauss(0, 9)]), "x", i) for i in range(997)]
    return spark.createDataFrame(made + [(5, "site/a", 1.0, "x", 0)] * 500, SCHEMA).repartition(7)


def test_shards_are_even_and_slots_have_no_gaps(rows):
    rows = rows.drop("shard")
    out = sharding.shard_rows(rows, ["lang", "size"], 16)
    assert out.columns == [*rows.columns, "shard", "slot"]
    slots = defaultdict(list)
    for r in out.collect():
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {1497 // 16, 1497 // 16 + 1}
    assert out.drop("shard", "slot").exceptAll(rows).count() == 0


def test_filters_on_either_column_skip_shards(spark):
    cells = spark.range(64 * 64).selectExpr("id % 64 AS x", "id div 64 AS y", "id")
    out = sharding.shard_rows(cells.orderBy(F.hash("id")), ["x", "y"], 16)
    ranges = out.groupBy("shard").agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).collect()
    for at in (1, 3):
        assert all(sum(r[at] <= value <= r[at + 1] for r in ranges) <= 5 for value in range(64))


def test_written_shards_hold_all_rows(spark, rows, scratch):
    sharding.write_shards(rows.drop("shard"), ["size"], f"{scratch}/shards", 3)
    files = spark.read.parquet(f"{scratch}/shards")
    assert files.count() == 1497 and files.select("shard").distinct().count() == 3


def test_few_rows_and_none(spark):
    few = spark.createDataFrame([(1, None, None, None, None)], SCHEMA).drop("shard")
    assert [(r["shard"], r["slot"]) for r in sharding.shard_rows(few, ["lang", "size"]).collect()] == [(0, 0)]
    assert sharding.shard_rows(few.limit(0), ["lang", "size"]).count() == 0


def test_documents_keep_size_and_checksum(spark, scratch):
    spark.createDataFrame([(1, "é", "fr", "a", 1), (2, None, None, None, None)],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{scratch}/documents.parquet")
    out = {r["doc_id"]: r for r in sharding.document_shards(spark, scratch).collect()}
    assert out[1][1:4] == (3, zlib.crc32("é".encode()), "rows") and out[2][1:4] == (1, 0, "rows")
