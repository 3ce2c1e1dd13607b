"""Exact top-k search by inner product with dual-tree pruning.

Rows and queries are dealt into cells around pivots, the top level of one tree. Each group of
queries first searches its most promising cell; cells whose pivot and covering radius rule out a
score above the worst k-th score found there are dropped before any vector is sent. What is left
meets in blocks of bounded size: a block indexes its queries and rows in one cover tree, follows
pairs of nodes from the most promising on, and drops them by the same bound.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.llm.batches import batch_of, ddl, map_batches, stored
from tardy.sources.tables import read_table

NEIGHBOURS = 10
ROWS_PER_BLOCK = 10_000
QUERIES_PER_BLOCK = 2_000
MAX_PIVOTS = 1_024
LEAF_POINTS = 128
CHILDREN = 16
EXACT = 2.0 ** 53
FOUND = {"query_row": "bigint", "query_id": "bigint", "vec_id": "bigint", "row": "bigint",
         "score": "bigint"}


@dataclass
class Node:
    """Points within ``radius`` of ``centre``; ``queries`` and ``rows`` index the block's arrays."""

    centre: np.ndarray
    norm: float
    radius: float
    queries: np.ndarray
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, members: np.ndarray, n_queries: int) -> Node:
    """Tree over ``points[members]``; the first ``n_queries`` points of the block are queries.

    Child centres are points picked farthest-first until all points lie within half the radius or
    CHILDREN centres are set; points go to the nearest centre and radii are measured.
    """
    centre = points[members[0]]
    distance = np.linalg.norm(points[members] - centre, axis=1)
    node = Node(centre, float(np.linalg.norm(centre)), float(distance.max()),
                members[members < n_queries], members[members >= n_queries] - n_queries)
    if len(members) > LEAF_POINTS and node.radius > 0:
        nearest, scale = np.zeros(len(members), int), node.radius / 2
        for number in range(1, CHILDREN):
            if distance.max() <= scale:
                break
            new = np.linalg.norm(points[members] - points[members[distance.argmax()]], axis=1)
            nearest[new < distance] = number
            distance = np.minimum(distance, new)
        node.children = [cover_tree(points, members[nearest == number], n_queries)
                         for number in np.unique(nearest)]
    return node


class BlockSearch:
    """Best ``k`` rows for every query of one block."""

    def __init__(self, queries: pa.Table, rows: pa.Table, k: int):
        self.query_row, self.query_id, query_vectors = columns_of(queries)
        self.row, self.vec_id, row_vectors = columns_of(rows)
        width = max(query_vectors.shape[1], row_vectors.shape[1])
        self.q, self.d = (np.pad(v, ((0, 0), (0, width - v.shape[1])))
                          for v in (query_vectors, row_vectors))
        self.k = k
        n = len(self.q)
        points = np.concatenate([self.q, self.d])
        with np.errstate(over="ignore"):
            largest = np.abs(self.q).max(initial=0) * np.abs(self.d).max(initial=0) * width
            self.slack = 1 + 1e-9 * np.abs(points).max(initial=0) ** 2 * width
        if largest >= EXACT:  # then doubles do not hold sums of products exactly
            self.q, self.d = whole_numbers(self.q), whole_numbers(self.d)
        self.best = [np.zeros((n, 0), t) for t in (self.q.dtype, np.int64, np.int64)]
        self.worst = queries.column("least").to_numpy().astype(self.q.dtype)
        root = cover_tree(points, np.arange(len(points)), n)
        self.follow(root, root)

    def bound(self, a: Node, b: Node) -> float:
        return (float(a.centre @ b.centre) + a.radius * b.norm + b.radius * a.norm
                + a.radius * b.radius + self.slack)

    def follow(self, a: Node, b: Node) -> None:
        """Score the queries of ``a`` against the rows of ``b`` unless none can get in."""
        if not len(a.queries) or not len(b.rows) or self.bound(a, b) < self.worst[a.queries].min():
            return
        if a.children and len(a.queries) > LEAF_POINTS:
            for child in a.children:
                self.follow(child, b)
            return
        if b.children:
            for child in sorted(b.children, key=lambda c: -self.bound(a, c)):
                self.follow(a, child)
            return
        for start in range(0, len(b.rows), 4096):
            self.score(a.queries, b.rows[start:start + 4096])

    def score(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = self.q[queries] @ self.d[rows].T
        if scores.dtype == object:
            scores = np.clip(scores, -2**63, 2**63 - 1)
        own = self.query_row[queries][:, None] == self.row[rows]
        hopeful = ((scores >= self.worst[queries][:, None]) & ~own).any(axis=0)
        rows, scores, own = rows[hopeful], scores[:, hopeful], own[:, hopeful]
        if not len(rows):
            return
        if self.best[0].shape[1] < self.k:
            more = self.k - self.best[0].shape[1]
            self.best = [np.pad(b, ((0, 0), (0, more)), constant_values=-1) for b in self.best]
        shape = scores.shape
        parts = [(self.best[0][queries], scores),
                 (self.best[1][queries], np.broadcast_to(self.vec_id[rows], shape)),
                 (self.best[2][queries], np.where(own, -1, self.row[rows]))]
        score, vec_id, row = (np.concatenate(p, axis=1) for p in parts)
        level = score if score.dtype == float else np.unique(score, return_inverse=True)[1]
        order = np.lexsort((row, vec_id, -level.reshape(score.shape), row < 0),
                           axis=1)[:, :self.k]
        kept = [np.take_along_axis(x, order, axis=1) for x in (score, vec_id, row)]
        for best, new in zip(self.best, kept):
            best[queries] = new
        full = kept[2][:, -1] >= 0
        self.worst[queries[full]] = np.maximum(self.worst[queries[full]], kept[0][full, -1])

    def result(self) -> pa.Table:
        score, vec_id, row = self.best
        query, place = np.nonzero(row >= 0)
        values = {"query_row": self.query_row[query], "query_id": self.query_id[query],
                  "vec_id": vec_id[query, place], "row": row[query, place],
                  "score": score[query, place].astype(np.int64)}
        return pa.Table.from_batches([batch_of(FOUND, values)])


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """Doubles without fractions as Python integers, which never overflow."""
    return np.array([int(x) for x in values.ravel()], object).reshape(values.shape)


def padded(vectors: list[bytes]) -> np.ndarray:
    """One row for each vector; those shorter than the longest end in zeros."""
    vectors = [np.frombuffer(v) for v in vectors]
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    return out


def columns_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, ids and vectors."""
    return (table.column("row").to_numpy(), table.column("vec_id").to_numpy(),
            padded(table.column("vector").to_pylist()))


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``vec_id, vector`` with components floor(scale * x), as doubles without fractions.

    Vectors that are null or hold null or non-finite components are left out, and so are rows
    without an id. Components too large for a double once scaled become the largest double.
    """
    most = np.finfo(float).max

    def make():
        def step(batch: pa.RecordBatch) -> dict:
            ids, out = [], []
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(),
                                      batch.column("vector").to_pylist()):
                values = np.array(vector, float)  # null becomes nan
                if np.isfinite(values).all():
                    ids.append(vec_id)
                    with np.errstate(over="ignore"):
                        out.append(np.clip(np.floor(values * scale), -most, most).tobytes())
            return {"vec_id": ids, "vector": out}
        return step

    rows = vectors.select(vectors[id_col].cast("bigint").alias("vec_id"),
                          vectors[vector_col].cast("array<double>").alias("vector"))
    return map_batches(rows.dropna(), {"vec_id": "bigint", "vector": "binary"}, make)


class Cells:
    """Rows dealt to the nearest of some pivots, with each cell's size and covering radius.

    Vectors whose products doubles cannot hold exactly get a cell of their own, the last one,
    which is never ruled out; so all other products stay fast.
    """

    def __init__(self, rows: DataFrame, pivots: np.ndarray, rows_per_part: int):
        self.pivots = pivots
        columns = {"row": "bigint", "vec_id": "bigint", "vector": "binary", "cell": "int",
                   "distance": "double"}

        def make():
            def step(batch: pa.RecordBatch) -> dict:
                points = padded(batch.column("vector").to_pylist())
                width = max(points.shape[1], pivots.shape[1], 1)
                points, centres = (np.pad(x, ((0, 0), (0, width - x.shape[1])))
                                   for x in (points, pivots))
                wide = np.abs(points).max(axis=1) >= (EXACT / width) ** 0.5
                points[wide] = 0
                cell, distance = np.zeros(len(points), np.int32), np.full(len(points), np.inf)
                for number, centre in enumerate(centres):
                    new = np.linalg.norm(points - centre, axis=1)
                    cell[new < distance] = number
                    distance = np.minimum(distance, new)
                cell[wide], distance[wide] = len(centres), np.inf
                return {"row": batch.column("row"), "vec_id": batch.column("vec_id"),
                        "vector": batch.column("vector"), "cell": cell, "distance": distance}
            return step

        self.rows = stored(map_batches(rows.select("row", "vec_id", "vector"), columns, make))
        self.parts = np.zeros(len(pivots) + 1, int)
        self.radius = np.zeros(len(pivots) + 1)
        for cell, n, radius in (self.rows.groupBy("cell")  # one row for each pivot
                                .agg(F.count("*"), F.max("distance")).collect()):
            self.parts[cell], self.radius[cell] = -(-n // rows_per_part), radius

    def dealt(self, others: dict[int, list[tuple[int, int]]]) -> DataFrame:
        """Rows once for each block they meet: ``own`` and ``other`` are (cell, part).

        ``others`` lists, for each cell, the cells it meets and their numbers of parts.
        """
        plan = self.rows.sparkSession.createDataFrame(
            [(cell, int(self.parts[cell]), met) for cell, met in others.items()],
            "cell int, parts int, met array<struct<cell:int,parts:int>>")
        own = F.struct("cell", F.pmod(F.hash("row"), F.col("parts")).alias("part"))
        part = F.explode(F.sequence(F.lit(0), F.col("met.parts") - 1))
        return (self.rows.join(F.broadcast(plan), "cell")  # at most MAX_PIVOTS + 1 rows
                .select("row", "vec_id", "vector", own.alias("own"), F.explode("met").alias("met"))
                .select("row", "vec_id", "vector", "own", "met.cell", part.alias("part"))
                .select("row", "vec_id", "vector", "own", F.struct("cell", "part").alias("other")))


def bounds(asked: Cells, data: Cells) -> np.ndarray:
    """The highest score that a query of each cell can reach with a row of each cell."""
    norms = [np.linalg.norm(cells.pivots, axis=1) for cells in (asked, data)]
    (q, r), (d, s) = ((n, cells.radius[:-1]) for n, cells in zip(norms, (asked, data)))
    out = np.full((len(q) + 1, len(d) + 1), np.inf)
    out[:-1, :-1] = (asked.pivots @ data.pivots.T + np.outer(r, d + s) + np.outer(q, s)
                     + 1 + 1e-9 * np.outer(q + r, d + s))
    return out


def meet(asked: Cells, data: Cells, pairs: list[tuple[int, int]], k: int,
         least: DataFrame | None = None) -> DataFrame:
    """Best rows of every query in each block of the cells that its own cell is paired with.

    ``least`` (``row, least``) holds scores that a query has ``k`` times already.
    """
    for_queries, for_rows = defaultdict(list), defaultdict(list)
    for group, cell in pairs:
        for_queries[int(group)].append((int(cell), int(data.parts[cell])))
        for_rows[int(cell)].append((int(group), int(asked.parts[group])))
    queries = asked.dealt(for_queries)
    if least is None:
        queries = queries.withColumn("least", F.lit(-np.inf))
    else:
        queries = queries.join(least, "row", "left").fillna(-np.inf, "least")

    def in_block(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return pa.Table.from_batches([batch_of(FOUND, {name: [] for name in FOUND})])
        return BlockSearch(queries, rows, k).result()

    return (queries.groupBy("own", "other").cogroup(data.dealt(for_rows).groupBy("other", "own"))
            .applyInArrow(in_block, ddl(FOUND)))


def ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, id_col: str = "vec_id",
           vector_col: str = "embedding", scale: int = 1024, rows_per_block: int = ROWS_PER_BLOCK,
           queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for each row that ``is_query`` picks.

    ``is_query`` is a condition on ``vec_id``. All rows but the query's own compete, rows that
    repeat its id or vector included; ties go to the smaller id. Fewer than ``k`` other rows are
    all returned; without queries or vectors the result is empty. Scores are exact at any size of
    the components; one beyond 64 bits counts as the nearest 64-bit number.
    """
    rows = stored(scaled_vectors(vectors, id_col, vector_col, scale)
                  .withColumn("row", F.monotonically_increasing_id()))
    queries = rows.where(is_query)
    blocks, groups = (min(MAX_PIVOTS, max(1, -(-frame.count() // size))) for frame, size in
                      ((rows, rows_per_block), (queries, queries_per_block)))
    pivots = padded([r[0] for r in rows.orderBy(F.xxhash64("row"), "row").limit(blocks)
                     .select("vector").collect()])
    with np.errstate(over="ignore"):
        pivots[(pivots ** 2).sum(axis=1) >= EXACT] = 0
    data = Cells(rows, pivots, rows_per_block)
    asked = Cells(queries, pivots[:groups], queries_per_block)
    highest = bounds(asked, data)
    cells = np.flatnonzero(data.parts)
    nearest = [(g, cells[highest[g, cells].argmax()]) for g in np.flatnonzero(asked.parts)]
    first = stored(ranked(meet(asked, data, nearest, k), k))
    least = (first.where(F.col("rank") == k).where(F.col("score").between(-EXACT, EXACT))
             .select(F.col("query_row").alias("row"), F.col("score").cast("double").alias("least")))
    worst = dict(asked.rows.join(least, "row", "left").fillna(-np.inf, "least")
                 .groupBy("cell").agg(F.min("least")).collect())  # one row for each pivot
    others = [(g, c) for g, best in nearest for c in cells if c != best and highest[g, c] >= worst[g]]
    found = first.drop("rank").union(meet(asked, data, others, k, least))
    return ranked(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches for every hundredth embedding."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
