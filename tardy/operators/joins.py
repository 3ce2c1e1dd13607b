"""Joins against small lookup tables whose size is measured, not guessed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.session import checkpoint_root

# Largest lookup table sent whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "left",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a lookup table that is expected to be small.

    The lookup table is computed once and stored with ``checkpoint()`` in the
    shared checkpoint folder, which also cuts its lineage.  Its row count is
    then known: up to ``max_rows`` it is broadcast, so the large side is never
    shuffled; beyond that the join falls back to a shuffle join.
    """
    checkpoint_root(small.sparkSession)
    stored = small.checkpoint(eager=True)
    side = F.broadcast(stored) if stored.count() <= max_rows else stored
    return big.join(side, on, how)
