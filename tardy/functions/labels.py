"""Label normalisation used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(col: Column | str) -> Column:
    """Replace every space (U+0020) with ``_`` and change nothing else.

    Case, tabs, quotes, backticks and non-ASCII letters are kept and nothing is
    trimmed, so ``"Eastgate "`` becomes ``"Eastgate_"``, a distinct label.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, " ", "_")
