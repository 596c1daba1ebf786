"""Joins against small per-partition tables.

Tables with one row per topic partition (committed positions, lookups) do not
grow with the data, but their size is only known once computed. They are
broadcast when a bounded count confirms they are small; otherwise the join
stays a shuffle join. Broadcasting them keeps the large side from being
shuffled at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
