"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest policy table that is shipped whole to every task.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Marks a small side for a broadcast join after checking its row count.

    Beyond `max_rows` the side is returned unmarked, so the planner falls back to a shuffle join (which
    adaptive execution may still turn into a broadcast when runtime statistics allow it). The count reads at
    most `max_rows + 1` rows.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
