"""Broadcast only what has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest configuration-side table (selectors, mappings, client inventories)
#: that is shipped to every task instead of shuffling the large side.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows.

    The count runs on the small side only.  Past the bound the frame is
    returned as it is and Spark plans a shuffle join, so a configuration table
    that grows unexpectedly slows a job down instead of exhausting memory.
    """
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def config_is_small(specs, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether every table expanded from monitor specs fits the broadcast bound.

    The roles and mappings of a specs table have at most as many rows as
    its comma-separated entries, so one cheap pass summing the entry counts
    bounds them all before they are built.
    """
    if specs.isStreaming:
        return False

    def entries(c):
        return F.coalesce(F.size(F.split(F.col(c), ",", -1)), F.lit(0))

    total = specs.select(F.sum(entries("sources") + entries("sinks") + entries("mappings"))).collect()[0][0]
    return (total or 0) <= max_rows


def broadcast_if(df: DataFrame, small: bool | None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when the caller proved it small (``True``), never when
    ``False``, and after counting it when the size is unknown (``None``)."""
    if small is None:
        return bounded_broadcast(df, max_rows)
    return F.broadcast(df) if small else df
