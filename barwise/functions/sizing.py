"""Size-checked broadcasting.

A side is only broadcast after counting it: the count is a cheap aggregate on a side that is
small by construction (a universe, a calendar, per-date statistics).  Beyond the limit the join
falls back to a shuffle join chosen by Spark (adaptive execution can still demote it at run
time), so a side that unexpectedly grows never blows an executor's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row limit for broadcasting a side; per-date statistics over decades of sessions,
# universes of a few hundred thousand symbols and slice tables stay well below it.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return `df` with a broadcast hint if it has at most `max_rows` rows, else unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
