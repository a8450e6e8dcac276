"""Size-checked broadcast joins for dimension tables.

Dictionaries, calendars and code maps are small by design, but a join should
not rely on that: ``broadcast_small`` counts at most ``max_rows + 1`` rows of
the table and hints a broadcast only when it fits.  A larger table gets no
hint, so Spark plans a shuffle join (or broadcasts it at run time if adaptive
execution measures it small).  Each answer is kept per query plan, so a
table used by many joins of one job is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow dimension that still broadcast cheaply to every executor.
MAX_BROADCAST_ROWS = 2_000_000

_fits_seen: dict[int, bool] = {}


def fits(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    # The files take part in the key, so a table that grew is counted again.
    key = hash((df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows))
    if key not in _fits_seen:
        _fits_seen[key] = df.limit(max_rows + 1).count() <= max_rows
    return _fits_seen[key]


def broadcast_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if its row count is within ``max_rows``, else unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df
