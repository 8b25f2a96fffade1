"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``small`` for broadcast only after checking it has at most ``max_rows`` rows.

    Above the bound the frame is returned unmarked and Spark plans an ordinary
    shuffle join (adaptive execution may still broadcast it once its real
    size is measured).  Meant for dimension tables, whose count is cheap.
    """
    fits = small.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(small) if fits else small
