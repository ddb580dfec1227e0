"""Join helpers that broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import defaults as D


def broadcast_if_small(small: DataFrame, max_rows: int = D.BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """Mark ``small`` for broadcast when it has at most ``max_rows`` rows.

    The count is one cheap action; callers pass aggregated or materialised
    frames. Beyond the bound the frame is returned unchanged, so the join falls
    back to a shuffle join.
    """
    n = small.count()
    return (F.broadcast(small), True) if n <= max_rows else (small, False)
