"""Broadcasting a join side only when its size is checked.

Tables derived from metadata (consumer groups, topic partitions) are small
in practice, but nothing guarantees it.  The side is stored once in the
shared checkpoint folder (which also cuts its lineage, so it is not
recomputed by the join), counted, and hinted for broadcast only when it
has at most ``max_rows`` rows; otherwise Spark plans a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.session import shared_root

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` stored and hinted for broadcast if it has at most ``max_rows`` rows."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    stored = df.checkpoint(eager=True)
    small = stored.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(stored) if small else stored
