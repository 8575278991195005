"""Join helpers that keep broadcast sizes proven.

A broadcast join ships one side to every executor, which is only safe when
that side is known to be small. ``bounded_broadcast`` measures the side
first: within the bound it is broadcast, beyond it both sides are shuffled.
Spark's own choice goes by the size of the files, and ids and repeated values
take many times as much memory as they take in a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast on a measured count. Lookup tables such as
# limits or weight sets stay far below it; anything larger is shuffled.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` to be shuffled.

    The count reads at most ``max_rows + 1`` rows, so the check itself is
    cheap even when the side turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df.hint("merge")
