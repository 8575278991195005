"""Ordered operations per key that stay balanced when one key is huge.

Numbering rows or carrying values along time within an engine needs an
order per engine. A window partitioned by engine alone would put a busy
engine (a bench rig sampled every few seconds can hold a large share of the
fleet's rows) into one task. These operators split each key's timeline into
chunks (a day, an hour, or a block of ids), do the ordered work per chunk,
and then carry one small summary row per chunk across the chunks of a key.
The chunk summaries grow with the number of chunks, not with the rows.

Both operators read their input twice (for the chunk summary and for the
rows), so they first materialize it in the shared checkpoint folder: the
input is computed once and a chain of operators does not recompute its
upstream for every branch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowatch.operators.joins import bounded_broadcast
from aerowatch.session import materialize

_UNBOUNDED = Window.unboundedPreceding


def day_chunk(column: str = "timestamp") -> Column:
    """Chunk rows by calendar day of ``column``."""
    return F.to_date(column)


def id_block_chunk(column: str = "id", width: int = 1 << 16) -> Column:
    """Chunk rows by blocks of ``width`` consecutive ids."""
    return F.floor(F.col(column) / F.lit(width))


# Rows per chunk that ``balanced_day_chunks`` aims for.
CHUNK_TARGET_ROWS = 1_000_000
_SLICES_PER_DAY = 1_000_000


def balanced_day_chunks(df: DataFrame, partition_by: Sequence[str], timestamp: str = "timestamp",
                        target_rows: int = CHUNK_TARGET_ROWS) -> DataFrame:
    """Adds ``_chunk``: the day of ``timestamp``, cut into equal time slices on busy days.

    A key's day with ``n`` rows is cut into ``ceil(n / target_rows)`` slices,
    so one chunk holds about ``target_rows`` rows however much a single
    engine reports. Chunk numbers rise with time within a key. Only the days
    that are cut are joined back, and these are few, so the rows need no
    shuffle for it. Rows without a key or time are left out.
    """
    keys = list(partition_by)
    day = F.to_date(timestamp)
    slices = (df.groupBy(*keys, day.alias("_day"))
              .agg(F.ceil(F.count(F.lit(1)) / F.lit(target_rows)).alias("_slices"))
              .where("_slices > 1"))
    slices_of_day = F.coalesce("_slices", F.lit(1))
    seconds = F.timestamp_diff("SECOND", F.col("_day").cast("timestamp_ntz"), F.col(timestamp))
    piece = F.least(F.floor(seconds * slices_of_day / F.lit(86400)), slices_of_day - 1)
    day_number = F.datediff(F.col("_day"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return (df.withColumn("_day", day).dropna(subset=[*keys, "_day"])
            .join(bounded_broadcast(materialize(slices)), [*keys, "_day"], "left")
            .withColumn("_chunk", day_number * F.lit(_SLICES_PER_DAY) + piece)
            .drop("_day", "_slices"))


def balanced_range_chunks(df: DataFrame, order_by: Sequence[str],
                          target_rows: int = CHUNK_TARGET_ROWS) -> DataFrame:
    """Adds ``_chunk``: consecutive ranges of the ``order_by`` order with about equal row counts.

    Range partitioning samples the values themselves, so a gap or a few far
    outlying ids cannot crowd the other rows into one chunk. There are at
    least as many chunks as shuffle partitions when the rows allow it. The
    result is materialized, which fixes each row's chunk.
    """
    rows = materialize(df)
    n_rows = rows.count()
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = max(1, math.ceil(n_rows / target_rows), min(partitions, n_rows))
    return materialize(rows.repartitionByRange(chunks, *order_by)
                       .withColumn("_chunk", F.spark_partition_id()))


def number_rows(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str],
                chunk: Column | None, name: str = "row_no",
                checkpoint_input: bool = True) -> DataFrame:
    """Number rows from 1 within ``partition_by`` in ``order_by`` order.

    ``chunk`` must rise with the order (for example the day of the ordering
    timestamp); ``None`` uses a ``_chunk`` column already on ``df``. Each
    chunk is numbered by its own window, then shifted by the row count of the
    key's earlier chunks. ``checkpoint_input=False`` skips the checkpoint
    when ``df`` is already cheap to read twice.
    """
    keys = list(partition_by)
    chunked = df if chunk is None else df.withColumn("_chunk", chunk)
    chunked = materialize(chunked) if checkpoint_input else chunked
    local = chunked.withColumn(
        "_local_no", F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(*order_by)))
    sizes = chunked.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        *keys, "_chunk",
        F.coalesce(F.sum("_size").over(
            Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(_UNBOUNDED, -1)),
            F.lit(0)).alias("_offset"))
    return (local.join(offsets, [*keys, "_chunk"], "inner")
            .withColumn(name, (F.col("_offset") + F.col("_local_no")).cast("bigint"))
            .drop("_chunk", "_local_no", "_offset"))


def fill_nulls(df: DataFrame, columns: Sequence[str], partition_by: Sequence[str],
               order_by: Sequence[str], chunk: Column | None,
               direction: str = "forward", checkpoint_input: bool = True) -> DataFrame:
    """Replace nulls in ``columns`` with the nearest non-null value of the same key.

    ``direction='forward'`` takes the nearest earlier value in ``order_by``
    order, ``'backward'`` the nearest later one, at any distance, and
    ``'both'`` a forward fill followed by a backward fill of what is left
    (only a key's leading nulls), in one pass. Values never cross keys.
    ``chunk`` must rise with the order; ``None`` uses a ``_chunk`` column
    already on ``df``. Filling twice equals filling once.
    ``checkpoint_input=False`` skips the checkpoint when ``df`` is already
    cheap to read twice.
    """
    if direction not in ("forward", "backward", "both"):
        raise ValueError("direction must be 'forward', 'backward' or 'both'")
    forward = direction in ("forward", "both")
    backward = direction in ("backward", "both")
    keys = list(partition_by)
    chunked = df if chunk is None else df.withColumn("_chunk", chunk)
    chunked = materialize(chunked) if checkpoint_input else chunked

    up = Window.partitionBy(*keys, "_chunk").orderBy(*[F.col(c).asc() for c in order_by])
    down = Window.partitionBy(*keys, "_chunk").orderBy(*[F.col(c).desc() for c in order_by])
    # A single column keeps the summary in a hash aggregate; a struct needs a sort.
    position = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    local_cols, summary_cols = {}, {}
    for c in columns:
        if forward:
            # Nearest earlier value inside the chunk, and the chunk's last value.
            local_cols[f"_fwd_{c}"] = F.last(c, ignorenulls=True).over(
                up.rowsBetween(_UNBOUNDED, Window.currentRow))
            summary_cols[f"_last_{c}"] = F.max_by(c, F.when(F.col(c).isNotNull(), position))
        if backward:
            # Nearest later value inside the chunk, and the chunk's first value.
            local_cols[f"_bwd_{c}"] = F.last(c, ignorenulls=True).over(
                down.rowsBetween(_UNBOUNDED, Window.currentRow))
            summary_cols[f"_first_{c}"] = F.min_by(c, F.when(F.col(c).isNotNull(), position))
    local = chunked.withColumns(local_cols)

    # One row per key and chunk: the values each chunk hands to its neighbours,
    # reduced within each task before the shuffle.
    ends = chunked.groupBy(*keys, "_chunk").agg(*[v.alias(n) for n, v in summary_cols.items()])
    earlier = Window.partitionBy(*keys).orderBy(F.col("_chunk").asc()).rowsBetween(_UNBOUNDED, -1)
    later = Window.partitionBy(*keys).orderBy(F.col("_chunk").desc()).rowsBetween(_UNBOUNDED, -1)
    carries = []
    for c in columns:
        if forward:
            carries.append(F.last(f"_last_{c}", ignorenulls=True).over(earlier)
                           .alias(f"_fwd_carry_{c}"))
        if backward:
            carries.append(F.last(f"_first_{c}", ignorenulls=True).over(later)
                           .alias(f"_bwd_carry_{c}"))
    carried = ends.select(*keys, "_chunk", *carries)
    joined = local.join(carried, [*keys, "_chunk"], "inner")

    def filled(c: str) -> Column:
        candidates = []
        if forward:
            candidates += [F.col(f"_fwd_{c}"), F.col(f"_fwd_carry_{c}")]
        if backward:
            candidates += [F.col(f"_bwd_{c}"), F.col(f"_bwd_carry_{c}")]
        return F.coalesce(*candidates).alias(c)

    return joined.select(*[filled(c) if c in columns else F.col(c) for c in df.columns])


def forward_fill(df: DataFrame, columns: Sequence[str],
                 partition_by: Sequence[str] = ("engine_id",),
                 order_by: Sequence[str] = ("timestamp",),
                 chunk: Column | None = None) -> DataFrame:
    """Nearest earlier non-null value per key, in balanced day chunks unless ``chunk`` is given."""
    return _fill(df, columns, partition_by, order_by, chunk, "forward")


def backward_fill(df: DataFrame, columns: Sequence[str],
                  partition_by: Sequence[str] = ("engine_id",),
                  order_by: Sequence[str] = ("timestamp",),
                  chunk: Column | None = None) -> DataFrame:
    """Nearest later non-null value per key, in balanced day chunks unless ``chunk`` is given."""
    return _fill(df, columns, partition_by, order_by, chunk, "backward")


def _fill(df, columns, partition_by, order_by, chunk, direction):
    if chunk is not None:
        return fill_nulls(df, columns, partition_by, order_by, chunk, direction)
    return fill_in_balanced_chunks(df, columns, partition_by, order_by[0], direction)


def fill_in_balanced_chunks(df: DataFrame, columns: Sequence[str], partition_by: Sequence[str],
                            timestamp: str = "timestamp", direction: str = "both") -> DataFrame:
    """``fill_nulls`` in time order within (key, day) chunks cut by row count.

    The input is checkpointed once, before the per-day counts are taken, so
    an expensive input (a pivot, a de-duplication) is computed only once.
    """
    chunked = balanced_day_chunks(materialize(df), partition_by, timestamp)
    return fill_nulls(chunked, columns, partition_by, (timestamp,), None, direction,
                      checkpoint_input=False).drop("_chunk")


def number_in_balanced_chunks(df: DataFrame, partition_by: Sequence[str],
                              order_by: Sequence[Column | str], timestamp: str = "timestamp",
                              name: str = "row_no") -> DataFrame:
    """``number_rows`` within (key, day) chunks cut by row count; the input is
    checkpointed once, before the per-day counts are taken."""
    chunked = balanced_day_chunks(materialize(df), partition_by, timestamp)
    return number_rows(chunked, partition_by, order_by, None, name, checkpoint_input=False)
