"""DataFrame helpers for plans that must stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

# Dimension sides (forms, items, watch lists, per-day summaries) are broadcast
# only after the whole side has proved to have at most so many rows and bytes.
DEFAULT_BROADCAST_ROWS = 500_000
DEFAULT_BROADCAST_BYTES = 64 << 20


def is_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
               max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    Counts rows and text bytes in every task; only the sums travel.
    """
    text = sum((F.coalesce(F.octet_length(f"`{c}`"), F.lit(0)) for c, kind in df.dtypes
                if kind in ("string", "binary")), F.lit(8 * len(df.columns)))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(text), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when ``is_bounded`` proves it small.

    A larger side is returned unmarked and joins by shuffle (AQE may still
    switch it to a broadcast from runtime statistics).
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def write_counted(df: DataFrame, folder: str) -> int:
    """Write ``df`` to a new Parquet folder; rows are counted while they are written."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(folder)
    return seen.get["rows"]


# A scan of fewer splits than this counts as small, however many cores there are.
SMALL_INPUT_SPLITS = 32


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a small scan over the session's cores.

    A table read in ``SMALL_INPUT_SPLITS`` or more splits passes through unchanged.  A
    small one may arrive in a few row groups; when the work per row is heavy
    (parsing JSON documents), a round-robin repartition lets every core work.
    A stream passes through, since its splits are not known beforehand.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_INPUT_SPLITS):
        return df.repartition(cores)
    return df


def global_rank(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """Add a 1-based position in a total order without a single-partition window.

    The frame is range-partitioned and sorted by ``order`` and checkpointed to
    the shared checkpoint folder.  Each partition's row count (one small row per
    partition) gives its starting offset, and ``monotonically_increasing_id``
    gives the position inside the partition.  ``order`` must be a total order
    for the ranks to be repeatable.
    """
    from formlake.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    offsets = (ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(
                   Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select("_pid", "_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, (F.col("_offset") + position + 1).cast("long"))
            .drop("_pid", "_mid", "_offset"))


def segmented_running_sums(df: DataFrame, keys: list[str], order: list, cols: list[str],
                           segment: Column) -> tuple[DataFrame, DataFrame]:
    """Within-segment running sums of ``cols`` and a small table of segment totals.

    Each key is cut into segments by ``segment``, a value that never decreases
    along ``order`` (for example the minute of a timestamp that leads the
    order), so a heavy key is spread over many window tasks, each bounded by
    one segment.  Returns ``(rows, totals)``: ``rows`` is ``df`` with ``_seg``
    and ``<col>_w`` (running sum inside the segment); ``totals`` has one row per
    (key, segment) with ``<col>_t``.
    Totals are summed before their shuffle.  ``order`` must be total within a key.
    """
    seg = df.withColumn("_seg", segment)
    within = Window.partitionBy(*keys, "_seg").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = seg.select("*", *[F.sum(c).over(within).alias(c + "_w") for c in cols])
    totals = seg.groupBy(*keys, "_seg").agg(*[F.sum(c).alias(c + "_t") for c in cols])
    return rows, totals


def earlier_segment_totals(totals: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per (key, segment): the sums of the key's earlier segments, ``<col>_o``."""
    earlier = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(
        Window.unboundedPreceding, -1)
    return totals.select(*keys, "_seg", *[
        F.coalesce(F.sum(c + "_t").over(earlier), F.lit(0)).alias(c + "_o") for c in cols])


def running_sums(df: DataFrame, keys: list[str], order: list, cols: list[str],
                 segment: Column, suffix: str = "_run") -> DataFrame:
    """Add skew-safe running sums of ``cols`` per ``keys`` in ``order`` (inclusive).

    Running sums inside each (key, segment) window plus the totals of the
    key's earlier segments; see ``segmented_running_sums``.
    """
    rows, totals = segmented_running_sums(df, keys, order, cols, segment)
    out = rows.join(earlier_segment_totals(totals, keys, cols), [*keys, "_seg"])
    return out.select(*df.columns, *[(F.col(c + "_o") + F.col(c + "_w")).alias(c + suffix)
                                     for c in cols])
