"""Row keys and dense ids without a global single-task window.

``index_copies`` gives every row a key that is stable however the input is split:
identical rows are told apart by their copy number. ``dense_ids`` numbers rows 0..n-1 in
the order of a sort key using a range shuffle and per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.session import materialize

# Rows per generated chunk when a group of identical rows is expanded again. Groups above
# this size are spread over many tasks instead of being expanded inside one.
COPY_CHUNK = 1 << 20

ROW_HASH = "_row_hash"
ROW_HASH2 = "_row_hash2"
COPY = "_copy"


def _copies_in(df: DataFrame, start: Column, stop: Column) -> DataFrame:
    # sequence(a, b) with b < a counts down, so only call with stop > start.
    return df.withColumn(COPY, F.explode(F.sequence(start, stop - F.lit(1))))


def row_hashes(columns: Sequence[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of the values in ``columns``. Spark's hash skips
    NULLs, so a mask of which columns are NULL is hashed too: rows that differ only in
    where their NULLs are still hash apart."""
    cols = [F.col(c) for c in columns]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    # The second hash starts from a salt, which makes it independent of the first.
    return F.xxhash64(mask, *cols), F.xxhash64(F.lit("row-key-salt"), mask, *cols)


def index_copies(df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` with ``_row_hash``, ``_row_hash2`` (two independent 64-bit hashes of
    ``columns``, by default all) and ``_copy`` (0..k-1 among the k rows with equal
    ``columns``), keeping the columns in ``keep`` (by default ``columns``).

    The hashes are taken before the shuffle, so only ``keep`` and the hashes travel:
    rows count as equal when both hashes agree, which for distinct rows happens with
    probability about 2**-128. Identical rows are combined map-side, so a group of copies
    as large as a third of the table costs one row per task; groups larger than
    ``COPY_CHUNK`` are expanded in chunks that are spread over the cluster.
    """
    cols = list(columns or df.columns)
    kept = list(keep) if keep is not None else cols
    first, second = row_hashes(cols)
    hashed = df.select(*kept, first.alias(ROW_HASH), second.alias(ROW_HASH2))
    group = [*kept, ROW_HASH, ROW_HASH2]
    counted = hashed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    small = _copies_in(counted.where(F.col("_n") <= COPY_CHUNK), F.lit(0).cast("long"), F.col("_n"))
    big = counted.where(F.col("_n") > COPY_CHUNK)
    chunks = big.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / COPY_CHUNK)))
    ).repartition("_chunk", ROW_HASH, ROW_HASH2)
    lo = F.col("_chunk") * COPY_CHUNK
    big = _copies_in(chunks, lo, F.least(F.col("_n"), lo + COPY_CHUNK)).drop("_chunk")
    return small.unionByName(big).drop("_n").withColumn(COPY, F.col(COPY).cast("long"))


def row_key_columns() -> list[str]:
    """The columns written by ``index_copies`` that together identify a row."""
    return [ROW_HASH, ROW_HASH2, COPY]


def dense_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = 0..n-1 following ``order_by``; ``order_by`` must be a total order up
    to identical rows (end it with a unique key).

    Rows are range-partitioned on the key (Spark samples the bounds), sorted
    inside each partition and given their partition number and position. That layout is
    written to the shared checkpoint folder before it is used twice (for the per-partition
    counts and for the ids): range bounds come from a sample whose outcome may vary between
    evaluations when the input arrives from a shuffle, and the stored copy makes both uses,
    and any retry, see the same rows. Only a table with one row per partition meets in one
    place.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    spark = df.sparkSession
    # Without a fixed count, adaptive execution may merge adjacent range partitions to a
    # sensible size; merged partitions stay in key order, and the ids come from this one
    # written layout, so they stay consistent.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    pid = F.spark_partition_id()
    laid_out = (ranged.sortWithinPartitions(*keys)
                  .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
                  .withColumn("_pid", pid))
    laid_out = materialize(laid_out, spark, "dense_ids")
    counts = laid_out.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    return (laid_out.join(F.broadcast(offsets), "_pid")
                    .withColumn(id_col, (F.col("_off") + F.col("_pos")).cast("long"))
                    .drop("_pid", "_pos", "_off"))
