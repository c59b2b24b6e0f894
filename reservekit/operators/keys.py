"""Dense, repeatable surrogate keys without funnelling rows through one task.

A global ``row_number()`` over an unpartitioned window sends every row to a
single task. Instead the rows are range-partitioned on the ordering (a hot
key spans several partitions because the full ordering is unique), sorted
within each partition and numbered locally; each partition then adds the
number of rows in all partitions before it. The per-partition counts are one
row per partition, so that table is bounded by the partition count and is
safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservekit.sources.book import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits
LARGEST_TASK, SMALLEST_TASK = 4_000_000, 50_000  # rows that one task sorts


def _sorted_ranges(df: DataFrame, order_by: list[str | Column], num_partitions: int | None) -> DataFrame:
    """``df`` in sorted ranges, as many as its rows need unless ``num_partitions`` is given.

    The rows are stored first: choosing the ranges reads them once more.
    """
    df = materialize(df)
    if num_partitions is None:
        rows = df.count()  # from the files' own row counts
        usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(1, -(-rows // LARGEST_TASK), min(usual, rows // SMALLEST_TASK))
    return df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(*order_by)


def assign_dense_keys(
    df: DataFrame,
    order_by: list[str | Column],
    name: str,
    offset: int = 0,
    num_partitions: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add ``name`` = ``offset`` + the row's rank (1..n) in ``order_by`` order.

    ``order_by`` must be a total order (unique per row) so the keys do not
    depend on how the input was partitioned. The range-partitioned, sorted
    rows are checkpointed before they are numbered, so the counts and the
    numbering see the same partitions even if a task is rerun. A later batch
    given ``offset = n`` continues without collision.

    With ``weight``, row r reserves ``weight`` consecutive keys and ``name``
    is the first of them: the number of keys reserved by all rows before it,
    plus ``offset + 1``. A parent row can so number the children it expands
    into (its months, say) without sorting the children.
    """
    if weight is not None:
        return _assign_weighted(df, order_by, name, offset, num_partitions, weight)
    ranged = materialize(
        _sorted_ranges(df, order_by, num_partitions).withColumn("_pos", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return (
        ranged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.lit(offset) + F.col("_before") + local + 1).cast("bigint"))
        .drop("_part", "_before", "_pos")
    )


def _assign_weighted(
    df: DataFrame, order_by: list[str | Column], name: str, offset: int, num_partitions: int | None, weight: str
) -> DataFrame:
    ranged = materialize(
        _sorted_ranges(df, order_by, num_partitions)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    w = F.col(weight).cast("long")
    totals = ranged.groupBy("_part").agg(F.sum(w).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    # A task gets no more parents than it can sort children of, however many a parent expands into.
    tasks = -(-(totals.agg(F.sum("_n")).first()[0] or 1) // LARGEST_TASK)
    # One window partition per range partition: bounded by the partition size.
    local = F.sum(w).over(Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranged.withColumn("_local", F.coalesce(local, F.lit(0)))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.lit(offset) + F.col("_before") + F.col("_local") + 1).cast("bigint"))
        .drop("_part", "_before", "_pos", "_local")
        .repartition(tasks, name)
    )
