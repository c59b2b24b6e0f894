"""Running totals per key that stay balanced when one key holds most rows.

A window ``partitionBy(claim_id).orderBy(...)`` puts every event of a claim
in one task; a mass-tort claim with a third of the ledger would then be one
task holding a third of the data. Here the running sum is built from nested
prefix sums instead:

* each row gets coarse-to-fine level values (for the ledger: its date, then
  its id bucket), so ``(level_1, ..., level_k, fine)`` is the running order;
* rows are aggregated to ``(key, level_1..level_k)`` with a map-side
  partial sum, and coarser levels are aggregated from that smaller table; an
  exclusive prefix sum is taken on each level's table;
* the last window runs inside ``(key, level_1..level_k)`` only, whose size is
  bounded by the finest level (for the ledger: ``2**bucket_bits`` ids).

The running total of a row is the sum of its level prefixes plus the running
sum within its finest group. The prefixes are added up on the finest-level
table, which joins back to the rows once, on keys that spread a hot key over
many join keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def _at_finest_level(rows: DataFrame, prefixes: DataFrame, group: list[str]) -> DataFrame:
    """Join ``prefixes`` to the rows of their finest group.

    The group is one struct, which is never null and whose null fields equal
    each other. The window that follows groups by it too, so the rows are
    shuffled once for both.
    """
    return rows.withColumn("_lvl_all", F.struct(*group)).join(prefixes, "_lvl_all", "left")


def running_sums(
    df: DataFrame,
    key: str,
    levels: list[Column],
    fine: str | Column,
    values: list[str],
    suffix: str = "_running",
) -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows of the same ``key``
    ordered at or before this row in ``(levels..., fine)`` order.

    ``fine`` must be unique within a key and consistent with the levels (each
    level a non-decreasing function of the order). The rows are aggregated
    once to the finest level group; coarser groups are aggregated from that
    smaller table; each level's exclusive prefix is a window over its own
    table; the prefixes are added up on the finest-group table, and that one
    table joins back to the rows.
    """
    names = [f"_lvl{i}" for i in range(len(levels))]
    base = df.withColumns(dict(zip(names, levels)))
    sums = {v: f"_s_{v}" for v in values}
    finest = base.groupBy(key, *names).agg(*[F.sum(v).alias(sums[v]) for v in values])
    tables = [finest]
    for i in range(len(names) - 1, 0, -1):
        coarser = tables[0].groupBy(key, *names[:i]).agg(*[F.sum(sums[v]).alias(sums[v]) for v in values])
        tables.insert(0, coarser)
    prefix_table = None
    for i, table in enumerate(tables):
        group = [key, *names[: i + 1]]
        before = (
            Window.partitionBy(key, *names[:i])
            .orderBy(names[i])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        level = table.select(
            *group,
            *[F.coalesce(F.sum(sums[v]).over(before), F.lit(0)).alias(f"_p{i}_{v}") for v in values],
        )
        prefix_table = level if prefix_table is None else _null_safe_join(level, prefix_table, group[:-1])
    total = prefix_table.select(
        F.struct(key, *names).alias("_lvl_all"),
        *[
            reduce(lambda a, b: a + b, [F.col(f"_p{i}_{v}") for i in range(len(names))]).alias(f"_p_{v}")
            for v in values
        ],
    )
    out = _at_finest_level(base, total, [key, *names])
    within = (
        Window.partitionBy("_lvl_all")
        .orderBy(fine)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = out.withColumns({f"{v}{suffix}": F.col(f"_p_{v}") + F.sum(v).over(within) for v in values})
    return out.drop("_lvl_all", *names, *[f"_p_{v}" for v in values])


def ledger_running_sums(ledger: DataFrame, values: list[str], bucket_bits: int = 12) -> DataFrame:
    """Running sums per claim in (transaction_date, transaction_id) order.

    Levels are the date, then ``transaction_id >> bucket_bits``: the last
    window holds at most ``2**bucket_bits`` events of one claim and day.
    """
    return running_sums(
        ledger,
        "claim_id",
        [F.col("transaction_date"), F.shiftright(F.col("transaction_id"), bucket_bits)],
        "transaction_id",
        values,
    )


def running_extreme(
    df: DataFrame,
    key: str,
    levels: list[Column],
    fine: str | Column,
    value: Column,
    name: str,
    before: bool = True,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` over the rows of the same ``key``
    strictly before this row (``before``), or the least over the rows
    strictly after it, in ``(levels..., fine)`` order.

    With ``value`` a struct led by the ordering columns, this is the previous
    (or next) row of the key — a ``lag``/``lead`` that, like
    :func:`running_sums`, never puts all of one key's rows in one task.
    """
    names = [f"_lvl{i}" for i in range(len(levels))]
    base = df.withColumns({**dict(zip(names, levels)), "_val": value})
    pick = F.max if before else F.min
    combine = F.greatest if before else F.least
    finest = base.groupBy(key, *names).agg(pick("_val").alias("_v"))
    tables = [finest]
    for i in range(len(names) - 1, 0, -1):
        tables.insert(0, tables[0].groupBy(key, *names[:i]).agg(pick("_v").alias("_v")))
    frame = (Window.unboundedPreceding, -1) if before else (1, Window.unboundedFollowing)
    prefix_table = None
    for i, table in enumerate(tables):
        group = [key, *names[: i + 1]]
        w = Window.partitionBy(key, *names[:i]).orderBy(names[i]).rowsBetween(*frame)
        level = table.select(*group, pick("_v").over(w).alias(f"_e{i}"))
        prefix_table = level if prefix_table is None else _null_safe_join(level, prefix_table, group[:-1])
    parts = [F.col(f"_e{i}") for i in range(len(names))]
    total = prefix_table.select(F.struct(key, *names).alias("_lvl_all"), (combine(*parts) if len(parts) > 1 else parts[0]).alias("_e"))
    out = _at_finest_level(base, total, [key, *names])
    within = Window.partitionBy("_lvl_all").orderBy(fine).rowsBetween(*frame)
    local = pick("_val").over(within)
    return out.withColumn(name, combine(local, F.col("_e"))).drop("_lvl_all", *names, "_val", "_e")
