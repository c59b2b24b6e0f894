"""Deliveries that stand out from the year before, by size, repeats, gaps or money."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reservekit.functions import money, to_utc
from reservekit.operators.triangles import LOB

MEASURES = ("row_count", "repeated_rows", "null_lines", "paid_amount")


def delivery_statistics(landed: DataFrame, months: int = 12, limit: float = 3.0) -> DataFrame:
    """Four measures of each month's landed ledger rows against the ``months`` before it.

    A month stands out when a measure is more than ``limit`` sample standard deviations from its mean
    over those months. Months without rows count as zeros. The ledger is reduced to a row per
    transaction, then per month; a copy counts as repeated in its own month only, so a later
    delivery never changes an earlier month.
    """
    month = F.trunc(to_utc("created_at").cast("date"), "month")
    per_row = landed.groupBy(month.alias("delivery_month"), "transaction_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(LOB).isNull()).alias("null_lines"),
        F.sum(money("paid_amount")).alias("paid"),
    )
    monthly = per_row.groupBy("delivery_month").agg(
        F.sum("rows").cast("double").alias("row_count"),
        (F.sum("rows") - F.count("*")).cast("double").alias("repeated_rows"),
        F.sum("null_lines").cast("double").alias("null_lines"),
        F.sum("paid").cast("double").alias("paid_amount"),
    )
    span = monthly.agg(F.min("delivery_month").alias("first"), F.max("delivery_month").alias("last"))
    every = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("delivery_month"))
    pairs = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.coalesce(m, F.lit(0.0)).alias("value")) for m in MEASURES]))
    rows = every.join(monthly, "delivery_month", "left").select("delivery_month", pairs)
    before = Window.partitionBy("measure").orderBy("delivery_month").rowsBetween(-months, -1)
    full = F.count("*").over(before) == months
    stated = rows.withColumns(
        {
            "expected": F.when(full, F.avg("value").over(before)),
            "deviation": F.when(full, F.stddev_samp("value").over(before)),
        }
    )
    unusual = F.abs(F.col("value") - F.col("expected")) > limit * F.col("deviation")
    return stated.withColumn("is_unusual", F.coalesce(unusual, F.lit(False)))
