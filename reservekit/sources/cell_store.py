"""A triangle's cells kept as stored sums, which deliveries of ledger rows add to.

The store holds one small file of sums per delivery. A new ledger row adds its amounts; a
correction takes the row as it was off and adds it as it should be. The current cells are the
sum of all files, so a delivery is taken in without reading any earlier ledger row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservekit.functions import MONEY
from reservekit.operators.staging import stage_transactions
from reservekit.operators.triangles import LOB, development_cells, ledger_cells
from reservekit.sources.book import has_table


def take_delivery(spark: SparkSession, store: str, rows: DataFrame, delivery: int) -> None:
    """Add the raw ledger ``rows`` of one delivery to ``store``.

    ``rows`` may carry ``sign``: -1 for a row as it was before a correction, 1 (also by default)
    for any other. Repeated copies within the delivery count once. A delivery number is taken in
    only once: its sums are one file, which is there whole or not at all, so a repeated
    delivery changes nothing and a stopped one starts over.
    """
    if has_table(spark, store, f"delivery={delivery}"):
        return
    if "sign" not in rows.columns:
        rows = rows.withColumn("sign", F.lit(1))
    needed = ["transaction_id", "transaction_date", "transaction_year", "paid_amount", "case_reserve_change", "accident_year", LOB]
    once = rows.select(*needed, "sign").distinct()
    signed = once.withColumns({c: F.col(c) * F.col("sign") for c in ("paid_amount", "case_reserve_change")})
    cells = ledger_cells(stage_transactions(signed))
    cells.coalesce(1).write.mode("errorifexists").parquet(f"{store.rstrip('/')}/delivery={delivery}")


def cells_after(spark: SparkSession, store: str, delivery: int) -> DataFrame:
    """Development cells after a delivery, with the amount each had before it.

    One row per cell with ledger rows before or after; lines, a null one included, and the total as in
    :func:`reservekit.operators.triangles.development_cells`.
    """
    stored = spark.read.parquet(store).where(F.col("delivery") <= delivery)
    keys = [LOB, "measure", "accident_year", "development_age"]
    before = development_cells(stored.where(F.col("delivery") < delivery)).withColumnRenamed("incremental_amount", "previous_amount")
    both = development_cells(stored).unionByName(before, allowMissingColumns=True).groupBy(*keys)
    amounts = [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("previous_amount", "incremental_amount")]
    return both.agg(*amounts)
