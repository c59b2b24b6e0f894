"""Grading reserve estimates against the answer key of true ultimates.

Only these functions read the truth table; no estimator accepts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservekit.functions import MONEY, ratio
from reservekit.operators.triangles import LOB
from reservekit.schemas import ALL_LINES


def true_ultimates(truth: DataFrame, total_label: str = ALL_LINES) -> DataFrame:
    """True ultimate loss and unreported claim count per line and accident year, plus a total.

    ``truth`` is the staged truth table (exact ``ultimate_loss``). Null lines
    form their own group; the total sums every row.
    """
    aggs = [
        F.sum("ultimate_loss").alias("true_ultimate_loss"),
        F.count_if(~F.col("is_reported")).alias("true_unreported_claims"),
    ]
    per_line = truth.groupBy(LOB, F.col("accident_year").cast("int").alias("accident_year")).agg(*aggs)
    total = truth.groupBy(F.col("accident_year").cast("int").alias("accident_year")).agg(*aggs)
    total = total.select(F.lit(total_label).alias(LOB), "accident_year", "true_ultimate_loss", "true_unreported_claims")
    return per_line.unionByName(total).select(
        LOB,
        "accident_year",
        F.col("true_ultimate_loss").cast(MONEY),
        F.col("true_unreported_claims").cast("bigint"),
    )


def reserve_backtest(reserves: DataFrame, truth_by_year: DataFrame) -> DataFrame:
    """Estimate against truth per line, method and accident year (inner join).

    Percentages are fractions in double precision, null on a zero base.
    """
    est = F.col("ultimate_loss")
    truth = F.col("true_ultimate_loss")
    true_unpaid = (truth - F.col("paid_to_date")).cast(MONEY)
    return reserves.join(truth_by_year, [LOB, "accident_year"], "inner").select(
        LOB,
        "method",
        "accident_year",
        "age_at_valuation",
        "paid_to_date",
        "incurred_to_date",
        est.alias("estimated_ultimate_loss"),
        truth.alias("true_ultimate_loss"),
        (est - truth).cast(MONEY).alias("ultimate_error"),
        (ratio(est, truth) - 1).alias("ultimate_error_pct"),
        F.col("total_unpaid").alias("estimated_unpaid"),
        true_unpaid.alias("true_unpaid"),
        (ratio("total_unpaid", true_unpaid) - 1).alias("reserve_error_pct"),
        "true_unreported_claims",
    )


def backtest_summary(backtest: DataFrame) -> DataFrame:
    """Total estimate against total truth over all accident years, per line and method."""
    return (
        backtest.groupBy(LOB, "method")
        .agg(
            F.sum("estimated_ultimate_loss").alias("est"),
            F.sum("true_ultimate_loss").alias("truth"),
        )
        .select(
            LOB,
            "method",
            F.col("est").cast(MONEY).alias("estimated_ultimate_loss"),
            F.col("truth").cast(MONEY).alias("true_ultimate_loss"),
            (ratio("est", "truth") - 1).alias("ultimate_error_pct"),
        )
    )
