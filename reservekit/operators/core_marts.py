"""The business's own figures per line and year: premium, exposure, claims and renewals side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservekit.functions import MONEY, ratio
from reservekit.schemas import ALL_LINES

LOB = "line_of_business"


def _with_total(rows: DataFrame, total_label: str) -> DataFrame:
    """Every row twice: under its own line, and under the total.

    ``is_total`` tells the total from a line that happens to bear its name.
    """
    own = F.struct(F.lit(False).alias("is_total"), F.col(LOB).alias(LOB))
    total = F.struct(F.lit(True).alias("is_total"), F.lit(total_label).alias(LOB))
    return rows.select(F.inline(F.array(own, total)), *[c for c in rows.columns if c != LOB])


def renewals(windows: DataFrame) -> DataFrame:
    """Renewals due and kept per line and year.

    A policy is due for renewal on each anniversary within its cover, and on the one on which it
    lapsed; all but the last of these were kept.
    """
    due = windows.where(F.col("active_years") >= 1).select(
        LOB, "effective_date", "active_years", "is_lapsed", F.explode(F.sequence(F.lit(1), "active_years")).alias("k")
    )
    kept = F.col("k") < F.col("active_years")
    return (
        due.where(kept | F.col("is_lapsed"))
        .groupBy(LOB, (F.year("effective_date") + F.col("k")).alias("year"))
        .agg(F.count(F.lit(1)).alias("renewals_due"), F.count_if(kept).alias("renewals_kept"))
    )


def core_marts(premiums: DataFrame, ledger: DataFrame, windows: DataFrame, total_label: str = ALL_LINES) -> DataFrame:
    """Loss ratio, claim frequency, severity and persistency per line and year, plus all lines.

    ``premiums`` are monthly earned premium rows, ``ledger`` the staged ledger with each
    transaction once, ``windows`` policies with their cover windows. Premium and exposure count in
    the year earned, claims and their incurred losses in the accident year. A figure with nothing
    behind it is null.

    Each input is first summed to its few groups, and the sums meet in one small aggregate instead
    of joins. Claims are reduced to one row each before they are counted, since a claim whose events
    name two lines is one claim in the total.
    """
    earned = premiums.groupBy(LOB, F.col("earned_year").alias("year")).agg(
        F.sum("earned_premium").alias("earned_premium"), F.sum("earned_days").alias("earned_days")
    )
    per_claim = ledger.groupBy(LOB, F.col("accident_year").cast("int").alias("year"), "claim_id").agg(
        F.sum("incurred_change").alias("incurred")
    )
    claims = (
        _with_total(per_claim, total_label)
        .groupBy("is_total", LOB, "year", "claim_id")
        .agg(F.sum("incurred").alias("incurred"))
        .groupBy("is_total", LOB, "year")
        .agg(F.count("claim_id").alias("claims"), F.sum("incurred").alias("incurred_to_date"))
    )
    parts = _with_total(earned, total_label).unionByName(claims, allowMissingColumns=True)
    parts = parts.unionByName(_with_total(renewals(windows), total_label), allowMissingColumns=True)
    figures = parts.groupBy("is_total", LOB, "year").agg(
        F.sum("earned_premium").cast(MONEY).alias("earned_premium"),
        (F.sum("earned_days") / 365).alias("exposure_years"),
        F.sum("claims").alias("claims"),
        F.sum("incurred_to_date").cast(MONEY).alias("incurred_to_date"),
        F.sum("renewals_due").alias("renewals_due"),
        F.sum("renewals_kept").alias("renewals_kept"),
    )
    return figures.drop("is_total").withColumns(
        {
            "loss_ratio": ratio("incurred_to_date", "earned_premium"),
            "frequency": ratio("claims", "exposure_years"),
            "severity": ratio("incurred_to_date", "claims"),
            "persistency": ratio("renewals_kept", "renewals_due"),
        }
    )
