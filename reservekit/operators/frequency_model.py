"""Multiplicative claim frequency: separate effects of line, state and policy year."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservekit.functions import anniversary
from reservekit.operators.exposure import policy_years

RATING_FACTORS = ("line_of_business", "state", "policy_year")


def claims_by_policy_year(claims: DataFrame, windows: DataFrame) -> DataFrame:
    """Claims per line, state and policy year of the policy in force at the accident.

    Claims outside their policy's cover are left out. They are counted per policy and day before
    the join, so that a policy with very many claims reaches it as a few rows.
    """
    per_day = claims.groupBy("policy_id", "accident_date").agg(F.count(F.lit(1)).alias("claims"))
    covered = per_day.join(windows, "policy_id").where(F.col("accident_date").between(F.col("effective_date"), F.col("exposure_end_date")))
    years = F.year("accident_date") - F.year("effective_date")
    not_yet = (anniversary("effective_date", years) > F.col("accident_date")).cast("int")
    return covered.withColumn("policy_year", years - not_yet).groupBy(*RATING_FACTORS).agg(F.sum("claims").alias("claims"))


def rating_cells(claims: DataFrame, windows: DataFrame) -> DataFrame:
    """Exposure years and claims per line, state and policy year with exposure; nulls are groups."""
    exposure = policy_years(windows, keep=("line_of_business", "state"))
    exposure = exposure.groupBy(*RATING_FACTORS).agg(F.sum("exposure_fraction").alias("exposure_years"))
    both = exposure.unionByName(claims_by_policy_year(claims, windows), allowMissingColumns=True)
    return both.groupBy(*RATING_FACTORS).agg(
        F.sum("exposure_years").alias("exposure_years"), F.coalesce(F.sum("claims"), F.lit(0)).alias("claims")
    )


def fit_expected(cells: pd.DataFrame, tolerance: float = 1e-9, max_sweeps: int = 100_000) -> pd.DataFrame:
    """Add ``expected_claims``: exposure times one factor per line, state and policy year.

    Each sweep scales the expected claims of every line, then state, then policy year to the actual
    ones, until all three agree within ``tolerance`` of a level's claims. This is the maximum
    likelihood fit of a Poisson model with logarithmic link, and it also holds for levels without
    any claim, whose factor is 0.
    """
    actual = cells["claims"].to_numpy(float)
    expected = cells["exposure_years"].to_numpy(float).copy()
    levels = [pd.factorize(cells[factor], use_na_sentinel=False)[0] for factor in RATING_FACTORS]
    targets = [np.bincount(level, actual) for level in levels]
    for _ in range(max_sweeps):
        furthest = 0.0
        for level, target in zip(levels, targets):
            fitted = np.bincount(level, expected)
            furthest = max(furthest, np.max(np.abs(fitted - target) / np.maximum(target, 1)))
            expected *= np.divide(target, fitted, out=np.zeros_like(target), where=fitted > 0)[level]
        if furthest <= tolerance:
            break
    return cells.assign(expected_claims=expected)


def claim_frequency_model(cells: DataFrame) -> DataFrame:
    """Expected claims of every rating cell under the multiplicative model.

    The fit runs in one task. Its input has one row per line, state and policy year, a number set
    by the tariff and not by how many policies or claims there are.
    """
    schema = "line_of_business string, state string, policy_year int, exposure_years double, claims bigint, expected_claims double"
    return cells.groupBy().applyInPandas(lambda rows: fit_expected(rows), schema)
