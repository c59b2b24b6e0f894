"""Core marts and the claim frequency model; policies and claims are made up for the tests."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from reservekit.operators import frequency_model as fm
from reservekit.operators.exposure import exposure_window
from reservekit.plans import portfolio

CELL = ["line_of_business", "state", "policy_year"]


def _windows(spark, rows):
    schema = "policy_id bigint, effective_date date, line_of_business string, state string, years_to_lapse int"
    return exposure_window(spark.createDataFrame(rows, schema), date(2023, 12, 31))


def test_claims_fall_in_the_policy_year_of_their_accident(spark):
    windows = _windows(spark, [(1, date(2020, 2, 29), "Auto", None, 3), (2, date(2023, 7, 1), None, "TX", None)])
    days = [
        (1, date(2020, 2, 28)),  # the day before cover begins
        (1, date(2020, 2, 29)), (1, date(2021, 2, 27)),  # first and last day of the first year
        (1, date(2021, 2, 28)), (1, date(2021, 2, 28)),  # renewal of a policy begun on a leap day
        (1, date(2023, 2, 27)), (1, date(2023, 2, 28)),  # last day of cover, and the day after
        (2, date(2023, 12, 31)), (9, date(2023, 1, 1)),
    ]
    cells = fm.rating_cells(spark.createDataFrame(days, "policy_id bigint, accident_date date"), windows).collect()
    found = {(r.line_of_business, r.state, r.policy_year): (round(r.exposure_years, 6), r.claims) for r in cells}
    assert found == {
        ("Auto", None, 0): (1.0, 2),
        ("Auto", None, 1): (1.0, 2),
        ("Auto", None, 2): (1.0, 1),
        (None, "TX", 0): (round(184 / 366, 6), 1),
    }


def test_fit_finds_the_factors_that_made_the_claims():
    line, state, year = np.meshgrid([1.0, 2.5, 0.0], [0.5, 1.0, 3.0, 1.5], [1.0, 0.8, 0.7], indexing="ij")
    exposure = np.random.default_rng(7).uniform(10, 500, line.shape)
    i, j, k = np.indices(line.shape)
    cells = pd.DataFrame({
        "line_of_business": [None if n == 0 else f"line {n}" for n in i.ravel()],
        "state": [f"state {n}" for n in j.ravel()],
        "policy_year": k.ravel(),
        "exposure_years": exposure.ravel(),
        "claims": (exposure * line * state * year).ravel(),
    })
    fitted = fm.fit_expected(cells)
    assert np.allclose(fitted["expected_claims"], cells["claims"], rtol=1e-6)


def test_expected_claims_add_up_per_level(spark, book):
    rows = portfolio.claim_frequency_model_job(spark, book).toPandas()
    assert not rows.duplicated(CELL).any() and rows["claims"].sum() > 0
    for factor in CELL:
        sums = rows.groupby(factor, dropna=False)[["claims", "expected_claims"]].sum()
        assert np.allclose(sums["claims"], sums["expected_claims"], rtol=1e-6, atol=1e-6)


def test_model_of_a_book_without_claims_or_policies(spark):
    windows = _windows(spark, [(1, date(2022, 1, 1), "Auto", "TX", None)])
    none = spark.createDataFrame([], "policy_id bigint, accident_date date")
    assert [r.expected_claims for r in fm.claim_frequency_model(fm.rating_cells(none, windows)).collect()] == [0, 0]
    assert fm.claim_frequency_model(fm.rating_cells(none, windows.limit(0))).collect() == []


def test_core_marts_are_published_in_their_own_layer(spark, small_book, scratch_dir):
    rows = portfolio.build_core_marts_job(spark, small_book, scratch_dir)
    assert spark.table("core_marts.fct_line_year").exceptAll(rows).count() == 0
    total = rows.where("line_of_business = 'All lines' and year = 2024").first()
    assert total.loss_ratio == pytest.approx(float(total.incurred_to_date) / float(total.earned_premium))
