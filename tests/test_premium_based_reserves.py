"""Reserves set against earned premium; all figures are made up and worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from reservekit.operators import metrics as mt

RESERVES = (
    "line_of_business string, method string, accident_year int, paid_to_date decimal(18,2),"
    " incurred_to_date decimal(18,2), ultimate_loss decimal(18,2), cdf_to_ultimate double"
)


@pytest.fixture(scope="module")
def reserves(spark):
    paid, incurred = Decimal(400), Decimal(700)
    rows = [
        ("Auto", "paid", 2020, paid, incurred, Decimal(800), 2.0),
        ("Auto", "incurred", 2020, paid, incurred, Decimal(875), 1.25),
        ("Auto", "paid", 2021, paid, incurred, Decimal(800), 2.0),  # a year without premium
        ("Homeowners", "paid", 2020, paid, incurred, Decimal(800), 2.0),  # a line without assumptions
        ("All lines", "paid", 2020, 2 * paid, 2 * incurred, Decimal(1600), 2.0),
    ]
    return spark.createDataFrame(rows, RESERVES)


@pytest.fixture(scope="module")
def premiums(spark):
    rows = [("Auto", 2020, Decimal(600)), ("Auto", 2020, Decimal(400)), ("Homeowners", 2020, Decimal(500)), (None, 2020, Decimal(100))]
    return spark.createDataFrame(rows, "line_of_business string, earned_year int, earned_premium decimal(18,2)")


def test_expected_losses_fill_in_what_is_not_reported_yet(spark, reserves, premiums):
    expected = spark.createDataFrame([("Auto", 0.6)], "line_of_business string, expected_loss_ratio double")
    rows = mt.bornhuetter_ferguson(reserves, mt.premium_by_line_year(premiums, total_label=None), expected).collect()
    found = {(r.line_of_business, r.method, r.accident_year): (r.bf_ultimate, r.bf_ibnr) for r in rows}
    assert found.pop(("Homeowners", "paid", 2020)) == (None, None)
    # 1000 of premium x 0.6 expected losses: half is unpaid (factor 2), a fifth unreported (factor 1.25).
    assert found == {
        ("Auto", "paid", 2020): (pytest.approx(700), pytest.approx(0)),
        ("Auto", "incurred", 2020): (pytest.approx(820), pytest.approx(120)),
        ("Auto", "paid", 2021): (pytest.approx(400), pytest.approx(-300)),
    }


def test_ultimate_over_premium_of_the_accident_year(reserves, premiums):
    rows = mt.ultimate_loss_ratio(reserves, mt.premium_by_line_year(premiums)).where("method = 'paid'").collect()
    found = {(r.line_of_business, r.accident_year): (r.earned_premium, r.ultimate_loss_ratio) for r in rows}
    assert found == {
        ("Auto", 2020): (1000, pytest.approx(0.8)),
        ("Auto", 2021): (0, None),
        ("Homeowners", 2020): (500, pytest.approx(1.6)),
        ("All lines", 2020): (1600, pytest.approx(1.0)),  # premium of an unnamed line counts in the total
    }
