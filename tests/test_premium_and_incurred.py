"""Staged premiums, premium by state and month, and the incurred loss ratio."""

from __future__ import annotations

from pyspark.sql import functions as F

from reservekit.plans import portfolio


def test_premium_by_state_adds_up_to_the_monthly_rows(spark, small_book):
    monthly = portfolio.monthly_premium(spark, small_book).agg(F.sum("earned_premium"), F.sum("earned_days")).first()
    found = portfolio.premium_by_state_month_job(spark, small_book)
    total = found.agg(F.sum("earned_premium"), F.sum("exposure_years")).first()
    assert total[0] == monthly[0] and abs(total[1] - monthly[1] / 365) < 1e-6
    assert found.count() == found.select("state", "earned_period").distinct().count()


def test_incurred_ratio_totals_match_its_lines(spark, small_book):
    rows = portfolio.incurred_loss_ratio_job(spark, small_book).collect()
    for value in ("incurred_to_date", "earned_premium"):
        lines = sum(r[value] or 0 for r in rows if r["line_of_business"] != "All lines")
        assert lines == sum(r[value] or 0 for r in rows if r["line_of_business"] == "All lines") != 0


def test_staged_premiums_are_dated_and_unique(spark, small_book):
    staged = portfolio.stage_premiums_job(spark, small_book)
    assert dict(staged.dtypes)["created_at"] == "timestamp_ntz"
    assert staged.where("created_at is null").count() == 0
    assert staged.count() == staged.select("premium_id").distinct().count() > 0
