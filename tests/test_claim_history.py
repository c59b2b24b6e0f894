"""Claims over time, policyholders and standard errors, against plain counts and figures worked out by hand."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from math import sqrt

import pytest
from pyspark.sql import functions as F

from reservekit.operators import claim_history as ch
from reservekit.operators import holders as hd
from reservekit.operators.uncertainty import reserve_standard_error
from reservekit.plans import claims as jobs
from reservekit.plans import reserving
from reservekit.plans.portfolio import policy_windows

UTC = timezone.utc


def test_terms_of_the_accident_day_hold_even_if_changed_that_day(spark):
    history = [
        (1, 1, datetime(2020, 1, 1, tzinfo=UTC), "Auto", "TX", 100.0),
        (1, 2, datetime(2020, 6, 1, 23, 59, tzinfo=UTC), "Auto", "TX", 200.0),
        (1, 3, datetime(2020, 6, 2, tzinfo=UTC), "Auto", "CA", 300.0),
    ]
    schema = "policy_id long, version int, valid_from timestamp, line_of_business string, state string, annual_premium double"
    rows = [(1, date(2019, 12, 31)), (1, date(2020, 5, 31)), (1, date(2020, 6, 1)), (1, date(2020, 6, 2)), (2, date(2021, 1, 1))]
    claims = [(i, policy, day) for i, (policy, day) in enumerate(rows)]
    claims += [(100 + i, 1, date(2021, 1, 1)) for i in range(9000)]  # one policy with most of the claims
    claims = spark.createDataFrame(claims, "claim_id long, policy_id long, accident_date date")
    found = {r.claim_id: r.policy_version for r in ch.claims_at_policy_version(claims, spark.createDataFrame(history, schema)).collect()}
    assert [found[i] for i in range(5)] == [None, 1, 2, 3, None]
    assert len(found) == 9005 and all(found[100 + i] == 3 for i in range(9000))


def test_settlement_curve_by_hand(spark):
    # Ten days after report one of three claims settles; one leaves unsettled at 20 days, the last settles at 40.
    start = date(2025, 11, 1)
    claims = [(1, "Auto", start), (2, "Auto", date(2025, 12, 11)), (3, "Auto", start), (4, "Home", start)]
    ledger = [(1, "CLOSE", start + timedelta(10)), (1, "CLOSE", start + timedelta(30)), (3, "CLOSE", start + timedelta(40))]
    ledger += [(2, "close", start), (4, "CLOSE", date(2026, 1, 1))]
    rows = ch.settlement_curve(
        spark.createDataFrame(claims, "claim_id long, line_of_business string, report_date date"),
        spark.createDataFrame(ledger, "claim_id long, transaction_type string, transaction_date date"),
        date(2025, 12, 31),
    )
    found = [tuple(r) for r in rows.orderBy("days").collect()]
    assert found == [("Auto", 10, 3, 1, pytest.approx(2 / 3)), ("Auto", 40, 1, 1, 0.0)]


def test_peak_cover_matches_a_count_day_by_day(spark, small_book):
    in_force = defaultdict(lambda: defaultdict(list))
    for r in policy_windows(spark, small_book).where("policy_holder_id % 3 = 0 or policy_holder_id < 40").collect():
        for k in range((r.exposure_end_date - r.effective_date).days + 1):
            in_force[r.policy_holder_id][r.effective_date + timedelta(k)].append(round(r.annual_premium * 100))
    found = {r.policy_holder_id: r for r in jobs.peak_cover_per_holder_job(spark, small_book).collect()}
    assert in_force
    for holder, days in in_force.items():
        day = min(days, key=lambda d: (-sum(days[d]), d))
        r = found[holder]
        assert (r.peak_date, round(r.peak_premium * 100), r.policies) == (day, sum(days[day]), len(days[day]))


def test_claims_are_paired_across_bucket_borders(spark):
    days = [0, 3, 4, 7, 8, 11, 40]
    claims = [(i, i % 2, " Auto" if i % 3 else "auto", date(2020, 1, 1) + timedelta(d)) for i, d in enumerate(days)]
    claims = spark.createDataFrame(claims, "claim_id long, policy_id long, line_of_business string, accident_date date")
    policies = spark.createDataFrame([(0, 7), (1, 7)], "policy_id long, policy_holder_id long")
    ledger = spark.createDataFrame([(1, 5.5)], "claim_id long, incurred_change double")
    found = [(r.claim_id, r.other_claim_id, r.days_apart) for r in ch.probable_duplicates(claims, policies, ledger).collect()]
    close = [(i, j, days[j] - days[i]) for i in range(7) for j in range(i + 1, 7) if days[j] - days[i] <= 3]
    assert sorted(found) == close


def test_claimants_come_from_stored_parts_within_the_stated_error(spark, book, scratch_dir):
    path = f"{scratch_dir}/parts"
    found = {(r.line_of_business, r.period_end): r for r in jobs.claimants_by_period_job(spark, book, path).collect()}
    claims = jobs._claims(spark, book, "policy_id", "line_of_business", "report_date").join(jobs._holders(spark, book), "policy_id")
    rows = claims.select("line_of_business", "report_date", "policy_holder_id").collect()
    for line, end in [("All lines", date(2020, 6, 30)), ("Auto", date(2018, 2, 28)), ("All lines", date(2025, 12, 31))]:
        start = date(end.year - 1, end.month % 12 + 1, 1) if end.month < 12 else date(end.year, 1, 1)
        chosen = [r.policy_holder_id for r in rows if start <= r.report_date <= end and line in ("All lines", r.line_of_business)]
        got, exact = found[line, end], len(set(chosen))
        assert got.claims == len(chosen)
        assert abs(got.claimants - exact) <= max(1, 0.05 * exact)
    assert hd.claimants_by_period(spark, path).count() == len(found)


def test_late_rows_appear_only_from_their_arrival(spark):
    rows = [
        ("Auto", date(2020, 5, 1), 10.0, 15.0, datetime(2020, 5, 2)),
        ("Auto", date(2020, 6, 1), 1.0, 2.0, datetime(2022, 1, 1)),
        (None, date(2021, 6, 1), 5.0, 5.0, datetime(2021, 12, 31, 23, 59)),
    ]
    schema = "line_of_business string, transaction_date date, paid_amount decimal(18,2), incurred_change decimal(18,2), created_at timestamp_ntz"
    from decimal import Decimal

    rows = [(line, day, Decimal(paid), Decimal(incurred), at) for line, day, paid, incurred, at in rows]
    found = {
        (r.valuation_date.year, r.known_date.year, r.line_of_business): (r.transactions, r.paid_to_date, r.restated)
        for r in ch.ledger_as_known_at(spark.createDataFrame(rows, schema)).collect()
    }
    assert found[2020, 2020, "Auto"] == found[2020, 2021, "Auto"] == (1, 10, 0)
    assert found[2020, 2022, "Auto"] == (2, 11, 2)
    assert found[2021, 2021, None] == (1, 5, 0) and (2020, 2021, None) not in found
    assert found[2021, 2022, "All lines"] == (3, 16, 2)


def _errors_by_hand(triangle: dict[int, list[float]]) -> dict[int, tuple[float, float | None]]:
    """Projected loss and standard error per accident year of a full triangle, step by step."""
    last = max(map(len, triangle.values()))
    factor, volume, variance = {}, {}, {}
    for k in range(1, last):
        pairs = [(c[k - 1], c[k]) for c in triangle.values() if len(c) > k]
        factor[k] = sum(b for _, b in pairs) / sum(a for a, _ in pairs)
        volume[k] = sum(a for a, _ in pairs if a > 0)
        squares = [a * (b / a - factor[k]) ** 2 for a, b in pairs if a > 0]
        if len(squares) > 1:
            variance[k] = sum(squares) / (len(squares) - 1)
        else:
            one, two = variance[k - 1], variance[k - 2]
            variance[k] = min(one**2 / two, one, two) if two else 0
    out = {}
    for year, known in triangle.items():
        loss, spread = known[-1], 0.0
        for k in range(len(known), last):
            spread += variance[k] / factor[k] ** 2 * (1 / loss + 1 / volume[k])
            loss *= factor[k]
        out[year] = (loss, loss * sqrt(spread))
    return out


def test_standard_errors_follow_the_formula(spark):
    # A made-up triangle of four years; the last step is known from one year alone.
    cumulative = {2018: [100.0, 160.0, 180.0, 185.0], 2019: [120.0, 180.0, 210.0], 2020: [90.0, 150.0], 2021: [110.0]}
    rows = [
        ("Auto", "paid", year, age + 1, amount, age + 1 == len(known))
        for year, known in cumulative.items()
        for age, amount in enumerate(known)
    ]
    schema = "line_of_business string, measure string, accident_year int, development_age int, cumulative_amount double, is_latest_diagonal boolean"
    found = {r.accident_year: (r.projected_loss, r.standard_error) for r in reserve_standard_error(spark.createDataFrame(rows, schema)).collect()}
    assert found == {year: pytest.approx(pair) for year, pair in _errors_by_hand(cumulative).items()}
    assert found[2018] == (185.0, 0.0)


def test_standard_errors_of_a_book(spark, book):
    rows = reserving.reserve_standard_error_job(spark, book)
    reserves = reserving.chain_ladder_reserve_job(spark, book)
    assert rows.count() == reserves.count()
    every = rows.where((F.col("line_of_business") == "All lines") & (F.col("accident_year") > 2016)).collect()
    assert all(0 < r.standard_error < r.projected_loss for r in every)
