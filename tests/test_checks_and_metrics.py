"""Each check with a row that must fire and one that must not; metrics with figures worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date

import pytest

from reservekit.operators import checks, metrics

D = date


def rows(df):
    return sorted(tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def claims(spark):
    return spark.createDataFrame(
        [
            (1, 10, D(2020, 1, 5), D(2020, 1, 9), 2020, "Closed", D(2020, 6, 1)),  # all in order
            (2, 10, D(2020, 3, 1), D(2020, 2, 1), 2020, "Closed", D(2020, 7, 1)),  # reported before it happened
            (3, 11, D(2019, 5, 1), D(2019, 5, 2), 2020, "Open", None),  # outside cover, wrong accident year
            (4, 99, D(2020, 5, 1), D(2021, 5, 2), 2020, "Open", None),  # unknown policy, reported late
        ],
        "claim_id bigint, policy_id bigint, accident_date date, report_date date, accident_year int, status string, closed_date date",
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame(
        [
            (1, 1, D(2020, 1, 9), "OPEN", 0.0, 100.0),
            (2, 1, D(2020, 6, 1), "CLOSE", 90.0, -100.0),
            (3, 2, D(2020, 2, 1), "OPEN", 0.0, 50.0),
            (4, 2, D(2020, 7, 2), "CLOSE", 60.0, -40.0),  # 10 of reserve stay; the header says 1 July
            (5, 3, D(2019, 5, 1), "OPEN", 0.0, 70.0),  # a day before the report
            (6, 3, D(2019, 6, 1), "PAYMENT", -5.0, -80.0),  # negative payment, reserve below zero
            (7, 5, D(2022, 1, 1), "CLOSE", 0.0, 0.0),  # no such claim
        ],
        "transaction_id bigint, claim_id bigint, transaction_date date, transaction_type string, paid_amount double, case_reserve_change double",
    ).selectExpr("* except (paid_amount, case_reserve_change)", "cast(paid_amount as decimal(18,2)) paid_amount",
                 "cast(case_reserve_change as decimal(18,2)) case_reserve_change")


@pytest.fixture(scope="module")
def truth(spark):
    return spark.createDataFrame(
        [(1, "Auto", 90.0, True), (2, "Auto", 75.0, True), (3, "Auto", 0.0, True), (6, "Home", 10.0, True), (7, "Home", 1.0, False)],
        "claim_id bigint, line_of_business string, ultimate_loss double, is_reported boolean",
    ).selectExpr("* except (ultimate_loss)", "cast(ultimate_loss as decimal(18,2)) ultimate_loss")


@pytest.fixture(scope="module")
def windows(spark):
    return spark.createDataFrame(
        [
            (10, "Auto", D(2020, 1, 1), D(2020, 12, 31), 366.0, 1, False),
            (11, "Auto", D(2020, 1, 1), D(2020, 6, 30), 0.0, 1, False),  # no premium, and ends early though in force
            (12, "Home", D(2020, 1, 1), D(2021, 1, 1), 10.0, 0, True),  # past the window, no active year
        ],
        "policy_id bigint, line_of_business string, effective_date date, exposure_end_date date, annual_premium double, active_years int, is_lapsed boolean",
    )


def test_null_key_value_and_relation_checks(spark):
    parent = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id bigint, kind string")
    child = spark.createDataFrame([(5, 1), (6, 3), (7, 3), (8, None)], "cid bigint, id bigint")
    tables = {"parent": parent, "child": child}
    assert rows(checks.not_null(tables, {"parent": ["id", "kind"]})) == [("parent", "kind", 1)]
    assert rows(checks.unique_keys(tables, {"parent": "id", "child": "cid"})) == [("parent", 1, 2)]
    assert rows(checks.accepted_values(tables, [("parent", "kind", ["b"])])) == [("parent", "kind", "a", 2)]
    assert rows(checks.accepted_values(tables, [("parent", "kind", ["a"])])) == []
    assert rows(checks.relationships(tables, [("child", "id", "parent", "id")])) == [("child.id", 3, 2)]


def test_ledger_checks(claims, ledger, truth):
    assert rows(checks.closed_claims_no_reserve(claims, ledger)) == [(2, 10.0)]
    order = {tuple(r) for r in checks.dates_in_order(claims, ledger).collect()}
    assert order == {(2, None, "report_before_accident"), (3, 5, "transaction_before_report")}
    assert rows(checks.balances_non_negative(ledger)) == [(6, 3, "negative_payment"), (6, 3, "negative_reserve")]
    assert rows(checks.status_matches_ledger(claims, ledger)) == [(2, "closed_date")]
    assert rows(checks.settled_book_reconciles(ledger, truth)) == [(2, 60.0, 10.0, 75.0)]
    assert rows(checks.one_open_per_claim(claims, ledger)) == [(3, "open_count"), (4, "open_count"), (5, "no_claim")]


def test_valuation_check(claims, ledger, truth):
    assert rows(checks.valuation_respected(claims, ledger, truth, D(2020, 12, 31))) == [
        (4, "claim_after_valuation"),
        (4, "claim_not_in_truth"),
        (6, "truth_not_in_claims"),
        (7, "transaction_after_valuation"),
    ]


def test_exposure_checks(spark, claims, windows, truth):
    assert rows(checks.policies_valid(windows, D(2020, 12, 31))) == [
        (11, "in_force_ends_early"),
        (11, "premium"),
        (12, "active_years"),
        (12, "window"),
    ]
    assert rows(checks.claims_within_exposure(claims, windows, truth)) == [
        (3, "accident_year"),
        (3, "outside_window"),
        (3, "ultimate"),
    ]
    premiums = spark.createDataFrame(
        [(10, D(2020, 1, 1), 31, 31.08), (10, D(2021, 1, 1), 31, 31.08), (11, D(2020, 1, 1), 0, 0.0), (12, D(2020, 1, 1), 365, 10.5)],
        "policy_id bigint, earned_period date, earned_days int, earned_premium double",
    )
    carrying = premiums.join(windows.select("policy_id", "effective_date", "exposure_end_date", "annual_premium"), "policy_id")
    for given in ((premiums, windows), (carrying,)):
        assert rows(checks.premiums_within_exposure(*given)) == [
            (10, D(2021, 1, 1), "outside_window"),
            (11, D(2020, 1, 1), "days"),
            (11, D(2020, 1, 1), "premium"),
        ]
        assert [r.policy_id for r in checks.premium_pro_rata(*given).collect()] == [12]  # 10.50 against 10.00


def test_metrics(spark, truth, windows):
    premiums = spark.createDataFrame([("Auto", 100.0), ("Auto", 230.0), ("Pet", 5.0)], "line_of_business string, earned_premium double")
    ratios = {r.line_of_business: r.loss_ratio for r in metrics.loss_ratio(truth, premiums).collect()}
    assert ratios == {"Auto": 0.5, "Home": None, "Pet": None}
    frequency = {r.line_of_business: (r.claims, r.exposure_years, r.frequency) for r in metrics.claim_frequency(truth, windows).collect()}
    # Auto: 366 + 182 days, three claims; Home: 367 days, two claims.
    assert frequency["Auto"] == (3, pytest.approx(548 / 365), pytest.approx(3 * 365 / 548))
    assert frequency["Home"] == (2, pytest.approx(367 / 365), pytest.approx(2 * 365 / 367))


def test_maturity_and_severity(spark, truth):
    ledger = spark.createDataFrame(
        [(1, "Auto", 2020, 30.0, 60.0), (1, "Auto", 2020, 3.0, -27.0), (2, "Auto", 2020, 0.0, 7.0)],
        "claim_id bigint, line_of_business string, accident_year int, paid_amount double, incurred_change double",
    ).selectExpr("claim_id", "line_of_business", "accident_year", "cast(paid_amount as decimal(18,2)) paid_amount",
                 "cast(incurred_change as decimal(18,2)) incurred_change")
    severity = metrics.claim_severity(ledger).first().asDict()
    assert 20.0 in [float(v) for v in severity.values() if not isinstance(v, str)]  # (33 + 7) / 2 claims
    auto = next(r for r in metrics.development_maturity(ledger, truth).collect() if r.line_of_business == "Auto").asDict()
    shares = [v for v in auto.values() if isinstance(v, float)]
    assert shares == [pytest.approx(33 / 165), pytest.approx(40 / 165)]


def test_dense_keys_are_proved_unique_without_counting_each(spark):
    def failures(ids, kind="bigint"):
        rows = spark.createDataFrame([(i,) for i in ids], f"id {kind}")
        parents = {"parent": spark.createDataFrame([(1,), (1,), (2,)], "key bigint")}
        tests = [("id", "unique", None), ("id", "relationships", "parent")]
        return {r.test: r.failures for r in checks.column_test_failures("m", rows, tests, parents).collect()}

    assert failures([1, 2, None, None]) == {"unique": 0, "relationships": 0}
    assert failures([-1, -1, 63, 64, 64, 64, 1]) == {"unique": 2, "relationships": 6}
    assert failures([7, 7, 1], "int") == {"unique": 1, "relationships": 2}
    assert failures([]) == {"unique": 0, "relationships": 0}
    plan = checks._repeated(spark.range(1000), "id")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_dense_parent_keys_are_looked_up_in_blocks(spark):
    def orphans(children, parents, kind="bigint"):
        tables = {
            "child": spark.createDataFrame([(i,) for i in children], f"key {kind}"),
            "parent": spark.createDataFrame([(i,) for i in parents], "key bigint"),
        }
        found = checks.relationships(tables, [("child", "key", "parent", "key")])
        return found, {(r.relation, r.orphan_value): r.rows for r in found.collect()}

    top = 2**63 - 1
    found, rows = orphans([1, 1, None, 63, 64, 64, -1, -64, -65, top, -top - 1, 200], [1, 1, 63, None, -64, 65])
    assert rows == {("child.key", v): n for v, n in {64: 2, -1: 1, -65: 1, top: 1, -top - 1: 1, 200: 1}.items()}
    assert "_block" in found._jdf.queryExecution().executedPlan().toString()
    assert orphans([5, 6, 6], [5], "int")[1] == {("child.key", 6): 2}
    assert orphans([1], [])[1] == {("child.key", 1): 1}


def test_reasons_are_listed_only_for_rows_that_break_a_rule(spark):
    numbers = spark.createDataFrame([(1, 5), (2, None), (3, -5), (4, -50)], "id int, n int")
    found = checks._reasons(numbers, "id", {"negative": numbers.n < 0, "large": numbers.n < -9})
    assert rows(found) == [(3, "negative"), (4, "large"), (4, "negative")]
    assert "lambda" not in found._jdf.queryExecution().executedPlan().toString()
