"""Exposure, premium and claim accounting on small hand-made inputs."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reservekit.operators import exposure as ex
from reservekit.operators import keys
from reservekit.operators.keys import assign_dense_keys
from reservekit.operators.running import ledger_running_sums

END = date(2023, 12, 31)


@pytest.fixture(scope="module")
def windows(spark):
    # Made-up policies covering a leap-day start, a full leap year and a clipped window.
    rows = [
        (1, date(2020, 2, 29), "Auto", "TX", 1200.00, 1),
        (2, date(2020, 1, 1), "Auto", "TX", 3650.00, 1),
        (3, date(2022, 7, 15), "Auto", "TX", 730.00, 2),
        (4, date(2024, 1, 1), "Auto", "TX", 100.00, None),
    ]
    df = spark.createDataFrame(
        rows, "policy_id bigint, effective_date date, line_of_business string, state string, annual_premium double, years_to_lapse int"
    )
    return ex.exposure_window(df, END).cache()


def test_exposure_windows(windows):
    got = {r.policy_id: (r.exposure_end_date, r.is_lapsed) for r in windows.collect()}
    assert got == {
        1: (date(2021, 2, 27), True),
        2: (date(2020, 12, 31), True),
        3: (date(2023, 12, 31), False),
    }


def test_earned_premium(windows):
    rows = ex.earned_premium(windows).collect()
    by_policy = {}
    for r in rows:
        by_policy.setdefault(r.policy_id, []).append(r)
    summary = {
        p: (len(v), sum(r.earned_days for r in v), float(sum(r.earned_premium for r in v)))
        for p, v in by_policy.items()
    }
    assert summary == {1: (13, 365, 1200.02), 2: (12, 366, 3660.00), 3: (18, 535, 1070.00)}
    first = sorted(by_policy[1], key=lambda r: r.earned_period)
    assert float(first[0].earned_premium) == 3.29 and float(first[-1].earned_premium) == 88.77


def test_policy_years_and_anniversaries(windows):
    years = {(r.policy_id, r.policy_year): (r.exposure_days, r.full_days) for r in ex.policy_years(windows).collect()}
    assert years[(3, 0)] == (365, 365)
    assert years[(3, 1)] == (170, 366)
    anniversaries = {(r.policy_id, r.k): r.anniversary_date for r in ex.policy_anniversaries(windows).collect()}
    assert anniversaries[(1, 1)] == date(2021, 2, 28)


def test_leap_day_renews_on_leap_day(spark):
    df = spark.createDataFrame([(1, date(2020, 2, 29), "Auto", "TX", 1.0, None)],
                               "policy_id bigint, effective_date date, line_of_business string, state string, annual_premium double, years_to_lapse int")
    got = {r.k: r.anniversary_date for r in ex.policy_anniversaries(ex.exposure_window(df, date(2025, 12, 31))).collect()}
    assert got[1] == date(2021, 2, 28) and got[4] == date(2024, 2, 29)


def test_running_sums_match_a_plain_window_with_a_hot_claim(spark):
    rng = random.Random(7)
    rows = []
    tid = 0
    # Made-up ledger: claim 1 holds most events, with many on the same day.
    for claim, n in [(1, 3000), (2, 40), (3, 5)]:
        for _ in range(n):
            tid += rng.randint(1, 9000)
            day = date(2020, 1, 1) + timedelta(days=rng.randint(0, 30))
            rows.append((tid, claim, day, rng.randint(-50, 500) / 100.0, rng.randint(-500, 500) / 100.0))
    df = spark.createDataFrame(rows, "transaction_id bigint, claim_id bigint, transaction_date date, paid_amount double, case_reserve_change double")
    df = df.select("*", F.col("paid_amount").cast("decimal(18,2)").alias("p"), F.col("case_reserve_change").cast("decimal(18,2)").alias("r"))
    fast = ledger_running_sums(df, ["p", "r"], bucket_bits=4)
    w = Window.partitionBy("claim_id").orderBy("transaction_date", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    slow = df.select("transaction_id", F.sum("p").over(w).alias("sp"), F.sum("r").over(w).alias("sr"))
    joined = fast.join(slow, "transaction_id")
    assert joined.count() == len(rows)
    assert joined.filter((F.col("p_running") != F.col("sp")) | (F.col("r_running") != F.col("sr"))).count() == 0


def test_dense_keys_are_a_global_rank(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 5), i, rng.randint(0, 10**9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "claim_id bigint, seq int, noise bigint").repartition(7)
    keyed = assign_dense_keys(df, ["claim_id", "seq"], "k", offset=100, num_partitions=5)
    expected = df.select("claim_id", "seq", F.row_number().over(Window.orderBy("claim_id", "seq")).alias("rn"))
    joined = keyed.join(expected, ["claim_id", "seq"])
    assert joined.filter(F.col("k") != F.col("rn") + 100).count() == 0
    assert keyed.count() == 2000


def test_running_extreme_is_lag_and_lead_with_a_hot_key(spark):
    from datetime import datetime

    from reservekit.operators.running import running_extreme

    rng = random.Random(11)
    rows = []
    # Made-up endorsements: policy 1 holds most rows, many sharing an instant.
    for policy, n in [(1, 2000), (2, 30), (3, 1)]:
        for i in range(n):
            ts = datetime(2024, 1, 1 + rng.randint(0, 3), rng.randint(0, 1), 0, 0)
            rows.append((policy, ts, rng.randint(0, 1), i, rng.randint(0, 100)))
    df = spark.createDataFrame(rows, "policy_id bigint, ts timestamp, prio int, uid int, v int")
    levels = [F.to_date("ts"), F.col("ts")]
    fine = F.struct("prio", "uid")
    value = F.struct("ts", "prio", "uid", "v")
    got = running_extreme(df, "policy_id", levels, fine, value, "prev", before=True)
    got = running_extreme(got, "policy_id", levels, fine, value, "next", before=False)
    w = Window.partitionBy("policy_id").orderBy("ts", "prio", "uid")
    want = df.select(
        "policy_id", "ts", "prio", "uid",
        F.lag("v").over(w).alias("lag_v"), F.lead("v").over(w).alias("lead_v"),
    )
    joined = got.join(want, ["policy_id", "ts", "prio", "uid"])
    assert joined.count() == len(rows)
    bad = joined.filter(
        ~F.col("prev.v").eqNullSafe(F.col("lag_v")) | ~F.col("next.v").eqNullSafe(F.col("lead_v"))
    )
    assert bad.count() == 0


def test_policy_history_follows_items_one_by_one(spark):
    from datetime import datetime, timedelta

    from reservekit.operators.silver import policy_history

    rng = random.Random(17)
    start, current, updates = datetime(2024, 1, 1), [], []
    # Made-up endorsements: policy 1 holds most, some share an instant, some restate the terms in force.
    for policy, n in [(1, 1500), (2, 30), (3, 0)]:
        current.append((policy, start + timedelta(hours=20), "Auto", None, 100.0))
        for _ in range(n):
            at = start + timedelta(minutes=15 * rng.randint(0, 800))
            updates.append((len(updates), policy, at, "Auto", rng.choice([None, "TX"]), rng.choice([100.0, 100.004, 101.0])))
    updates += [updates[0], (9999, 8, start, "Auto", "TX", 1.0)]
    got = policy_history(
        spark.createDataFrame(current, "policy_id long, created_at timestamp, line_of_business string, state string, annual_premium double"),
        spark.createDataFrame(updates, "update_id long, policy_id long, updated_at timestamp, line_of_business string, state string, annual_premium double"),
    )
    expected = []
    for policy, created, *terms in current:
        items = [(created, 0, 0, terms)] + [(u[2], 1, u[0], list(u[3:])) for u in set(updates) if u[1] == policy]
        versions = []
        for at, _, _, (line, state, premium) in sorted(items, key=lambda i: i[:3]):
            if not versions or versions[-1][1:] != (line, state, round(premium, 2)):
                versions.append((at, line, state, round(premium, 2)))
        ends = [v[0] for v in versions[1:]] + [None]
        expected += [(policy, k + 1, v[0], end, *v[1:], end is None) for k, (v, end) in enumerate(zip(versions, ends))]
    rows = sorted(got.collect(), key=lambda r: (r.policy_id, r.version))
    assert [(*r[:6], float(r.annual_premium), r.is_current) for r in rows] == expected


def test_weighted_dense_keys_reserve_consecutive_blocks(spark):
    rng = random.Random(5)
    rows = [(i * 7 + rng.randint(0, 6), rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "parent bigint, n bigint").repartition(9)
    keyed = assign_dense_keys(df, ["parent"], "first", offset=10, num_partitions=4, weight="n").collect()
    expected, running = {}, 10
    for parent, n in sorted(rows):
        expected[parent] = running + 1
        running += n
    assert {r.parent: r.first for r in keyed} == expected


def test_parents_are_dealt_by_the_rows_they_expand_into(spark, monkeypatch):
    monkeypatch.setattr(keys, "LARGEST_TASK", 1000)
    parents = spark.range(400).withColumn("children", F.lit(50))
    numbered = keys.assign_dense_keys(parents, ["id"], "first", weight="children")
    per_task = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert numbered.where(F.col("first") == F.col("id") * 50 + 1).count() == 400
    assert max(per_task) * 50 <= 3000  # dealt by hash, so not quite evenly


def test_premium_months_follow_from_their_number(spark):
    policy = (7, date(2024, 1, 31), date(2024, 3, 1), 365.0, "Auto", "TX")
    columns = "policy_id bigint, effective_date date, exposure_end_date date, annual_premium double, line_of_business string, state string"
    premium = ex.earned_premium(spark.createDataFrame([policy], columns))
    assert [(r.earned_period, r.earned_days) for r in premium.orderBy("earned_period").collect()] == [
        (date(2024, 1, 1), 1), (date(2024, 2, 1), 29), (date(2024, 3, 1), 1)
    ]
    assert "INTERVAL" not in premium._jdf.queryExecution().executedPlan().toString()
