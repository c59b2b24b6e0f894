"""Exposure and earned premium of written policies.

The rules are deterministic functions of each policy row, so every operator
here is a projection or an ``explode`` of a sequence: no shuffle, and the
expansion (about 12 rows per policy year for premium) happens inside the map
task that read the policy.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservekit.functions import MONEY, anniversary
from reservekit.operators.keys import assign_dense_keys

DEFAULT_WINDOW_END = date(2025, 12, 31)
CENT = Decimal("0.01")
PREMIUM_SOURCE = ("policy_id", "effective_date", "exposure_end_date", "annual_premium", "line_of_business", "state")


def exposure_window(policies: DataFrame, window_end: date = DEFAULT_WINDOW_END) -> DataFrame:
    """Add ``active_years``, ``is_lapsed`` and ``exposure_end_date`` to each policy.

    ``max_years = year(W) - year(effective) + 1``; ``active_years`` is
    ``years_to_lapse`` capped at ``max_years`` (``max_years`` when null);
    ``is_lapsed = years_to_lapse < max_years`` (false when null, strict so a
    lapse due after the window is not one); the window ends the day before
    ``min(anniversary(active_years), W + 1)``. Policies starting after W are
    left out.
    """
    w = F.lit(window_end)
    max_years = F.year(w) - F.year("effective_date") + 1
    ytl = F.col("years_to_lapse")
    active = F.when(ytl.isNull(), max_years).otherwise(F.least(ytl, max_years))
    end = F.date_sub(F.least(anniversary("effective_date", F.col("active_years")), F.lit(window_end + timedelta(days=1))), 1)
    return (
        policies.filter(F.col("effective_date") <= w)
        .withColumn("active_years", active.cast("int"))
        .withColumn("is_lapsed", F.coalesce(ytl < max_years, F.lit(False)))
        .withColumn("exposure_end_date", end)
    )


def policy_anniversaries(windows: DataFrame) -> DataFrame:
    """One row per policy and k = 1..active_years with the k-th anniversary."""
    return windows.select(
        "policy_id",
        F.explode(F.sequence(F.lit(1), F.col("active_years"))).alias("k"),
        "effective_date",
    ).filter(F.col("k") >= 1).select(
        "policy_id", F.col("k").cast("int"), anniversary("effective_date", F.col("k")).alias("anniversary_date")
    )


def policy_years(windows: DataFrame, frequency: float | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per policy year k = 0..active_years-1 with its exposure fraction.

    ``exposure_days`` is the part of the year inside the window,
    ``full_days`` the real length of the year (365 or 366), counted between
    anniversaries of the original date. Given an annual claim ``frequency``,
    ``expected_claims = exposure_fraction x frequency`` is added. Columns of
    the policy named in ``keep`` are carried along.
    """
    years = windows.filter(F.col("active_years") >= 1).select(
        "policy_id",
        "effective_date",
        "exposure_end_date",
        *keep,
        F.explode(F.sequence(F.lit(0), F.col("active_years") - 1)).alias("policy_year"),
    )
    start = anniversary("effective_date", F.col("policy_year"))
    nxt = anniversary("effective_date", F.col("policy_year") + 1)
    end = F.least(F.date_sub(nxt, 1), F.col("exposure_end_date"))
    out = years.select(
        "policy_id",
        F.col("policy_year").cast("int"),
        start.alias("year_start"),
        end.alias("year_end"),
        (F.datediff(end, start) + 1).cast("int").alias("exposure_days"),
        F.datediff(nxt, start).cast("int").alias("full_days"),
        *keep,
    ).withColumn("exposure_fraction", F.col("exposure_days").cast("double") / F.col("full_days"))
    if frequency is not None:
        out = out.withColumn("expected_claims", F.col("exposure_fraction") * F.lit(float(frequency)))
    return out


def earned_premium(windows: DataFrame, keyed: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per policy and calendar month in force, without keys.

    ``earned_days`` is the overlap of the month with the cover window;
    ``earned_premium = annual_premium x earned_days / 365`` rounded half away
    from zero to the cent. The sum is done in integer cents:
    ``sign(n) * floor((2|n| + 365) / 730)`` with ``n = cents x days`` is the
    exact rounding, and since 365 is odd no exact half cent occurs. Always
    dividing by 365 means a full leap year earns 366/365 of the premium; no
    true-up is made. Non-positive premiums pass through.

    With ``keyed``, ``premium_id`` numbers the rows 1, 2, ... in (policy,
    month) order over the whole output. Each policy knows how many months it
    expands into, so the policies (not the roughly forty times as many
    premium rows) are ranked with weights, and each month adds its position.
    Columns of the policy named in ``keep`` are carried along.
    """
    base = windows.filter(F.col("exposure_end_date") >= F.col("effective_date"))
    # What holds for a whole policy is worked out before it expands into months.
    n_months = F.months_between(F.trunc("exposure_end_date", "month"), F.trunc("effective_date", "month")) + 1
    per_policy = {
        "_cents": F.round(F.col("annual_premium").cast("double") * 100).cast("long"),
        "_months": n_months.cast("long"),
        "_first_month": F.trunc("effective_date", "month"),
    }
    base = base.select(*dict.fromkeys([*PREMIUM_SOURCE, *keep]), *[c.alias(name) for name, c in per_policy.items()])
    if keyed:
        base = assign_dense_keys(base, ["policy_id"], "_first_id", weight="_months")
    rows = base.select(
        *base.columns,
        F.explode(F.sequence(F.lit(0), F.col("_months").cast("int") - 1)).alias("_month_no"),
    ).withColumn("earned_period", F.add_months("_first_month", F.col("_month_no")))
    overlap_end = F.least(F.last_day("earned_period"), F.col("exposure_end_date"))
    overlap_start = F.greatest(F.col("earned_period"), F.col("effective_date"))
    days = (F.datediff(overlap_end, overlap_start) + 1).cast("long")
    n = F.col("_cents") * days
    earned_cents = F.signum(n).cast("long") * F.floor((F.abs(n) * 2 + 365) / F.lit(730)).cast("long")
    ids = [(F.col("_first_id") + F.col("_month_no")).cast("bigint").alias("premium_id")] if keyed else []
    return rows.select(
        *ids,
        "policy_id",
        "earned_period",
        F.year("earned_period").cast("int").alias("earned_year"),
        days.cast("int").alias("earned_days"),
        (earned_cents.cast("decimal(18,0)") * F.lit(CENT)).cast(MONEY).alias("earned_premium"),
        "line_of_business",
        "state",
        *keep,
    )
