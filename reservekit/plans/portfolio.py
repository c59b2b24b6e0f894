"""Exposure, premium and portfolio-metric jobs over a book folder."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservekit.functions import ratio
from reservekit.functions.columns import money
from reservekit.operators import exposure as ex
from reservekit.operators import frequency_model as fm
from reservekit.operators import metrics as mt
from reservekit.operators.core_marts import core_marts
from reservekit.operators.staging import (
    current_policies,
    distinct_claims,
    distinct_transactions,
    stage_premiums,
    stage_truth,
)
from reservekit.plans.reserving import book_cells, staged_ledger, triangle_of
from reservekit.sources import sinks
from reservekit.sources.book import materialize, read_table, work_dir, write_result

WINDOW_END = ex.DEFAULT_WINDOW_END


def policy_windows(spark: SparkSession, root: str, window_end: date = WINDOW_END) -> DataFrame:
    """Current policies (latest correction per policy) with their cover windows."""
    return ex.exposure_window(current_policies(read_table(spark, root, "policies")), window_end)


def monthly_premium(spark: SparkSession, root: str, window_end: date = WINDOW_END) -> DataFrame:
    """Monthly earned premium rows of the current policies, without keys."""
    return ex.earned_premium(policy_windows(spark, root, window_end))


def exposure_windows_job(spark: SparkSession, root: str) -> DataFrame:
    """Cover window, years in force and lapse flag per current policy."""
    return policy_windows(spark, root).select(
        "policy_id", "effective_date", "line_of_business", "state", "active_years", "is_lapsed", "exposure_end_date"
    )


def policy_anniversaries_job(spark: SparkSession, root: str) -> DataFrame:
    """Renewal dates k = 1..active_years per policy, from the original date."""
    return ex.policy_anniversaries(policy_windows(spark, root))


def policy_year_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    """Policy years with their exposure fractions."""
    return ex.policy_years(policy_windows(spark, root))


def earned_premium_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly earned premium with dense ``premium_id`` in (policy, month) order."""
    rows = ex.earned_premium(policy_windows(spark, root), keyed=True)
    return rows.select(
        "premium_id",
        "policy_id",
        "earned_period",
        "earned_year",
        "earned_days",
        "earned_premium",
        "line_of_business",
        "state",
    )


def loss_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    """True ultimate losses over earned premium, per line."""
    truth = stage_truth(read_table(spark, root, "claims_truth"))
    return mt.loss_ratio(truth, monthly_premium(spark, root))


def incurred_loss_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    """Incurred losses to date over earned premium, per line and accident year, plus all lines.

    The ratio of a live book, whose true ultimates are not known yet.
    """
    columns = ["transaction_id", "line_of_business", "accident_year", "paid_amount", "case_reserve_change"]
    ledger = distinct_transactions(read_table(spark, root, "claim_transactions").select(*columns))
    incurred = money("paid_amount") + money("case_reserve_change")
    premium = monthly_premium(spark, root).withColumn("accident_year", F.col("earned_year").cast("int"))
    ledger = ledger.withColumns({"accident_year": F.col("accident_year").cast("int"), "incurred": incurred})
    by = ("is_total", "line_of_business", "accident_year")

    def per_line_and_total(rows: DataFrame, value: str, name: str) -> DataFrame:
        lines = rows.groupBy("line_of_business", "accident_year").agg(F.sum(value).cast("decimal(18,2)").alias(name))
        total = lines.groupBy("accident_year").agg(F.sum(name).cast("decimal(18,2)").alias(name))
        total = total.withColumns({"line_of_business": F.lit("All lines"), "is_total": F.lit(True)})
        return lines.withColumn("is_total", F.lit(False)).unionByName(total)

    losses = per_line_and_total(ledger, "incurred", "incurred_to_date")
    earned = per_line_and_total(premium, "earned_premium", "earned_premium")
    return mt.outer_by(losses, earned, by).select(
        "line_of_business",
        "accident_year",
        "incurred_to_date",
        "earned_premium",
        ratio("incurred_to_date", "earned_premium").alias("loss_ratio"),
    )


def premium_by_state_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Earned premium, policies and exposure per state and month: the base of state-level ratios.

    A policy has one row per month, so rows count policies and every task sends one sum per group.
    """
    return monthly_premium(spark, root).groupBy("state", "earned_period").agg(
        F.count("policy_id").alias("policies"),
        (F.sum("earned_days") / 365).alias("exposure_years"),
        F.sum("earned_premium").cast("decimal(18,2)").alias("earned_premium"),
    )


def stage_premiums_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored monthly premium rows of the book, typed for the warehouse.

    A row was created when its file was written, so the instant is not stored with every row.
    """
    stored = materialize(earned_premium_monthly_job(spark, root))
    return stage_premiums(stored.withColumn("created_at", F.col("_metadata.file_modification_time"))).select(
        "premium_id",
        "policy_id",
        "line_of_business",
        "state",
        "earned_period",
        "earned_year",
        "earned_days",
        "earned_premium",
        "created_at",
    )


def claim_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    """Claims per exposure year, per line."""
    truth = read_table(spark, root, "claims_truth")
    return mt.claim_frequency(truth, policy_windows(spark, root))


def lapse_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Lapse rate and persistency per line."""
    return mt.lapse_rate(policy_windows(spark, root))


def lapse_rate_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Lapse rate and persistency per policy state (null states one group)."""
    return mt.lapse_rate(policy_windows(spark, root), by=("state",))


def claim_frequency_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Claims per exposure year per policy state.

    Each claim takes the state of its policy's current row; exposure comes from
    the same current policies. Claims of unknown policies have no exposure: they
    are counted in a row of their own, with ``is_known_policy`` false. The
    truth table is summed per policy before the join, so a policy with very
    many claims reaches the join as one row.
    """
    windows = policy_windows(spark, root)
    per_policy = read_table(spark, root, "claims_truth").groupBy("policy_id").agg(F.count(F.lit(1)).alias("_claims"))
    known = windows.select("policy_id", "state", F.lit(True).alias("_known"))
    claims = per_policy.join(known, "policy_id", "left").withColumn("is_known_policy", F.col("_known").isNotNull())
    counts = claims.groupBy("state", "is_known_policy").agg(F.sum("_claims").alias("claims"))
    days = F.datediff("exposure_end_date", "effective_date") + 1
    exposure = windows.groupBy("state").agg((F.sum(days).cast("double") / 365).alias("exposure_years"))
    joined = mt.outer_by(counts, exposure.withColumn("is_known_policy", F.lit(True)), ("state", "is_known_policy"))
    return joined.select(
        "state",
        "is_known_policy",
        F.col("claims").cast("bigint").alias("claims"),
        "exposure_years",
        ratio("claims", "exposure_years").alias("frequency"),
    )


def _lags(spark: SparkSession, root: str) -> DataFrame:
    claims = distinct_claims(read_table(spark, root, "claims").select("claim_id", "report_date", "line_of_business"))
    ledger = read_table(spark, root, "claim_transactions").select("claim_id", "transaction_type", "transaction_date")
    return mt.settlement_lags(claims, ledger)  # copies of an event cannot change the first close


def settlement_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact median days from report to first close, per line."""
    return mt.settlement_lag(_lags(spark, root))


def approx_settlement_lag_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile settlement lag per line."""
    return mt.approx_settlement_lag_quantiles(_lags(spark, root))


def development_maturity_job(spark: SparkSession, root: str) -> DataFrame:
    """Paid and incurred to date as shares of the true ultimate, per line."""
    columns = ["transaction_id", "line_of_business", "paid_amount", "case_reserve_change"]
    ledger = staged_ledger(spark, root, columns=columns)
    truth = stage_truth(read_table(spark, root, "claims_truth"))
    return mt.development_maturity(ledger, truth)


def claim_severity_job(spark: SparkSession, root: str) -> DataFrame:
    """Average incurred loss per reported claim by line and accident year."""
    columns = ["transaction_id", "claim_id", "line_of_business", "accident_year", "paid_amount", "case_reserve_change"]
    return mt.claim_severity(staged_ledger(spark, root, columns=columns))


def ultimate_loss_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    """Chain ladder ultimate loss ratio against premium earned in the accident year."""
    reserves = triangle_of(book_cells(spark, root))[2]
    return mt.ultimate_loss_ratio(reserves, mt.premium_by_line_year(monthly_premium(spark, root)))


def bornhuetter_ferguson_reserve_job(spark: SparkSession, root: str) -> DataFrame:
    """Bornhuetter-Ferguson ultimate and IBNR from expected loss ratios and earned premium."""
    reserves = triangle_of(book_cells(spark, root))[2]
    premium = mt.premium_by_line_year(monthly_premium(spark, root), total_label=None)
    assumptions = read_table(spark, root, "line_assumptions")
    return mt.bornhuetter_ferguson(reserves, premium, assumptions)


def build_core_marts_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Loss ratio, frequency, severity and persistency per line and year, stored as a table.

    The table is published as ``core_marts.fct_line_year``, apart from the reserving marts; each
    build writes a new version under ``target`` and then replaces the table.
    """
    target = (target or work_dir(spark, "core-marts")).rstrip("/")
    columns = ["transaction_id", "claim_id", "line_of_business", "accident_year", "paid_amount", "case_reserve_change"]
    windows = policy_windows(spark, root)
    figures = core_marts(ex.earned_premium(windows), staged_ledger(spark, root, columns=columns), windows)
    path = f"{target}/core_marts/fct_line_year/_v={uuid.uuid4().hex}"
    stored = write_result(figures.coalesce(1), "core-marts", path)
    sinks.ensure_namespace(spark, "core_marts", f"{target}/core_marts.db")
    sinks.publish_table(spark, "core_marts", "fct_line_year", path)
    return stored


def claim_frequency_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected claims per line, state and policy year from one factor for each."""
    claims = distinct_claims(read_table(spark, root, "claims").select("claim_id", "policy_id", "accident_date"))
    return fm.claim_frequency_model(fm.rating_cells(claims, policy_windows(spark, root)))
