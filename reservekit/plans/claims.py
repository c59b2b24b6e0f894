"""Claim and policyholder jobs over a book folder: snapshots, settlement, as-of terms, accumulation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reservekit.operators import claim_history as ch
from reservekit.operators import holders as hd
from reservekit.operators.silver import policy_history
from reservekit.operators.staging import current_policies, distinct_claims
from reservekit.plans.portfolio import policy_windows
from reservekit.plans.reserving import staged_ledger
from reservekit.sources.book import materialize, read_table, work_dir

VALUATION = date(2025, 12, 31)


def _claims(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return distinct_claims(read_table(spark, root, "claims").select("claim_id", *columns))


def _holders(spark: SparkSession, root: str) -> DataFrame:
    policies = read_table(spark, root, "policies").select("policy_id", "policy_holder_id", "created_at")
    return current_policies(policies).select("policy_id", "policy_holder_id")


def claims_at_policy_version_job(spark: SparkSession, root: str) -> DataFrame:
    """Each claim with the policy terms in force when its accident happened."""
    current = current_policies(read_table(spark, root, "policies"))
    history = materialize(policy_history(current, read_table(spark, root, "policy_updates")))
    return ch.claims_at_policy_version(_claims(spark, root, "policy_id", "accident_date"), history)


def claim_year_end_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Every claim as it stood at each year-end."""
    columns = ["transaction_id", "claim_id", "transaction_date", "transaction_year", "transaction_type"]
    return ch.claim_year_end_snapshots(staged_ledger(spark, root, columns=[*columns, "paid_amount", "case_reserve_change"]))


def ledger_as_known_at_job(spark: SparkSession, root: str) -> DataFrame:
    """What the ledger said about each year-end at that and every later year-end."""
    columns = ["transaction_id", "transaction_date", "line_of_business", "paid_amount", "case_reserve_change", "created_at"]
    return ch.ledger_as_known_at(staged_ledger(spark, root, columns=columns))


def settlement_curve_job(spark: SparkSession, root: str, valuation: date = VALUATION) -> DataFrame:
    """How fast claims settle per line, with open claims taken into account."""
    ledger = read_table(spark, root, "claim_transactions").select("claim_id", "transaction_type", "transaction_date")
    return ch.settlement_curve(_claims(spark, root, "line_of_business", "report_date"), ledger, valuation)


def probable_duplicate_claims_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of claims that were probably reported twice."""
    ledger = staged_ledger(spark, root, columns=["transaction_id", "claim_id", "paid_amount", "case_reserve_change"])
    claims = _claims(spark, root, "policy_id", "line_of_business", "accident_date")
    return ch.probable_duplicates(claims, _holders(spark, root), ledger)


def peak_cover_per_holder_job(spark: SparkSession, root: str) -> DataFrame:
    """The day on which each policyholder had most premium in force at once."""
    return hd.peak_cover(policy_windows(spark, root))


def claimants_by_period_job(spark: SparkSession, root: str, parts_path: str | None = None) -> DataFrame:
    """Different claimants in the year up to each month's end, from monthly parts stored in ``parts_path``."""
    parts_path = parts_path or work_dir(spark, "claimant-parts")
    claims = _claims(spark, root, "policy_id", "line_of_business", "report_date")
    hd.claimant_parts(claims, _holders(spark, root)).write.parquet(parts_path)
    return hd.claimants_by_period(spark, parts_path)
