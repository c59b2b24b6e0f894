"""Staging: typed, renamed source tables with exact money, and deduplication.

Staging never filters: one row out per row in. Money doubles become
``decimal(18,2)`` and instants become zone-less UTC timestamps.
Deduplication is separate, so each job states which copies it removes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _money(expression: str) -> str:
    return f"CAST({expression} AS DECIMAL(18,2))"


#: As :func:`reservekit.functions.to_utc`.
_CREATED = "timestampadd(MICROSECOND, unix_micros(created_at), TIMESTAMP_NTZ'1970-01-01 00:00:00')"

#: The staged columns of each raw table as SQL, shared by the operators and by views over stored tables.
STAGED: dict[str, dict[str, str]] = {
    "policies": {
        "policy_id": "CAST(policy_id AS BIGINT)",
        "policy_holder_id": "CAST(policy_holder_id AS BIGINT)",
        "effective_date": "CAST(effective_date AS DATE)",
        "line_of_business": "CAST(line_of_business AS STRING)",
        "state": "CAST(state AS STRING)",
        "annual_premium": _money("annual_premium"),
        "years_to_lapse": "CAST(years_to_lapse AS INT)",
        "created_at": _CREATED,
    },
    "claims": {
        "claim_id": "CAST(claim_id AS BIGINT)",
        "policy_id": "CAST(policy_id AS BIGINT)",
        "accident_date": "CAST(accident_date AS DATE)",
        "report_date": "CAST(report_date AS DATE)",
        "accident_year": "CAST(accident_year AS INT)",
        "line_of_business": "CAST(line_of_business AS STRING)",
        "state": "CAST(state AS STRING)",
        "claim_status": "CAST(status AS STRING)",
        "closed_date": "CAST(closed_date AS DATE)",
        "created_at": _CREATED,
    },
    "claim_transactions": {
        "transaction_id": "CAST(transaction_id AS BIGINT)",
        "claim_id": "CAST(claim_id AS BIGINT)",
        "transaction_date": "CAST(transaction_date AS DATE)",
        "transaction_year": "CAST(transaction_year AS INT)",
        "transaction_type": "CAST(transaction_type AS STRING)",
        "paid_amount": _money("paid_amount"),
        "case_reserve_change": _money("case_reserve_change"),
        "incurred_change": _money(f"{_money('paid_amount')} + {_money('case_reserve_change')}"),
        "accident_year": "CAST(accident_year AS INT)",
        "line_of_business": "CAST(line_of_business AS STRING)",
        "created_at": _CREATED,
    },
    "premiums": {
        "premium_id": "CAST(premium_id AS BIGINT)",
        "policy_id": "CAST(policy_id AS BIGINT)",
        "earned_period": "CAST(earned_period AS DATE)",
        "earned_year": "CAST(earned_year AS INT)",
        "earned_days": "CAST(earned_days AS INT)",
        "earned_premium": _money("earned_premium"),
        "line_of_business": "CAST(line_of_business AS STRING)",
        "state": "CAST(state AS STRING)",
        "created_at": _CREATED,
    },
    "claims_truth": {
        "claim_id": "CAST(claim_id AS BIGINT)",
        "policy_id": "CAST(policy_id AS BIGINT)",
        "accident_date": "CAST(accident_date AS DATE)",
        "report_date": "CAST(report_date AS DATE)",
        "accident_year": "CAST(accident_year AS INT)",
        "line_of_business": "CAST(line_of_business AS STRING)",
        "is_reported": "CAST(is_reported AS BOOLEAN)",
        "ultimate_loss": _money("ultimate_loss"),
        "created_at": _CREATED,
    },
}


def staged_columns(table: str, present: list[str]) -> list[str]:
    """``expression AS name`` of the staged columns of ``table`` that the columns ``present`` allow."""
    needs = {"incurred_change": {"paid_amount", "case_reserve_change"}, "claim_status": {"status"}}
    return [f"{sql} AS {name}" for name, sql in STAGED[table].items() if needs.get(name, {name}) <= set(present)]


def stage_policies(raw: DataFrame) -> DataFrame:
    """Type raw policy rows; ``annual_premium`` becomes exact money."""
    return raw.selectExpr(*staged_columns("policies", raw.columns))


def stage_claims(raw: DataFrame) -> DataFrame:
    """Type raw claim headers; ``status`` is kept as stored and renamed ``claim_status``."""
    return raw.selectExpr(*staged_columns("claims", raw.columns))


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Type the raw ledger with exact money, then add ``incurred_change``.

    ``incurred_change`` is computed after the amounts are exact decimals, so it
    is exact too. Columns the input lacks (a job may prune the ledger before
    staging it) are left out; the rest keep the canonical order.
    """
    return raw.selectExpr(*staged_columns("claim_transactions", raw.columns))


def stage_premiums(raw: DataFrame) -> DataFrame:
    """Type landed monthly premium rows; ``earned_premium`` becomes exact money.

    ``created_at`` is converted to zone-less UTC when the rows carry one.
    """
    return raw.selectExpr(*staged_columns("premiums", raw.columns))


def stage_truth(raw: DataFrame) -> DataFrame:
    """Type the answer key of true ultimates; ``ultimate_loss`` becomes exact money."""
    return raw.selectExpr(*staged_columns("claims_truth", raw.columns))


def latest_per_key(raw: DataFrame, key: str, order: str = "created_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    ``max_by`` keeps one candidate per key in each map task before the shuffle,
    so repeated versions cost no shuffle volume. All columns travel with the
    candidate: select the needed ones first.
    """
    cols = [c for c in raw.columns if c != key]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return (
        raw.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(latest.alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])
        .select(*raw.columns)
    )


def current_policies(raw_policies: DataFrame) -> DataFrame:
    """Per ``policy_id`` the row with the latest ``created_at`` (the latest correction wins)."""
    return latest_per_key(raw_policies, "policy_id", "created_at")


def distinct_by(raw: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` value where rows sharing it are identical copies.

    Because copies are identical, distinct rows are distinct keys. ``distinct``
    is a hash aggregate keyed on the row (no sort, and copies within a map
    task are dropped before the shuffle), where ``dropDuplicates(key)`` would
    carry every other column in a ``first`` buffer through a sort-based
    aggregate. Prune the columns before calling it: the fewer columns, the
    smaller the shuffle.
    """
    return raw.distinct()


def distinct_transactions(raw_txns: DataFrame) -> DataFrame:
    """The ledger with each ``transaction_id`` once (re-delivered copies are identical)."""
    return distinct_by(raw_txns, "transaction_id")


def distinct_claims(raw_claims: DataFrame) -> DataFrame:
    """Claim headers with each ``claim_id`` once (copies are identical)."""
    return distinct_by(raw_claims, "claim_id")
