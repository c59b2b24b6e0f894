"""Declared schemas of the raw book tables and the accepted category values."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Accepted category values of the book, compared exactly (case and blanks matter).
LINES_OF_BUSINESS = ["Auto", "Homeowners", "Commercial Property", "General Liability"]
CLAIM_STATUSES = ["Open", "Closed", "Reopened"]
TRANSACTION_TYPES = ["OPEN", "PAYMENT", "CLOSE", "REOPEN"]
MEASURES = ["paid", "incurred"]

# Label of the subtotal over every line in triangles and reserves.
ALL_LINES = "All lines"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POLICIES = _schema(
    ("policy_id", LongType()),
    ("policy_holder_id", LongType()),
    ("effective_date", DateType()),
    ("line_of_business", StringType()),
    ("state", StringType()),
    ("annual_premium", DoubleType()),
    ("years_to_lapse", IntegerType()),
    ("created_at", TimestampType()),
)

POLICY_UPDATES = _schema(
    ("update_id", LongType()),
    ("policy_id", LongType()),
    ("updated_at", TimestampType()),
    ("line_of_business", StringType()),
    ("state", StringType()),
    ("annual_premium", DoubleType()),
    ("change_note", StringType()),
)

CLAIMS = _schema(
    ("claim_id", LongType()),
    ("policy_id", LongType()),
    ("accident_date", DateType()),
    ("report_date", DateType()),
    ("accident_year", ShortType()),
    ("line_of_business", StringType()),
    ("state", StringType()),
    ("status", StringType()),
    ("closed_date", DateType()),
    ("created_at", TimestampType()),
)

CLAIM_TRANSACTIONS = _schema(
    ("transaction_id", LongType()),
    ("claim_id", LongType()),
    ("transaction_date", DateType()),
    ("transaction_year", ShortType()),
    ("transaction_type", StringType()),
    ("paid_amount", DoubleType()),
    ("case_reserve_change", DoubleType()),
    ("accident_year", ShortType()),
    ("line_of_business", StringType()),
    ("created_at", TimestampType()),
)

CLAIMS_TRUTH = _schema(
    ("claim_id", LongType()),
    ("policy_id", LongType()),
    ("accident_date", DateType()),
    ("report_date", DateType()),
    ("accident_year", ShortType()),
    ("line_of_business", StringType()),
    ("is_reported", BooleanType()),
    ("ultimate_loss", DoubleType()),
    ("created_at", TimestampType()),
)

CLAIM_LIFECYCLES = _schema(
    ("claim_id", LongType()),
    ("policy_id", LongType()),
    ("line_of_business", StringType()),
    ("state", StringType()),
    ("accident_date", DateType()),
    ("report_date", DateType()),
    ("settle_date", DateType()),
    ("ultimate_cents", LongType()),
    ("adequacy", DoubleType()),
)

PAYMENT_SCHEDULES = _schema(
    ("claim_id", LongType()),
    ("payment_no", IntegerType()),
    ("payment_date", DateType()),
    ("weight", DoubleType()),
)

CLAIM_REOPENS = _schema(
    ("claim_id", LongType()),
    ("reopen_date", DateType()),
    ("reclose_date", DateType()),
    ("extra_cents", LongType()),
)

LINE_ASSUMPTIONS = _schema(
    ("line_of_business", StringType()),
    ("expected_loss_ratio", DoubleType()),
    ("incurred_tail", DoubleType()),
    ("valid_from", DateType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "policies": POLICIES,
    "policy_updates": POLICY_UPDATES,
    "claims": CLAIMS,
    "claim_transactions": CLAIM_TRANSACTIONS,
    "claims_truth": CLAIMS_TRUTH,
    "claim_lifecycles": CLAIM_LIFECYCLES,
    "payment_schedules": PAYMENT_SCHEDULES,
    "claim_reopens": CLAIM_REOPENS,
    "line_assumptions": LINE_ASSUMPTIONS,
}

# Partition column of each table in the standard book layout.
BOOK_PARTITIONS: dict[str, str | None] = {
    "policies": None,
    "premiums": "earned_year",
    "claims": "accident_year",
    "claim_transactions": "transaction_year",
    "claims_truth": "accident_year",
}
