"""Claim ledger operators: balances, last events and valuation comparisons.

Inputs are staged ledgers (exact money) with each transaction once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservekit.functions import MONEY
from reservekit.operators.running import ledger_running_sums


def claim_balances(ledger: DataFrame) -> DataFrame:
    """Running paid, case reserve and incurred per claim after every event.

    Events run in (transaction_date, transaction_id) order within a claim.
    The running sums are skew-safe (see :mod:`reservekit.operators.running`),
    so a claim holding a large share of the ledger is still spread over
    many tasks.
    """
    running = ledger_running_sums(ledger, ["paid_amount", "case_reserve_change"])
    paid = F.col("paid_amount_running")
    reserve = F.col("case_reserve_change_running")
    return running.select(
        "transaction_id",
        "claim_id",
        paid.cast(MONEY).alias("paid_to_date"),
        reserve.cast(MONEY).alias("case_reserve"),
        (paid + reserve).cast(MONEY).alias("incurred_to_date"),
    )


def claim_totals(ledger: DataFrame) -> DataFrame:
    """Paid, case reserve and incurred per claim over its whole ledger (a partial aggregate)."""
    return ledger.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("paid_amount").cast(MONEY).alias("paid_to_date"),
        F.sum("case_reserve_change").cast(MONEY).alias("case_reserve"),
        F.sum("incurred_change").cast(MONEY).alias("incurred_to_date"),
    )


def latest_claim_event(ledger: DataFrame) -> DataFrame:
    """Each claim's event with the greatest ``transaction_id``; closed when it is ``CLOSE``.

    ``max_by`` is partially aggregated per map task, so a claim with very
    many events sends one candidate per task through the shuffle.
    """
    last = F.max_by(F.struct("transaction_id", "transaction_type", "transaction_date"), F.col("transaction_id"))
    return (
        ledger.groupBy("claim_id")
        .agg(last.alias("_last"))
        .select(
            "claim_id",
            F.col("_last.transaction_id").alias("last_transaction_id"),
            F.col("_last.transaction_type").alias("last_transaction_type"),
            F.col("_last.transaction_date").alias("last_transaction_date"),
            F.coalesce(F.col("_last.transaction_type") == "CLOSE", F.lit(False)).alias("is_closed"),
        )
    )


def valuation_delta(earlier: DataFrame, later: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Compare two valuations of a ledger: events kept, new, and lost or altered.

    An earlier event is kept when the later view has a row equal in every
    column (nulls equal), else lost; a later event with no equal earlier row
    is new. Both views hold each ``key`` once, so one full outer join on the
    key decides every row. Always returns the three statuses.
    """
    cols = earlier.columns
    e = earlier.select(*[F.col(c).alias(f"e_{c}") for c in cols]).withColumn("_e", F.lit(True))
    l_ = later.select(*[F.col(c).alias(f"l_{c}") for c in cols]).withColumn("_l", F.lit(True))
    joined = e.join(l_, F.col(f"e_{key}") == F.col(f"l_{key}"), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"e_{c}").eqNullSafe(F.col(f"l_{c}")) for c in cols])
    both = F.col("_e").isNotNull() & F.col("_l").isNotNull()
    equal = both & same
    counts = joined.agg(
        F.count_if(equal).alias("kept"),
        F.count_if(F.col("_l").isNotNull() & ~F.coalesce(equal, F.lit(False))).alias("new"),
        F.count_if(F.col("_e").isNotNull() & ~F.coalesce(equal, F.lit(False))).alias("lost"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("kept").alias("status"), F.col("kept").alias("events")),
                F.struct(F.lit("new").alias("status"), F.col("new").alias("events")),
                F.struct(F.lit("lost").alias("status"), F.col("lost").alias("events")),
            )
        )
    )
