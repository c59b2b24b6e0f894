"""The six-claim book: triangle, factors, reserves and backtest worked out by hand."""

from __future__ import annotations

import pytest
from reservekit.operators import checks as ck
from reservekit.operators import triangles as tri
from reservekit.operators.staging import stage_transactions
from tests.books import GL, six_claim_ledger


def _cum(triangle, line, measure):
    rows = triangle.filter((triangle.line_of_business == line) & (triangle.measure == measure)).collect()
    return {(r.accident_year, r.development_age): float(r.cumulative_amount) for r in rows}


def test_backdated_payment_leaves_triangle_and_fails_reconciliation(spark):
    from datetime import date

    from tests.books import CREATED

    extra = spark.createDataFrame(
        [(99, 4, date(2020, 5, 1), 2020, "PAYMENT", 10.0, 0.0, 2021, GL, CREATED)], six_claim_ledger(spark).schema
    )
    ledger = stage_transactions(six_claim_ledger(spark).unionByName(extra))
    triangle = tri.build_triangle(tri.ledger_cells(ledger))
    assert triangle.filter(triangle.development_age < 1).count() == 0
    assert {r.measure for r in ck.triangle_reconciles(triangle, ledger).collect()} == {"paid", "incurred"}
