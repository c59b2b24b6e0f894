"""Emerged losses, settled case reserves and ledger totals of the six-claim book, worked out by hand."""

from __future__ import annotations

from reservekit.operators import emergence as em
from reservekit.operators import triangles as tri
from reservekit.operators.staging import stage_transactions
from tests.books import GL, six_claim_ledger


def test_emergence_of_the_last_year(spark):
    cells = tri.ledger_cells(stage_transactions(six_claim_ledger(spark)))
    rows = {(r[0], r.method, r.accident_year): tuple(r)[3:] for r in em.actual_vs_expected(cells, 2023).collect()}
    assert len(rows) == 12
    # paid of 2022 stood at 2000; 2021 had grown from 400 to 1200 at that age, and nothing followed
    assert rows["Auto", "paid", 2022] == (2000, 4000.0, 0, -4000.0)
    assert rows["Auto", "paid", 2021] == (1200, None, 0, None)
    assert rows[GL, "paid", 2022] == (0, 0.0, 1000, 1000.0)
    assert rows["All lines", "paid", 2021] == (3200, None, 2000, None)


def test_reserves_of_settled_claims(spark):
    """Claim 1 held 700 at the end of 2021 and then paid 800; claim 2 was reopened and isn't settled."""
    claims = spark.createDataFrame([(1, "Auto", 2021), (2, "Auto", 2022)], "claim_id long, line_of_business string, accident_year int")
    rows = em.case_reserve_adequacy(stage_transactions(six_claim_ledger(spark)), claims).collect()
    assert [tuple(r) for r in rows] == [("Auto", 1, 1, 700, 800, 0.875)]


def test_every_ledger_row_is_accounted_for(spark):
    ledger = six_claim_ledger(spark)
    odd = ledger.where("transaction_id = 2").selectExpr(
        *[{"transaction_id": "99L as transaction_id", "accident_year": "cast(2022 as smallint) as accident_year",
           "transaction_type": "'payment ' as transaction_type"}.get(c, c) for c in ledger.columns]
    )
    once = ledger.unionByName(odd)
    landed = once.unionByName(ledger.where("transaction_id = 2"))
    rows = {r.stage: tuple(r)[1:] for r in em.ledger_reconciliation(stage_transactions(landed), stage_transactions(once)).collect()}
    n = ledger.count()
    assert rows["delivered"] == (n + 2, 9300, 13200)
    assert rows["repeated"] == rows["quarantined"] == rows["outside_triangle"] == (1, 400, 100)
    assert rows["ledger"] == (n + 1, 8900, 13100)
    assert rows["silver"] == rows["in_triangle"] == (n, 8500, 13000)
    assert rows["without_line"] == (0, 0, 0)
