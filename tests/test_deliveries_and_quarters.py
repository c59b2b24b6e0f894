"""Ledger stores and quarter-end views; figures are worked out by hand or rebuilt from the whole ledger."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from reservekit.operators.triangles import development_cells, ledger_cells, quarter_triangle
from reservekit.operators.staging import stage_transactions
from reservekit.plans import reserving
from reservekit.sources.cell_store import cells_after, take_delivery
from tests.books import six_claim_ledger


def test_stored_cells_equal_a_rebuild_after_additions_and_corrections(spark, scratch_dir):
    rows = six_claim_ledger(spark)
    store = f"{scratch_dir}/cells"
    take_delivery(spark, store, rows.where("transaction_id <= 9"), 1)
    wrong = rows.where("transaction_id = 2")
    right = wrong.withColumns({"line_of_business": F.lit(None).cast("string"), "paid_amount": F.lit(55.5)})
    new = rows.where("transaction_id > 9")
    parts = [df.withColumn("sign", F.lit(sign)) for df, sign in ((new, 1), (new, 1), (wrong, -1), (right, 1))]
    delivery = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    for _ in range(2):
        take_delivery(spark, store, delivery, 2)
    corrected = rows.where("transaction_id <> 2").unionByName(right)

    def amounts(df, column):
        return {tuple(r[:4]): r[column] for r in df.collect() if r[column]}

    found = cells_after(spark, store, 2)
    for column, source in (("incremental_amount", corrected), ("previous_amount", rows.where("transaction_id <= 9"))):
        rebuilt = development_cells(ledger_cells(stage_transactions(source)))
        assert amounts(found, column) == amounts(rebuilt, "incremental_amount")
    assert found.count() == found.select("line_of_business", "measure", "accident_year", "development_age").distinct().count()


def test_quarters_of_the_triangle(spark):
    ledger = stage_transactions(six_claim_ledger(spark))
    rows = quarter_triangle(ledger, date(2022, 9, 30)).where("line_of_business = 'Auto' and measure = 'paid'").collect()
    cells = {(r.accident_year, r.development_age): float(r.cumulative_amount) for r in rows}
    # Claim 1 (2021) pays 400 in its third quarter and 800 in its sixth, claim 2 (2022) 500 in its third.
    assert [cells[2021, age] for age in range(1, 8)] == [0, 0, 400, 400, 400, 1200, 1200]
    assert [cells[2022, age] for age in range(1, 4)] == [0, 0, 500]
    assert len(cells) == 10 and {(r.accident_year, r.development_age) for r in rows if r.is_latest_diagonal} == {(2021, 7), (2022, 3)}


def test_quarter_end_reserves_by_hand(spark, scratch_dir):
    six_claim_ledger(spark).write.parquet(f"{scratch_dir}/claim_transactions")
    rows = reserving.quarter_end_reserves_job(spark, scratch_dir, date(2022, 9, 30)).where("line_of_business = 'Auto' and method = 'paid'")
    found = {r.accident_year: r for r in rows.collect()}
    # From age 3 on paid grows by 1200 / 400; the oldest year has paid all that it has incurred.
    assert found[2021].age_quarters == 7 and float(found[2021].ultimate_loss) == pytest.approx(1200)
    assert found[2022].age_quarters == 3 and float(found[2022].ultimate_loss) == pytest.approx(1500)
    assert float(found[2022].case_reserve) == 1600
