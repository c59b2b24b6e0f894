"""Jobs that write tables, on the six-claim book; expected figures are worked out by hand."""

from __future__ import annotations

import os
from datetime import date

import pytest

from reservekit.operators.checks import column_test_failures
from reservekit.plans import pipeline, quality, reserving
from reservekit.schemas import CLAIMS, LINE_ASSUMPTIONS
from reservekit.sources import sinks
from reservekit.sources.book import read_table
from tests.books import CREATED, GL, six_claim_ledger, six_claim_truth


@pytest.fixture()
def six_claims(spark, scratch_dir):
    six_claim_ledger(spark).write.parquet(f"{scratch_dir}/claim_transactions")
    six_claim_truth(spark).write.parquet(f"{scratch_dir}/claims_truth")
    return scratch_dir


def _total(rows, line, column, **where):
    chosen = [r for r in rows if r.line_of_business == line and all(r[k] == v for k, v in where.items())]
    return float(sum(r[column] for r in chosen))


def test_triangle_factors_reserves_and_backtest_are_stored(spark, six_claims):
    jobs = {
        "triangle": reserving.loss_triangle_job,
        "factors": reserving.ata_factors_job,
        "reserves": reserving.chain_ladder_reserve_job,
        "backtest": reserving.reserve_backtest_job,
    }
    stored = {}
    for name, job in jobs.items():
        job(spark, six_claims, f"{six_claims}/out/{name}")
        stored[name] = spark.read.parquet(f"{six_claims}/out/{name}").collect()
    assert {name: len(rows) for name, rows in stored.items()} == {
        "triangle": 36, "factors": 18, "reserves": 18, "backtest": 18
    }
    assert _total(stored["triangle"], GL, "cumulative_amount", measure="paid", is_latest_diagonal=True) == 5000
    assert _total(stored["reserves"], "All lines", "ultimate_loss", method="paid") == pytest.approx(13255.17)
    assert _total(stored["reserves"], "Auto", "case_reserve", method="incurred") == 1000


def test_tails_by_line(spark, six_claims):
    # The incurred ultimates without a tail are 5000, 3645.83 and 0 for general liability.
    spark.createDataFrame([(GL, 0.6, 1.1, date(2020, 1, 1))], LINE_ASSUMPTIONS).write.parquet(
        f"{six_claims}/line_assumptions"
    )
    rows = reserving.chain_ladder_line_tails_job(spark, six_claims).collect()
    assert _total(rows, GL, "ultimate_loss", method="incurred") == pytest.approx(5500 + 4010.42)
    assert _total(rows, "Auto", "ultimate_loss", method="incurred") == pytest.approx(4629.03)


def test_replaced_book_is_what_readers_of_the_folder_get(spark, scratch_dir):
    root = f"{scratch_dir}/book"
    ledger_rows = six_claim_ledger(spark)
    sinks.write_book(spark, {"claim_transactions": ledger_rows}, root, namespace="book_case")
    with pytest.raises(FileExistsError):
        sinks.write_book(spark, {"claim_transactions": ledger_rows}, f"{scratch_dir}/other", namespace="book_case")
    assert not os.path.exists(f"{scratch_dir}/other")
    for claims in (3, 1):
        part = ledger_rows.where(f"claim_id <= {claims}")
        sinks.write_book(spark, {"claim_transactions": part}, root, overwrite=True)
        stored = read_table(spark, root, "claim_transactions")
        assert stored.select("claim_id").distinct().count() == claims
    assert spark.read.parquet(f"{root}/claim_transactions").count() == ledger_rows.count()
    assert spark.table("book_case.claim_transactions").count() == ledger_rows.count()


def test_loads_and_writers_see_the_newest_version_of_a_book(spark, scratch_dir):
    root = f"{scratch_dir}/book"
    ledger_rows = six_claim_ledger(spark)
    ledger_rows.write.parquet(f"{root}/claim_transactions.parquet")
    with pytest.raises(FileExistsError):
        sinks.write_book(spark, {"claim_transactions": ledger_rows}, root)
    part = ledger_rows.where("claim_id = 4")
    sinks.write_book(spark, {"claim_transactions": part}, root, overwrite=True)
    assert read_table(spark, root, "claim_transactions").count() == part.count() == 4
    loaded = sinks.load_tables(spark, root, f"{scratch_dir}/warehouse", ["claim_transactions"], namespace="newest_case")
    assert loaded.first().rows_loaded == 4


def test_models_stay_with_their_load_until_the_next(spark, small_book, scratch_dir):
    root = f"{scratch_dir}/source"
    for name in ("policies", "claims", "claim_transactions", "claims_truth"):
        read_table(spark, small_book, name).write.parquet(f"{root}/{name}")
    built = {r.object_name: r.row_count for r in pipeline.load_and_build_models(spark, root, f"{scratch_dir}/target").collect()}
    ledger_rows = read_table(spark, root, "claim_transactions").count()
    assert len(built) == 10 and built["stg_claim_transactions"] == ledger_rows
    assert built["fct_loss_triangle"] == built["int_claim_development"] > 0
    read_table(spark, small_book, "claim_transactions").write.mode("append").parquet(f"{root}/claim_transactions")
    assert spark.table("staging.stg_claim_transactions").count() == ledger_rows
    again = {r.object_name: r.row_count for r in pipeline.load_and_build_models(spark, root, f"{scratch_dir}/target").collect()}
    assert again == built | {"stg_claim_transactions": 2 * ledger_rows}
    (checks, _) = sorted(os.listdir(f"{scratch_dir}/target"))
    assert spark.read.parquet(f"{scratch_dir}/target/{checks}/checks").count() == 17


def test_premiums_are_stored_once_and_name_the_loaded_policies(spark, small_book, scratch_dir):
    pipeline.load_and_build_models(spark, small_book, scratch_dir)
    (run,) = os.listdir(scratch_dir)
    assert [folder for folder, _, _ in os.walk(f"{scratch_dir}/{run}") if folder.endswith("/premiums")] == [
        f"{scratch_dir}/{run}/tables/premiums"
    ]
    sources = spark.table("raw.premiums").select("_source_file").distinct().collect()
    assert [r[0] for r in sources] == [f"{scratch_dir}/{run}/tables/policies"]


def test_column_tests_count_failing_rows(spark):
    model = spark.createDataFrame([(1, "paid", 7), (1, "Paid", 8), (2, None, None), (None, "paid", 9)], "id int, kind string, ref int")
    parents = {"parent": spark.createDataFrame([(7,), (9,)], "key int")}
    tests = [("id", "not_null", None), ("id", "unique", None), ("kind", "accepted_values", ["paid"]), ("ref", "relationships", "parent")]
    found = column_test_failures("m", model, tests, parents).collect()
    assert {(r.column_name, r.test): r.failures for r in found} == {
        ("id", "not_null"): 1, ("id", "unique"): 1, ("kind", "accepted_values"): 1, ("ref", "relationships"): 1
    }


def test_a_failed_build_leaves_every_view_as_it_was(spark, small_book, six_claims, scratch_dir, monkeypatch):
    checks = quality.STANDARD_CHECKS

    def only(name):
        monkeypatch.setattr(quality, "STANDARD_CHECKS", {name: checks[name]})

    only("check_paid_never_decreases")
    for name in ("policies", "claims"):
        read_table(spark, small_book, name).limit(0).write.parquet(f"{six_claims}/{name}")
    pipeline.build_reserving_marts(spark, six_claims, f"{scratch_dir}/marts")
    views = [f"staging.{v}" for v in pipeline.RAW_VIEWS] + ["intermediate.int_claim_development", *[f"marts.{m}" for m in pipeline.MARTS]]
    before = {v: sorted(map(str, spark.table(v).collect())) for v in views}
    only("check_unique_keys")
    with pytest.raises(quality.ChecksFailed):
        pipeline.build_reserving_marts(spark, small_book, f"{scratch_dir}/marts")
    assert {v: sorted(map(str, spark.table(v).collect())) for v in views} == before


def test_failing_gate_names_the_recorded_counts(spark, small_book, scratch_dir):
    path = f"{scratch_dir}/counts"
    with pytest.raises(quality.ChecksFailed, match="counts recorded in") as failed:
        quality.quality_gate(spark, small_book, path)
    recorded = {r.check_name: r.failures for r in spark.read.parquet(path).collect()}
    assert failed.value.path == path and recorded == dict(failed.value.counts)


def test_reserves_at_each_year_end(spark, six_claims):
    """At the end of 2021 one year is known, so its paid tail leads to the incurred amount."""
    history = reserving.reserve_by_valuation_history_job(spark, six_claims, 2021, 2023).collect()
    totals = {
        (r.valuation_date.year, r.line_of_business): float(r.total_ultimate) for r in history if r.method == "paid"
    }
    assert totals[2021, "Auto"] == 1100 and totals[2021, GL] == 4200 and totals[2021, "All lines"] == 5300
    assert totals[2022, "Auto"] == 1200 + 6000
    assert totals[2023, "Auto"] == 3600

    movement = {
        r.accident_year: r.ultimate_change
        for r in reserving.reserve_movement_job(spark, six_claims, 2022, 2023).collect()
        if r.line_of_business == "Auto" and r.method == "paid"
    }
    assert movement == {2021: 0, 2022: -4000, 2023: None}


def test_wide_triangle(spark, six_claims):
    wide = reserving.pivot_triangle_job(spark, six_claims).where("line_of_business = 'Auto' and measure = 'paid'")
    assert [tuple(r)[2:] for r in wide.orderBy("accident_year").collect()] == [
        (2021, 400, 1200, 1200), (2022, 2000, 2000, None), (2023, 300, None, None)
    ]


def test_reserves_by_state_follow_the_claims(spark, six_claims):
    """Auto claims lie in TX and liability claims in CA; claim 3 has no header, so only the total has it."""
    headers = [(i, 1, date(2021, 1, 1), date(2021, 1, 1), 2021, None, state, "Open", None, CREATED)
               for i, state in [(1, "TX"), (2, "TX"), (4, "CA"), (5, "CA")]]
    spark.createDataFrame(headers, CLAIMS).write.parquet(f"{six_claims}/claims")
    rows = reserving.chain_ladder_by_state_job(spark, six_claims).where("method = 'paid'").collect()
    paid = {state: float(sum(r.paid_to_date for r in rows if r.state == state)) for state in {r.state for r in rows}}
    assert paid == {"TX": 3200, "CA": 5000, "All states": 8500}
