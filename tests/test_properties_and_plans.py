"""Invariants of the reserving path and properties of the physical plans."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import functions as F
from reservekit.operators import triangles as tri
from reservekit.plans import portfolio, quality, reserving
from reservekit.sources.book import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_valuation_cut_reaches_the_scan(spark, book):
    staged = reserving.staged_ledger(spark, book, as_of=date(2023, 12, 31), columns=reserving.CELL_COLUMNS)
    text = _plan(staged)
    assert "PushedFilters: [IsNotNull(transaction_date), IsNotNull(transaction_year), LessThanOrEqual(transaction_date" in text
    assert "ReadSchema: struct<transaction_id:bigint,transaction_date:date,transaction_year:smallint,paid_amount:double" in text
    assert "claim_id" not in text.split("ReadSchema:")[1].split(">")[0]


def test_valuation_cut_prunes_partitions(spark, small_book, scratch_dir):
    target = os.path.join(scratch_dir, "partitioned")
    read_table(spark, small_book, "claim_transactions").write.partitionBy("transaction_year").parquet(target)
    os.symlink(target, os.path.join(scratch_dir, "claim_transactions"))
    staged = reserving.staged_ledger(spark, scratch_dir, as_of=date(2020, 12, 31))
    text = _plan(staged)
    assert "PartitionFilters: [isnotnull(transaction_year" in text and "<= 2020" in text


def test_staged_instants_do_not_depend_on_the_session_zone(spark, small_book):
    from reservekit.operators.staging import stage_claims

    raw = read_table(spark, small_book, "claims")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = {r.claim_id: r.created_at for r in stage_claims(raw).select("claim_id", "created_at").collect()}
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = {r.claim_id: r.created_at for r in stage_claims(raw).select("claim_id", "created_at").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
    # The zone-less value reads as the instant's UTC wall clock.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        plain = raw.select("claim_id", F.col("created_at").cast("string").alias("s"))
        staged = stage_claims(raw).select("claim_id", F.col("created_at").cast("string").alias("s"))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        staged_tokyo = stage_claims(raw).select("claim_id", F.col("created_at").cast("string").alias("s"))
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert plain.exceptAll(staged).count() == 0
        assert staged.exceptAll(staged_tokyo).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reserving_jobs_scan_the_ledger_once(spark, book):
    cells_plan = _plan(tri.ledger_cells(reserving.staged_ledger(spark, book, columns=reserving.CELL_COLUMNS)))
    assert cells_plan.count("claim_transactions.parquet") == 1
    # After the one aggregate is materialized, the reserves of every valuation read only it.
    for job in (reserving.chain_ladder_reserve_job, reserving.reserve_by_valuation_history_job):
        assert "claim_transactions.parquet" not in _plan(job(spark, book))


def test_premium_checks_do_not_look_policies_up_again(spark, book):
    for job in (quality.check_premiums_within_exposure_job, quality.check_premium_pro_rata_job):
        assert "Join" not in job(spark, book)._jdf.queryExecution().executedPlan().toString()


def test_monthly_premium_reaches_the_shuffle_as_sums(spark, book):
    job = portfolio.premium_by_state_month_job(spark, book)
    # one exchange for the current policies, one for the sums per state and month
    assert _plan(job).count("Exchange hashpartitioning") == 2


def test_policy_figures_are_worked_out_before_the_months(spark, book):
    plan = _plan(portfolio.monthly_premium(spark, book))
    assert "round(" in plan and plan.index("Generate") < plan.index("round(")


def test_checks_that_share_inputs_read_cover_windows_as_stored(spark, book):
    assert "Aggregate" not in _plan(quality.CheckInputs(spark, book, share=True).windows)
