"""Loading, writing, publishing and the jobs without reference SQL."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reservekit.operators import metrics as mt
from reservekit.plans import pipeline, portfolio
from reservekit.sources import incremental, sinks


def test_load_keeps_the_live_table_on_a_count_mismatch(spark, small_book, scratch_dir):
    target = os.path.join(scratch_dir, "warehouse")
    loaded = sinks.load_tables(spark, small_book, target, ["claims"], namespace="raw_case")
    assert loaded.first().rows_loaded == spark.read.parquet(os.path.join(small_book, "claims.parquet")).count()
    before = spark.table("raw_case.claims").count()

    def lossy(table, path):
        # Made-up fault for the test: the side copy reads back one row short.
        df = spark.read.parquet(path)
        return df.limit(df.count() - 1)

    with pytest.raises(sinks.LoadMismatch, match="claims"):
        sinks.load_tables(spark, small_book, target, ["claims"], namespace="raw_case", read_back=lossy)
    assert spark.table("raw_case.claims").count() == before
    with pytest.raises(FileNotFoundError):
        sinks.load_tables(spark, small_book, target, ["claims", "no_such_table"], namespace="raw_case")


def test_write_book_refuses_to_replace_unless_told(spark, small_book, scratch_dir):
    target = os.path.join(scratch_dir, "book")
    counts = {r.table_name: r.row_count for r in pipeline.write_book_job(spark, small_book, target).collect()}
    assert counts["claim_transactions"] == spark.read.parquet(os.path.join(small_book, "claim_transactions.parquet")).count()
    assert os.path.isdir(os.path.join(target, "premiums"))
    assert any(name.startswith("earned_year=") for name in os.listdir(os.path.join(target, "premiums")))
    with pytest.raises(FileExistsError):
        pipeline.write_book_job(spark, small_book, target)
    again = pipeline.write_book_job(spark, small_book, target, overwrite=True)
    assert {r.table_name: r.row_count for r in again.collect()} == counts


def test_compaction_publishes_a_new_version_and_keeps_the_old(spark, small_book, scratch_dir):
    small = os.path.join(scratch_dir, "small")
    ledger = spark.read.parquet(os.path.join(small_book, "claim_transactions.parquet"))
    ledger.repartition(16).write.partitionBy("transaction_year").parquet(small)
    version, counts = sinks.compact_dataset(
        spark, small, os.path.join(scratch_dir, "compacted"), "transaction_year", ["transaction_id"],
        num_files=2, namespace="compact_case", name="ledger",
    )
    assert counts.filter("rows_before <> rows_after").count() == 0
    assert spark.table("compact_case.ledger").exceptAll(spark.read.parquet(small)).count() == 0
    assert spark.read.parquet(small).count() == ledger.count()
    files = [f for _, _, fs in os.walk(version) for f in fs if f.endswith(".parquet")]
    assert len(files) < len([f for _, _, fs in os.walk(small) for f in fs if f.endswith(".parquet")])


def test_incremental_load_is_idempotent(spark, small_book, scratch_dir):
    ledger = spark.read.parquet(os.path.join(small_book, "claim_transactions.parquet"))
    claims = spark.read.parquet(os.path.join(small_book, "claims.parquet"))
    store = os.path.join(scratch_dir, "store")
    first = F.col("created_at") < F.lit("2025-01-01 00:00:00").cast("timestamp")
    incremental.apply_delivery(spark, store, ledger.filter(first), claims.filter(first), 1)
    for load in (2, 3):
        incremental.apply_delivery(spark, store, ledger.filter(~first), claims.filter(~first), load)
    stored = spark.read.parquet(os.path.join(store, "claim_transactions"))
    assert stored.count() == ledger.select("transaction_id").distinct().count()
    assert stored.filter("_load_id = 3").count() == 0
    current = incremental.current_claims(spark, store)
    assert current.count() == claims.select("claim_id").distinct().count()


def test_approximate_lag_quantiles_are_within_one_percent_of_rank(spark, book):
    lags = portfolio._lags(spark, book).cache()
    approx = {r.line_of_business: r for r in mt.approx_settlement_lag_quantiles(lags).collect()}
    for line, row in approx.items():
        values = sorted(r.lag_days for r in lags.filter(F.col("line_of_business").eqNullSafe(F.lit(line))).collect())
        n = len(values)
        assert row.claims == n
        for q, got in ((0.5, row.p50_days), (0.9, row.p90_days), (0.99, row.p99_days)):
            lo = values.index(got)
            hi = n - 1 - values[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_daily_run_resumes_completed_steps(spark, small_book, scratch_dir):
    run_root = os.path.join(scratch_dir, "run")
    first = {r.step: r.status for r in pipeline.daily_reserving_run(spark, small_book, run_root).collect()}
    assert first["raw_to_silver"] == "succeeded" and first["load"] == "succeeded"
    second = {r.step: r.status for r in pipeline.daily_reserving_run(spark, small_book, run_root).collect()}
    assert second["raw_to_silver"] == "resumed" and second["load"] == "resumed"
    assert second["write_marts"] == "resumed"
    # The given book has repeated keys and orphans, so its build stops at the gate and is not published.
    assert first["quality_gate"] == second["quality_gate"] == "failed"
    assert first["publish_marts"] == second["publish_marts"] == "skipped"


def test_a_build_that_fails_its_checks_is_not_published(spark, small_book, scratch_dir):
    from reservekit.plans import quality

    target = os.path.join(scratch_dir, "marts")
    with pytest.raises(quality.ChecksFailed):  # the given book has repeated keys and orphans
        pipeline.build_reserving_marts(spark, small_book, target)
    (build,) = os.listdir(target)
    counts = spark.read.parquet(os.path.join(target, build, "checks"))
    assert counts.filter("failures > 0").count() > 0
    name = "marts.fct_chain_ladder_reserve"
    published = spark.table(name).inputFiles() if spark.catalog.tableExists(name) else []  # perhaps of an earlier build
    assert not any(build in file for file in published)


def test_published_models_hold_the_rows_of_their_jobs_and_copy_no_raw_table(spark, small_book, scratch_dir):
    from reservekit.plans import reserving

    objects = pipeline.publish_models(spark, small_book, scratch_dir).collect()
    assert len(objects) == 10
    jobs = {
        "staging.stg_policies": pipeline.stage_policies_job,
        "staging.stg_claims": pipeline.stage_claims_job,
        "staging.stg_claim_transactions": pipeline.stage_claim_transactions_job,
        "staging.stg_claims_truth": pipeline.stage_claims_truth_job,
        "intermediate.int_claim_development": reserving.claim_development_job,
    }
    for name, job in jobs.items():
        got, want = spark.table(name), job(spark, small_book)
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert sorted(os.listdir(os.path.join(scratch_dir, "landed"))) == ["premiums"]
    assert spark.table("staging.stg_premiums").count() > 0
