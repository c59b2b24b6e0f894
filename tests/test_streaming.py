"""Streaming ledger aggregates: restarts neither lose nor repeat events."""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import functions as F

from reservekit.operators import ledger as lg
from reservekit.operators.staging import distinct_transactions, stage_transactions
from reservekit.sources.book import current_version, read_table
from reservekit.schemas import CLAIM_TRANSACTIONS
from reservekit.streaming import ledger_streams, quiet_claims
from tests.books import CREATED


def test_claim_balances_survive_a_restart_and_late_copies(spark, small_book, scratch_dir):
    ledger = read_table(spark, small_book, "claim_transactions")
    source = os.path.join(scratch_dir, "incoming")
    table = os.path.join(scratch_dir, "balances")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    early = F.col("created_at") < F.lit("2022-01-01 00:00:00").cast("timestamp")
    ledger.filter(early).repartition(3).write.parquet(source)
    ledger_streams.run_claim_balances(spark, source, table, checkpoint)
    # The stream stops; the rest of the ledger and a second copy of every row arrive later.
    ledger.filter(~early).repartition(2).write.mode("append").parquet(source)
    ledger.repartition(2).write.mode("append").parquet(source)
    result = ledger_streams.run_claim_balances(spark, source, table, checkpoint)

    expected = lg.claim_totals(stage_transactions(distinct_transactions(ledger)))
    got = result.select("claim_id", "events", "paid_to_date", "case_reserve", "incurred_to_date")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_development_cells_stream_matches_batch(spark, small_book, scratch_dir):
    from reservekit.operators import triangles as tri

    ledger = read_table(spark, small_book, "claim_transactions")
    source = os.path.join(scratch_dir, "incoming")
    ledger.repartition(4).write.parquet(source)
    ledger.limit(50).write.mode("append").parquet(source)  # a later re-delivery of some rows
    got = ledger_streams.run_development_cells(
        spark, source, os.path.join(scratch_dir, "cells"), os.path.join(scratch_dir, "checkpoint")
    )
    expected = tri.development_cells(tri.ledger_cells(stage_transactions(distinct_transactions(ledger))))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def _events(spark, rows):
    """Ledger rows from (id, claim, day, type, reserve change); all made up for the test."""
    full = [(n, claim, day, day.year, kind, 0.0, float(change), 2020, "Auto", CREATED) for n, claim, day, kind, change in rows]
    return spark.createDataFrame(full, CLAIM_TRANSACTIONS)


def test_quiet_claims_are_raised_once_and_follow_late_events(spark, scratch_dir):
    source, store = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "quiet")
    start = date(2020, 1, 1)

    def day(n):
        return start + timedelta(days=n)

    def run():
        rows = quiet_claims.run_quiet_claims(spark, source, store).collect()
        return {(r.claim_id, (r.quiet_since - start).days): (float(r.case_reserve), r.resumed_date) for r in rows}

    _events(spark, [
        (1, 1, day(0), "OPEN", 100),
        (2, 2, day(0), "OPEN", 70), (3, 2, day(10), "CLOSE", -70),
        (4, 3, day(21), "OPEN", 50),
        (5, 4, day(5), "PAYMENT", -5), (6, 4, day(5), "close", 0), (7, 4, day(185), "CLOSE", 0),
        (8, 5, day(200), "OPEN", 30),
    ]).write.parquet(source)
    # Claim 3 is quiet for 179 days only; claim 4 resumes on the very day of its alert.
    assert run() == {(1, 0): (100, None), (4, 5): (-5, day(185))}

    assert run() == {(1, 0): (100, None), (4, 5): (-5, day(185))}  # restarted without new files
    _events(spark, [
        (8, 5, day(200), "OPEN", 30),  # delivered again
        (9, 1, day(60), "PAYMENT", -40),  # late: claim 1 was not quiet after day 0, but is after day 60
        (10, 4, day(4), "OPEN", 25),  # late: more reserve behind a standing alert
        (11, 3, day(201), "PAYMENT", -10),  # time moves on, so claim 3 has been quiet for 180 days
    ]).write.mode("append").parquet(source)
    assert run() == {(4, 5): (20, day(185)), (3, 21): (50, day(201))}
    _events(spark, [(12, 2, day(240), "REOPEN", 5)]).write.mode("append").parquet(source)
    assert run() == {(4, 5): (20, day(185)), (3, 21): (50, day(201)), (1, 60): (60, None)}

    log = [(r.claim_id, (r.quiet_since - start).days, r.change) for r in spark.read.parquet(f"{store}/alerts").collect()]
    raised = [entry[:2] for entry in log if entry[2] == "raised"]
    assert sorted(raised) == [(1, 0), (1, 60), (3, 21), (4, 5)]
    assert sorted(entry for entry in log if entry[2] != "raised") == [(1, 0, "withdrawn"), (4, 5, "updated")]


def test_a_batch_that_runs_again_raises_nothing_twice(spark, scratch_dir):
    day_rows = [(1, date(2020, 1, 1), 100, "OPEN"), (2, date(2021, 1, 1), 5, "OPEN")]
    days = spark.createDataFrame(day_rows, "claim_id bigint, transaction_date date, reserve_change int, last_status string")
    alerts = quiet_claims.quiet_alerts(days)
    stored = spark.createDataFrame([], quiet_claims.CHANGES)
    raised = quiet_claims.alert_changes(alerts, stored)
    assert [r.change for r in raised.collect()] == ["raised"]
    assert quiet_claims.alert_changes(alerts, raised).collect() == []
    assert quiet_claims.quiet_alerts(days.limit(0)).collect() == []


def test_compacted_updates_read_the_same_and_take_later_batches(spark, scratch_dir):
    table = os.path.join(scratch_dir, "updates")

    def add(batch, rows):
        spark.createDataFrame([(*row, batch) for row in rows], "claim_id int, paid int, _batch bigint").write.mode("append").parquet(table)

    add(0, [(1, 10), (2, 20), (None, 5)])
    add(1, [(1, 11)])
    add(1, [(1, 11)])  # the batch ran again
    before = ledger_streams.current_rows(spark, table, ["claim_id"]).count()
    ledger_streams.compact_updates(spark, table, ["claim_id"])
    ledger_streams.compact_updates(spark, table, ["claim_id"])
    assert current_version(spark, table)[0] == 2 and before == 3
    add(2, [(2, 22), (3, 30)])
    ledger_streams.compact_updates(spark, table, ["claim_id"])
    rows = ledger_streams.current_rows(spark, table, ["claim_id"])
    assert {tuple(r) for r in rows.collect()} == {(1, 11), (2, 22), (3, 30), (None, 5)} and rows.count() == 4
    assert len(os.listdir(os.path.join(table, "_versions"))) == 3  # two versions and their list


def test_an_empty_delivery_has_no_quiet_claims(spark, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    for _ in range(2):  # first without any file, then with a file without rows
        assert quiet_claims.run_quiet_claims(spark, source, os.path.join(scratch_dir, "quiet")).collect() == []
        _events(spark, []).write.mode("append").parquet(source)


def test_a_stream_has_as_many_state_partitions_as_tasks_run_at_once(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "out")
    _events(spark, [(1, 1, date(2020, 1, 1), "OPEN", 100)]).write.parquet(source)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "21")
    try:
        rows = ledger_streams.run_claim_balances(spark, source, f"{out}/table", f"{out}/checkpoint").collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "21"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert [r.events for r in rows] == [1]
    for step in (0, 1):
        partitions = [name for name in os.listdir(f"{out}/checkpoint/state/{step}") if name.isdigit()]
        assert len(partitions) == spark.sparkContext.defaultParallelism
