"""Reserving jobs over a book folder: triangles, factors, reserves and backtests.

Each job reads the raw tables it needs from ``root`` with their declared
schemas, removes re-delivered ledger copies, stages the money as exact
decimals, and composes the operators into one lazy plan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservekit.functions import MONEY
from reservekit.operators import backtest as bt
from reservekit.operators import chain_ladder as cl
from reservekit.operators import emergence as em
from reservekit.operators import triangles as tri
from reservekit.operators import uncertainty as un
from reservekit.operators.staging import (
    distinct_claims,
    distinct_transactions,
    stage_transactions,
    stage_truth,
)
from reservekit.schemas import ALL_LINES
from reservekit.sources.book import materialize_small, read_table, write_result

LOB = tri.LOB


CELL_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "transaction_year",
    "paid_amount",
    "case_reserve_change",
    "accident_year",
    "line_of_business",
]


def staged_ledger(
    spark: SparkSession, root: str, as_of: date | None = None, columns: list[str] | None = None
) -> DataFrame:
    """The ledger with each transaction once, staged; optionally cut at ``as_of``.

    ``columns`` (which must include ``transaction_id``) prunes the ledger
    before the copies are dropped, so the scan and the shuffle carry only
    what the job reads. The cut is on ``transaction_date``; it is also stated
    on ``transaction_year`` so a partitioned ledger prunes whole folders.
    """
    raw = read_table(spark, root, "claim_transactions")
    if columns is not None:
        raw = raw.select(*columns)
    if as_of is not None:
        raw = raw.filter(
            (F.col("transaction_date") <= F.lit(as_of)) & (F.col("transaction_year") <= F.lit(as_of.year))
        )
    return stage_transactions(distinct_transactions(raw))


def book_cells(spark: SparkSession, root: str, segment: str = LOB) -> DataFrame:
    """The one ledger-sized aggregate every triangle in a job is built from.

    It is materialized: at most segments x years x years rows, read by every
    later branch of the job without rescanning the ledger.
    """
    return materialize_small(tri.ledger_cells(staged_ledger(spark, root, columns=CELL_COLUMNS), segment))


def triangle_of(cells: DataFrame, incurred_tail: float = 1.0, line_tails: DataFrame | None = None):
    """Triangle, factors and reserves of one valuation of the book."""
    triangle = materialize_small(tri.build_triangle(cells))
    factors = cl.ata_factors(triangle, incurred_tail=incurred_tail, line_tails=line_tails)
    reserves = cl.chain_ladder_reserve(triangle, factors)
    return triangle, factors, reserves


# Jobs -----------------------------------------------------------------------


def valuation_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    """Valuation year and first accident year of the whole ledger."""
    return tri.valuation_bounds(book_cells(spark, root))


def measure_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger event as a paid row and an incurred row with its development age."""
    return tri.measure_amounts(staged_ledger(spark, root, columns=CELL_COLUMNS))


def development_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """Paid and incurred sums per line, accident year and age, plus all lines."""
    return tri.development_cells(book_cells(spark, root))


def triangle_spine_job(spark: SparkSession, root: str) -> DataFrame:
    """Every triangle cell that should exist up to the valuation year."""
    cells = book_cells(spark, root)
    return tri.triangle_spine(tri.development_cells(cells), tri.valuation_bounds(cells))


def claim_development_job(spark: SparkSession, root: str) -> DataFrame:
    """The spine filled with incremental amounts, zero where nothing happened."""
    cells = book_cells(spark, root)
    dev = tri.development_cells(cells)
    return tri.claim_development(tri.triangle_spine(dev, tri.valuation_bounds(cells)), dev)


def loss_triangle_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Cumulative paid and incurred triangles by line and all lines, written as a table."""
    return write_result(tri.build_triangle(book_cells(spark, root)), "loss-triangle", path)


def latest_diagonal_job(spark: SparkSession, root: str) -> DataFrame:
    """Paid and incurred to date per line and accident year."""
    return tri.latest_diagonal(tri.build_triangle(book_cells(spark, root)))


def link_ratios_job(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted and simple-average age-to-age factors."""
    return cl.link_ratios(tri.build_triangle(book_cells(spark, root)))


def tail_factors_job(spark: SparkSession, root: str) -> DataFrame:
    """Paid and incurred tail factors at the last age."""
    return cl.tail_factors(tri.build_triangle(book_cells(spark, root)))


def ata_factors_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Development factors with tails and CDFs to ultimate (strict), written as a table."""
    return write_result(cl.ata_factors(tri.build_triangle(book_cells(spark, root))), "factors", path)


def chain_ladder_reserve_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Chain ladder ultimate, case reserve, IBNR and unpaid per line, method and year, written as a table."""
    return write_result(triangle_of(book_cells(spark, root))[2], "reserves", path)


def quarter_end_reserves_job(
    spark: SparkSession, root: str, valuation: date = date(2025, 9, 30), path: str | None = None
) -> DataFrame:
    """Chain ladder reserves at a quarter-end within the year, written as a table."""
    ledger = staged_ledger(spark, root, as_of=valuation, columns=CELL_COLUMNS)
    triangle = materialize_small(tri.quarter_triangle(ledger, valuation))
    reserves = cl.chain_ladder_reserve(triangle, cl.ata_factors(triangle, strict=False))
    reserves = reserves.withColumnRenamed("age_at_valuation", "age_quarters").drop("valuation_year")
    return write_result(reserves, "quarter-end-reserves", path)


def reserve_standard_error_job(spark: SparkSession, root: str) -> DataFrame:
    """Chain ladder losses without tail, with the standard error of each."""
    triangle, _, _ = triangle_of(book_cells(spark, root))
    return un.reserve_standard_error(triangle)


def true_ultimates_job(spark: SparkSession, root: str) -> DataFrame:
    """True ultimate loss and unreported claims per line and accident year."""
    return bt.true_ultimates(stage_truth(read_table(spark, root, "claims_truth")))


def reserve_backtest_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Chain ladder estimates graded against the true ultimates, written as a table."""
    reserves = triangle_of(book_cells(spark, root))[2]
    return write_result(bt.reserve_backtest(reserves, true_ultimates_job(spark, root)), "backtest", path)


def backtest_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Total ultimate error over all accident years per line and method."""
    return bt.backtest_summary(reserve_backtest_job(spark, root))


def pivot_triangle_job(spark: SparkSession, root: str) -> DataFrame:
    """Wide cumulative triangle, ages 1..N across.

    N is the number of development ages of the book, read from a one-row
    aggregate so the pivot's columns are known before the plan is built.
    """
    cells = book_cells(spark, root)
    bounds = tri.valuation_bounds(cells).first()
    n_ages = 0
    if bounds is not None and bounds["valuation_year"] is not None:
        n_ages = max(bounds["valuation_year"] - bounds["first_accident_year"] + 1, 0)
    return tri.pivot_triangle(tri.build_triangle(cells), n_ages)


def chain_ladder_single_measure_job(spark: SparkSession, root: str, valuation_year: int = 2023) -> DataFrame:
    """Whole-book chain ladder at an explicit valuation year, no tail, both measures.

    Rows with transaction or accident year after the valuation year are left
    out; all lines form one segment.
    """
    ledger = staged_ledger(spark, root, columns=CELL_COLUMNS).filter(
        (F.col("transaction_year") <= valuation_year) & (F.col("accident_year") <= valuation_year)
    )
    cells = tri.ledger_cells(ledger.withColumn("_segment", F.lit("book")), "_segment")
    dev = tri.development_cells(cells, "_segment", "_total").filter(F.col("_segment") == "book")
    spine = tri.triangle_spine(dev, tri.valuation_bounds(cells, valuation_year), "_segment")
    triangle = tri.loss_triangle(tri.claim_development(spine, dev, "_segment"), "_segment")
    return cl.single_measure_chain_ladder(triangle)


def chain_ladder_line_tails_job(spark: SparkSession, root: str) -> DataFrame:
    """Chain ladder with each line's incurred tail from the line assumptions table."""
    line_tails = read_table(spark, root, "line_assumptions")
    reserves = triangle_of(book_cells(spark, root), line_tails=line_tails)[2]
    return reserves.select(
        LOB, "method", "accident_year", "cdf_to_ultimate", "ultimate_loss", "ibnr_reserve", "total_unpaid"
    )


def triangle_by_segment_job(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative triangles by the claim's state, plus an all-states total.

    Each ledger row takes the state of its claim header; rows without a known
    claim, or whose claim has no state, fall in the null segment.
    """
    triangle = tri.build_triangle(state_cells(spark, root), "segment", "All states")
    return triangle.select(
        "segment",
        "measure",
        "accident_year",
        "development_age",
        "incremental_amount",
        "cumulative_amount",
        "is_latest_diagonal",
    )


def year_end_cells(cells: DataFrame, year_ends: list[int]) -> DataFrame:
    """Cells of several year-end valuations at once, keyed by ``valuation_end_year``.

    A cell dated in ``cut_year`` belongs to every valuation at or after that
    year, so each cell row is expanded over the requested year ends it falls
    in; the expansion is bounded by the number of valuations asked for.
    """
    first, last = min(year_ends), max(year_ends)
    return (
        cells.filter(F.col("cut_year") <= last)
        .withColumn(
            "valuation_end_year",
            F.explode(F.sequence(F.greatest(F.col("cut_year"), F.lit(first)), F.lit(last))),
        )
        .filter(F.col("valuation_end_year").isin(year_ends))
    )


def reserves_by_year_end(
    cells: DataFrame, year_ends: list[int], segment: str = LOB, total_label: str = ALL_LINES, strict: bool = True
) -> DataFrame:
    """Chain ladder reserves of every year-end valuation in one plan, keyed by ``valuation_end_year``.

    Each valuation takes its own valuation year and bounds from its own rows.
    """
    keys = ["valuation_end_year"]
    triangle = materialize_small(tri.build_triangle(year_end_cells(cells, year_ends), segment, total_label, keys=keys))
    factors = cl.ata_factors(triangle, strict=strict, segment=segment, keys=keys)
    return cl.chain_ladder_reserve(triangle, factors, segment, keys)


def state_cells(spark: SparkSession, root: str) -> DataFrame:
    """Ledger cells by the state of each event's claim (null for unknown claims or states).

    The ledger is first summed per claim and cell, so a claim with a third
    of all events reaches the join with the claim headers as a few dozen
    rows; the per-claim sums are then re-summed by state.
    """
    claims = distinct_claims(read_table(spark, root, "claims").select("claim_id", "state")).select(
        "claim_id", F.col("state").alias("segment")
    )
    ledger = staged_ledger(spark, root, columns=[*CELL_COLUMNS, "claim_id"])
    per_claim = tri.ledger_cells(ledger, "claim_id")
    by_state = per_claim.join(claims, "claim_id", "left")
    return materialize_small(
        by_state.groupBy("segment", "accident_year", "transaction_year", "cut_year").agg(
            F.sum("paid").alias("paid"), F.sum("incurred").alias("incurred")
        )
    )


def chain_ladder_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Chain ladder reserves per claim state and an all-states total.

    The same method as by line, on triangles segmented by the state of the
    claim each ledger event belongs to: where reserves sit geographically,
    for state-level reporting. Events of unknown claims or states form the
    null segment, which counts in the total but gets no reserve of its own.
    """
    triangle = materialize_small(tri.build_triangle(state_cells(spark, root), "segment", "All states"))
    factors = cl.ata_factors(triangle, segment="segment")
    return cl.chain_ladder_reserve(triangle, factors, segment="segment").withColumnRenamed("segment", "state")


def reserve_movement_job(spark: SparkSession, root: str, prior_year: int = 2024, current_year: int = 2025) -> DataFrame:
    """Change in ultimates and unpaid between two year-end valuations.

    Both valuations come from one aggregate of the ledger and one plan.
    """
    reserves = reserves_by_year_end(book_cells(spark, root), [prior_year, current_year])
    keys = [LOB, "method", "accident_year"]
    prior = reserves.filter(F.col("valuation_end_year") == prior_year).select(
        *keys, F.col("ultimate_loss").alias("prior_ultimate"), F.col("total_unpaid").alias("prior_unpaid")
    ).alias("p")
    current = reserves.filter(F.col("valuation_end_year") == current_year).select(
        *keys, F.col("ultimate_loss").alias("current_ultimate"), F.col("total_unpaid").alias("current_unpaid")
    ).alias("c")
    cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    joined = prior.join(current, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"p.{k}"), F.col(f"c.{k}")).alias(k) for k in keys],
        "prior_ultimate",
        "current_ultimate",
        (F.col("current_ultimate") - F.col("prior_ultimate")).cast(MONEY).alias("ultimate_change"),
        "prior_unpaid",
        "current_unpaid",
        (F.col("current_unpaid") - F.col("prior_unpaid")).cast(MONEY).alias("unpaid_change"),
    )


def reserve_by_valuation_history_job(
    spark: SparkSession, root: str, first_year: int = 2018, last_year: int = 2025
) -> DataFrame:
    """Chain ladder totals at every year-end valuation from ``first_year`` to ``last_year``.

    All valuations are built in one plan from the same small cell aggregate,
    so the ledger is read once however many years are shown.
    """
    return _totals_by_valuation(reserves_by_year_end(book_cells(spark, root), list(range(first_year, last_year + 1))))


def reserve_by_segment_history_job(
    spark: SparkSession, root: str, first_year: int = 2018, last_year: int = 2025
) -> DataFrame:
    """Chain ladder totals per claim state at every year-end: which states the movements come from."""
    years = list(range(first_year, last_year + 1))
    reserves = reserves_by_year_end(state_cells(spark, root), years, "segment", "All states", strict=False)
    return _totals_by_valuation(reserves, "segment")


def _totals_by_valuation(reserves: DataFrame, segment: str = LOB) -> DataFrame:
    return (
        reserves.groupBy("valuation_end_year", segment, "method")
        .agg(
            F.count(F.lit(1)).alias("accident_years"),
            F.sum("ultimate_loss").cast(MONEY).alias("total_ultimate"),
            F.sum("ibnr_reserve").cast(MONEY).alias("total_ibnr"),
            F.sum("total_unpaid").cast(MONEY).alias("total_unpaid"),
        )
        .select(
            F.make_date(F.col("valuation_end_year"), F.lit(12), F.lit(31)).alias("valuation_date"),
            segment,
            "method",
            "accident_years",
            "total_ultimate",
            "total_ibnr",
            "total_unpaid",
        )
    )


def actual_vs_expected_emergence_job(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Losses that emerged in ``year`` against what the factors of the year-end before implied."""
    return em.actual_vs_expected(book_cells(spark, root), year)


def case_reserve_adequacy_job(spark: SparkSession, root: str) -> DataFrame:
    """Case reserves of settled claims against what they still cost, by line and age."""
    columns = ["transaction_id", "claim_id", "transaction_date", "transaction_type", "paid_amount", "case_reserve_change"]
    claims = distinct_claims(read_table(spark, root, "claims").select("claim_id", LOB, "accident_year"))
    return em.case_reserve_adequacy(staged_ledger(spark, root, columns=columns), claims)


def reconcile_ledger_to_reserves_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows and money of the ledger at each stage from delivery to the triangle."""
    columns = [*CELL_COLUMNS, "transaction_type"]
    delivered = stage_transactions(read_table(spark, root, "claim_transactions").select(*columns))
    return em.ledger_reconciliation(delivered, staged_ledger(spark, root, columns=columns))
