"""Development cells and loss triangles.

The only data-sized step is :func:`ledger_cells`, one partial aggregate of the
ledger down to (segment, accident year, transaction year). Everything after it
works on a table of at most segments x measures x years x years rows, so the
windows, joins and the spine below are cheap whatever the ledger size, and the
ledger is scanned once per plan (Spark reuses the identical exchange).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reservekit.functions import MONEY
from reservekit.schemas import ALL_LINES, MEASURES
from reservekit.sources.book import materialize_small

LOB = "line_of_business"


def ledger_cells(staged: DataFrame, segment: str = LOB) -> DataFrame:
    """Sum paid and incurred per (segment, accident year, transaction year, cut year).

    ``staged`` is a staged ledger (exact money, ``incurred_change`` present),
    each transaction once. ``cut_year`` is the calendar year of
    ``transaction_date``; it lets year-end valuations be cut from this one
    small table instead of rescanning the ledger.
    """
    return staged.groupBy(
        F.col(segment).alias(segment),
        F.col("accident_year").cast("int").alias("accident_year"),
        F.col("transaction_year").cast("int").alias("transaction_year"),
        F.year("transaction_date").alias("cut_year"),
    ).agg(
        F.sum("paid_amount").alias("paid"),
        F.sum("incurred_change").alias("incurred"),
    )


def valuation_bounds(cells: DataFrame, valuation_year: int | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """``valuation_year`` (greatest transaction year, unless given) and
    ``first_accident_year`` (least accident year), over all segments together.

    One row, or one row per value of ``keys`` (for example one per valuation
    when several valuations of a book are built in one plan).
    """
    v = F.max("transaction_year") if valuation_year is None else F.lit(valuation_year)
    return cells.groupBy(*keys).agg(
        v.cast("int").alias("valuation_year"),
        F.min("accident_year").cast("int").alias("first_accident_year"),
    )


def measure_amounts(staged: DataFrame) -> DataFrame:
    """Two rows per ledger event: measure ``paid`` and ``incurred`` with the development age.

    ``development_age = transaction_year - accident_year + 1``; it may be 0 or
    less for backdated rows.
    """
    return staged.select(
        "transaction_id",
        LOB,
        F.col("accident_year").cast("int").alias("accident_year"),
        (F.col("transaction_year") - F.col("accident_year") + 1).cast("int").alias("development_age"),
        F.inline(
            F.array(
                F.struct(F.lit("paid").alias("measure"), F.col("paid_amount").cast(MONEY).alias("amount")),
                F.struct(F.lit("incurred").alias("measure"), F.col("incurred_change").cast(MONEY).alias("amount")),
            )
        ),
    )


def _measure_rows(cells: DataFrame, segment: str, keys: Sequence[str] = ()) -> DataFrame:
    return cells.select(
        *keys,
        segment,
        "accident_year",
        (F.col("transaction_year") - F.col("accident_year") + 1).alias("development_age"),
        F.inline(
            F.array(
                F.struct(F.lit("paid").alias("measure"), F.col("paid").alias("amount")),
                F.struct(F.lit("incurred").alias("measure"), F.col("incurred").alias("amount")),
            )
        ),
    )


def development_cells(
    cells: DataFrame, segment: str = LOB, total_label: str = ALL_LINES, keys: Sequence[str] = ()
) -> DataFrame:
    """Incremental amount per observed (segment, measure, accident year, age), plus a total.

    Rows with a null segment form their own group labelled null; the total
    label sums every row, null segments included. The two are never merged.
    """
    rows = _measure_rows(cells, segment, keys)
    cell = [*keys, "measure", "accident_year", "development_age"]
    per_segment = rows.groupBy(segment, *cell).agg(F.sum("amount").alias("incremental_amount"))
    total = rows.groupBy(*cell).agg(F.sum("amount").alias("incremental_amount")).select(
        F.lit(total_label).alias(segment), *cell, "incremental_amount"
    )
    return per_segment.unionByName(total).select(
        *keys,
        F.col(segment).cast("string").alias(segment),
        "measure",
        F.col("accident_year").cast("int"),
        F.col("development_age").cast("int"),
        F.col("incremental_amount").cast(MONEY),
    )


def triangle_spine(
    dev_cells: DataFrame, bounds: DataFrame, segment: str = LOB, keys: Sequence[str] = ()
) -> DataFrame:
    """Every cell that should exist: each segment label, measure, accident year from the
    first year to the valuation year, and age 1.. up to the valuation year.

    ``bounds`` is the output of :func:`valuation_bounds`: one row, or one row
    per value of ``keys``, so it is a broadcast of a table bounded by the
    number of valuations. Empty ranges are skipped (``sequence`` would run
    backwards).
    """
    labels = dev_cells.select(*keys, segment).distinct()
    first, last = F.col("first_accident_year"), F.col("valuation_year")
    years = F.when(first <= last, F.sequence(first, last))
    with_bounds = (
        labels.join(F.broadcast(bounds), list(keys)) if keys else labels.crossJoin(F.broadcast(bounds))
    )
    return (
        with_bounds.select(
            *keys,
            segment,
            F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("measure"),
            "valuation_year",
            F.explode(years).alias("accident_year"),
        )
        .select(
            *keys,
            segment,
            "measure",
            "accident_year",
            F.explode(F.sequence(F.lit(1), last - F.col("accident_year") + 1)).alias("development_age"),
            "valuation_year",
        )
    )


def claim_development(
    spine: DataFrame, dev_cells: DataFrame, segment: str = LOB, keys: Sequence[str] = ()
) -> DataFrame:
    """Fill the spine with incremental amounts, 0 where nothing happened.

    The plain equality join never matches a null segment, so that segment's
    own cells are all zero while its amounts still count in the total. Cells
    outside the spine (age below 1) drop out.
    """
    cell = [*keys, segment, "measure", "accident_year", "development_age"]
    return spine.join(dev_cells, cell, "left").select(
        *keys,
        segment,
        "measure",
        "accident_year",
        "development_age",
        (F.col("accident_year") + F.col("development_age") - 1).cast("int").alias("calendar_year"),
        F.coalesce(F.col("incremental_amount"), F.lit(0).cast(MONEY)).cast(MONEY).alias("incremental_amount"),
        F.col("valuation_year").cast("int"),
    )


def loss_triangle(development: DataFrame, segment: str = LOB, keys: Sequence[str] = ()) -> DataFrame:
    """Cumulate along age; add ``development_months`` and ``is_latest_diagonal``."""
    w = (
        Window.partitionBy(*keys, segment, "measure", "accident_year")
        .orderBy("development_age")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return development.select(
        *keys,
        segment,
        "measure",
        "accident_year",
        "development_age",
        (F.col("development_age") * 12).cast("int").alias("development_months"),
        "calendar_year",
        "incremental_amount",
        F.sum("incremental_amount").over(w).cast(MONEY).alias("cumulative_amount"),
        (F.col("calendar_year") == F.col("valuation_year")).alias("is_latest_diagonal"),
        "valuation_year",
    )


def build_triangle(
    cells: DataFrame,
    segment: str = LOB,
    total_label: str = ALL_LINES,
    valuation_year: int | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Ledger cells to the cumulative loss triangle (development cells, spine, fill, cumulate).

    With ``keys`` (for example a valuation date), one triangle is built per
    key value in the same plan.
    """
    dev = development_cells(cells, segment, total_label, keys)
    spine = triangle_spine(dev, valuation_bounds(cells, valuation_year, keys), segment, keys)
    return loss_triangle(claim_development(spine, dev, segment, keys), segment, keys)


def quarter_triangle(staged: DataFrame, valuation: date, segment: str = LOB, total_label: str = ALL_LINES) -> DataFrame:
    """Cumulative triangle by calendar quarter, as known on the quarter-end ``valuation``.

    ``staged`` is a staged ledger, each transaction once. Age 1 is the first quarter of the
    accident year, so every accident year ends at the quarter of the valuation; rows of earlier
    quarters are left out. Cells without events are zero. The result has the columns that the
    factors and reserves of :mod:`reservekit.operators.chain_ladder` read.
    """
    quarter = (F.year("transaction_date") - F.col("accident_year")) * 4 + F.quarter("transaction_date")
    cells = (
        staged.where(F.col("transaction_date") <= F.lit(valuation))
        .groupBy(segment, "accident_year", quarter.cast("int").alias("development_age"))
        .agg(F.sum("paid_amount").alias("paid"), F.sum("incurred_change").alias("incurred"))
        .where("development_age >= 1")
    )
    cells = materialize_small(cells)
    total = cells.groupBy("accident_year", "development_age").agg(F.sum("paid").alias("paid"), F.sum("incurred").alias("incurred"))
    cells = cells.where(F.col(segment).isNotNull()).unionByName(total.withColumn(segment, F.lit(total_label)))
    first = cells.agg(F.min("accident_year").alias("first"))  # one row
    years = F.explode(F.sequence("first", F.lit(valuation.year))).alias("accident_year")
    last_age = (F.lit(valuation.year) - F.col("accident_year")) * 4 + (valuation.month + 2) // 3
    spine = (
        cells.select(segment).distinct().crossJoin(F.broadcast(first)).select(segment, years)
        .select(segment, "accident_year", last_age.alias("last_age"), F.explode(F.sequence(F.lit(1), last_age)).alias("development_age"))
    )
    w = Window.partitionBy(segment, "accident_year", "measure").orderBy("development_age")
    amounts = F.array(*[F.struct(F.lit(m).alias("measure"), F.coalesce(m, F.lit(0)).alias("amount")) for m in ("paid", "incurred")])
    filled = spine.join(cells, [segment, "accident_year", "development_age"], "left").select("*", F.inline(amounts))
    return filled.select(
        segment,
        "measure",
        "accident_year",
        "development_age",
        F.sum("amount").over(w).cast(MONEY).alias("cumulative_amount"),
        (F.col("development_age") == F.col("last_age")).alias("is_latest_diagonal"),
        F.lit(valuation.year).alias("valuation_year"),
    )


def latest_diagonal(triangle: DataFrame, segment: str = LOB, keys: Sequence[str] = ()) -> DataFrame:
    """Paid and incurred to date per segment and accident year at the valuation year."""
    cum = F.col("cumulative_amount")
    return (
        triangle.filter("is_latest_diagonal")
        .groupBy(*keys, segment, "accident_year", "development_age", "valuation_year")
        .agg(
            F.max(F.when(F.col("measure") == "paid", cum)).alias("paid_to_date"),
            F.max(F.when(F.col("measure") == "incurred", cum)).alias("incurred_to_date"),
        )
        .select(
            *keys,
            segment,
            "accident_year",
            F.col("development_age").alias("age_at_valuation"),
            "valuation_year",
            F.col("paid_to_date").cast(MONEY),
            F.col("incurred_to_date").cast(MONEY),
        )
    )


def pivot_triangle(triangle: DataFrame, max_age: int, segment: str = LOB) -> DataFrame:
    """Wide triangle: accident years down, ``age_1 .. age_<max_age>`` across.

    Cells beyond the valuation year have no row and so come out null. The
    list of ages is given so the output schema is fixed without a pass over
    the data.
    """
    ages = list(range(1, max_age + 1))
    wide = (
        triangle.groupBy(segment, "measure", "accident_year")
        .pivot("development_age", ages)
        .agg(F.first("cumulative_amount"))
    )
    return wide.select(
        segment,
        "measure",
        "accident_year",
        *[F.col(str(a)).cast(MONEY).alias(f"age_{a}") for a in ages],
    )
