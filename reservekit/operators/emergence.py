"""What later events say about earlier estimates: emerged losses, settled reserves, and where ledger money went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservekit.functions import MONEY, ratio
from reservekit.operators import silver
from reservekit.operators.chain_ladder import link_ratios
from reservekit.operators.triangles import LOB, build_triangle
from reservekit.schemas import ALL_LINES


def actual_vs_expected(cells: DataFrame, year: int) -> DataFrame:
    """Losses that emerged in ``year`` against what the development up to its start implied.

    ``cells`` comes from :func:`reservekit.operators.triangles.ledger_cells`. One
    row per line, method and accident year known at the prior year-end. The
    expectation is the amount to date times (link ratio - 1); it is null for the
    oldest year, which no other year shows the way.
    """
    prior = build_triangle(cells.where(F.col("cut_year") < year))
    keys = [LOB, "method", "accident_year"]
    factors = link_ratios(prior).select(
        LOB, F.col("measure").alias("method"), F.col("from_age").alias("development_age"), "ata_factor"
    )
    known = prior.where(F.col("is_latest_diagonal") & F.col(LOB).isNotNull()).select(
        LOB, F.col("measure").alias("method"), "accident_year", "development_age", "cumulative_amount"
    )
    methods = F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("amount")) for m in ("paid", "incurred")])
    emerged = (
        cells.where(F.col("cut_year") == year)
        .withColumn(LOB, F.explode(F.array(LOB, F.lit(ALL_LINES))))
        .select(LOB, "accident_year", F.inline(methods))
        .groupBy(keys)
        .agg(F.sum("amount").alias("actual"))
    )
    expected = F.col("cumulative_amount").cast("double") * (F.col("ata_factor") - 1)
    actual = F.coalesce("actual", F.lit(0)).cast(MONEY)
    return (
        known.join(factors, [LOB, "method", "development_age"], "left")
        .join(emerged, keys, "left")
        .select(
            *keys,
            F.col("cumulative_amount").alias("prior_to_date"),
            expected.alias("expected_emergence"),
            actual.alias("actual_emergence"),
            (actual.cast("double") - expected).alias("difference"),
        )
    )


def case_reserve_adequacy(ledger: DataFrame, claims: DataFrame) -> DataFrame:
    """Case reserves held at year-ends against what the claims still cost, for claims since settled.

    ``ledger`` is staged, each event once; ``claims`` has each claim once. A claim
    is settled when it has a CLOSE event and no reserve left. Events are summed per
    claim and year first, so the windows see one row per claim and year of activity.
    """
    yearly = ledger.groupBy("claim_id", F.year("transaction_date").alias("year")).agg(
        F.sum("paid_amount").alias("paid"),
        F.sum("case_reserve_change").alias("reserve"),
        F.max(F.col("transaction_type") == "CLOSE").alias("closes"),
    )
    claim = Window.partitionBy("claim_id")
    up_to = claim.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = yearly.select(
        "claim_id",
        "year",
        F.lead("year").over(claim.orderBy("year")).alias("next_year"),
        F.sum("reserve").over(up_to).alias("held"),
        (F.sum("paid").over(claim) - F.sum("paid").over(up_to)).alias("later"),
        (F.max("closes").over(claim) & (F.sum("reserve").over(claim) == 0)).alias("settled"),
    )
    held = standing.where("settled and held > 0").withColumn(
        "year_end", F.explode(F.sequence(F.col("year"), F.col("next_year") - 1))
    )
    age = (F.col("year_end") - F.col("accident_year") + 1).cast("int")
    return (
        held.join(claims.select("claim_id", LOB, "accident_year"), "claim_id")
        .groupBy(LOB, age.alias("development_age"))
        .agg(
            F.count("*").alias("claims"),
            F.sum("held").cast(MONEY).alias("case_reserve"),
            F.sum("later").cast(MONEY).alias("later_paid"),
        )
        .withColumn("adequacy", ratio("case_reserve", "later_paid"))
    )


def ledger_reconciliation(delivered: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows, paid and incurred at each stage from delivery to the triangle.

    ``delivered`` holds the staged rows as landed and ``ledger`` each event once.
    Every stage is a condition in one aggregate of either, so no row is shuffled.
    """
    held_back = F.size(silver.broken_rules(silver.silver_rules()["claim_transactions"])) > 0
    outside = F.coalesce(F.col("transaction_year") < F.col("accident_year"), F.lit(False))
    stages = {
        "ledger": F.lit(True),
        "quarantined": held_back,
        "silver": ~held_back,
        "outside_triangle": outside,
        "in_triangle": ~outside,
        "without_line": ~outside & F.col(LOB).isNull(),
    }

    def totals(stage: Column, name: str) -> Column:
        sums = [
            F.coalesce(F.sum(F.when(stage, F.col(c))), F.lit(0)).cast(MONEY).alias(to)
            for c, to in (("paid_amount", "paid"), ("incurred_change", "incurred"))
        ]
        return F.struct(F.count_if(stage).alias("row_count"), *sums).alias(name)

    landed = delivered.agg(totals(F.lit(True), "delivered"))
    both = landed.crossJoin(ledger.agg(*[totals(stage, name) for name, stage in stages.items()]))  # one row each
    fields = ("row_count", "paid", "incurred")
    repeated = F.struct(
        *[(F.col(f"delivered.{f}") - F.col(f"ledger.{f}")).cast("long" if f == "row_count" else MONEY).alias(f) for f in fields]
    )
    rows = {"delivered": F.col("delivered"), "repeated": repeated} | {name: F.col(name) for name in stages}
    return both.select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("stage"), *[row[f].alias(f) for f in fields]) for name, row in rows.items()]))
    )
