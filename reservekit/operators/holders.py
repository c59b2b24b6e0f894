"""Policyholders: how much cover each has at once, and how many different ones claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reservekit.functions import MONEY, money
from reservekit.operators.triangles import LOB
from reservekit.schemas import ALL_LINES

SKETCH_BITS = 14  # standard error about 0.8 %


def peak_cover(windows: DataFrame) -> DataFrame:
    """The day on which each policyholder had most premium in force, the earliest of equal ones.

    ``windows`` holds policies with their cover windows. A policy adds its premium on its first
    day and takes it back on the day after its last. The changes are summed per holder and day
    before they are added up, so however many policies a holder has, the window sees at most one
    row per day.
    """
    premium, day_after = money("annual_premium"), F.date_add("exposure_end_date", 1)
    changes = [(F.col("effective_date"), premium, F.lit(1)), (day_after, -premium, F.lit(-1))]
    names = ("day", "premium", "one")
    change = F.inline(F.array(*[F.struct(*[c.alias(name) for c, name in zip(row, names)]) for row in changes]))
    daily = (
        windows.where("exposure_end_date >= effective_date")
        .select("policy_holder_id", change)
        .groupBy("policy_holder_id", "day")
        .agg(F.sum("premium").alias("premium"), F.sum("one").alias("policies"))
    )
    so_far = Window.partitionBy("policy_holder_id").orderBy("day")
    in_force = daily.select(
        "policy_holder_id", "day", *[F.sum(c).over(so_far).alias(c) for c in ("premium", "policies")]
    ).where("policies > 0")
    best = F.max_by(F.struct("day", "premium", "policies"), F.struct("premium", -F.unix_date("day")))
    return in_force.groupBy("policy_holder_id").agg(best.alias("peak")).select(
        "policy_holder_id",
        F.col("peak.day").alias("peak_date"),
        F.col("peak.premium").cast(MONEY).alias("peak_premium"),
        F.col("peak.policies").alias("policies"),
    )


def claimant_parts(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Per line and month of report: claims, and a sketch of the policyholders behind them.

    Sketches have a fixed size and can be merged, so any longer period follows from these rows.
    """
    holders = claims.join(policies.select("policy_id", "policy_holder_id"), "policy_id")
    return holders.groupBy(LOB, F.trunc("report_date", "month").alias("month")).agg(
        F.count("*").alias("claims"), F.hll_sketch_agg("policy_holder_id", SKETCH_BITS).alias("claimants")
    )


def claimants_by_period(spark: SparkSession, parts_path: str, months: int = 12) -> DataFrame:
    """Claims and different claimants in the ``months`` up to each month's end, from stored parts alone."""
    parts = spark.read.parquet(parts_path)
    span = parts.agg(F.max("month").alias("last_month"))  # one row
    ends = F.sequence("month", F.least(F.add_months("month", months - 1), "last_month"), F.expr("INTERVAL 1 MONTH"))
    spread = parts.crossJoin(F.broadcast(span)).select(LOB, F.explode(ends).alias("end"), "claims", "claimants")
    merged = [F.sum("claims").alias("claims"), F.hll_sketch_estimate(F.hll_union_agg("claimants")).alias("claimants")]
    lines = spread.groupBy(LOB, "end").agg(*merged)
    rows = lines.unionByName(spread.groupBy("end").agg(*merged).withColumn(LOB, F.lit(ALL_LINES)))
    return rows.select(LOB, F.last_day("end").alias("period_end"), "claims", "claimants")
