"""Standard errors of chain ladder estimates (Mack's distribution-free formula).

Everything here is triangle-sized: one array of development ages per segment and measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservekit.functions import ratio
from reservekit.operators.chain_ladder import link_ratios
from reservekit.operators.triangles import LOB


def _variances(ages: Column) -> Column:
    """Variance of each age in order; an age with one year takes the least its two predecessors allow."""

    def next_one(known: Column, age: Column) -> Column:
        one, two = F.try_element_at(known, F.lit(-1)), F.try_element_at(known, F.lit(-2))
        least = F.when(two == 0, 0.0).when(one.isNotNull() & two.isNotNull(), F.least(one * one / two, one, two))
        return F.concat(known, F.array(F.when(age["years"] > 1, age["variance"]).when(age["years"] == 1, least)))

    return F.aggregate(ages, F.array().cast("array<double>"), next_one)


def age_variances(triangle: DataFrame, segment: str = LOB) -> DataFrame:
    """Per segment and measure: ``ages``, ascending, with factor, volume and variance of each step."""
    keys = [segment, "measure"]
    w = Window.partitionBy(*keys, "accident_year").orderBy("development_age")
    amount = F.col("cumulative_amount").cast("double")
    pairs = triangle.where(F.col(segment).isNotNull()).select(
        *keys,
        F.col("development_age").alias("from_age"),
        amount.alias("c"),
        F.lead("development_age").over(w).alias("next_age"),
        F.lead(amount).over(w).alias("next_c"),
    )
    factors = link_ratios(triangle, segment).select(*keys, "from_age", F.col("ata_factor").alias("factor"))
    pairs = pairs.where("next_age = from_age + 1").join(factors, [*keys, "from_age"])
    used = F.when(F.col("c") > 0, F.col("c"))
    miss = used * (F.col("next_c") / used - F.col("factor")) ** 2
    steps = pairs.groupBy(*keys, "from_age", "factor").agg(
        F.count(used).alias("years"), F.sum(used).alias("volume"), F.sum(miss).alias("miss")
    )
    age = F.struct("from_age", "factor", "years", "volume", F.try_divide("miss", F.col("years") - 1).alias("variance"))
    ages = steps.groupBy(*keys).agg(F.sort_array(F.collect_list(age)).alias("ages"))
    with_variance = F.zip_with(
        "ages",
        _variances(F.col("ages")),
        lambda a, v: F.struct(
            a["from_age"].alias("from_age"), a["factor"].alias("factor"), a["volume"].alias("volume"), v.alias("variance")
        ),
    )
    return ages.select(*keys, with_variance.alias("ages"))


def reserve_standard_error(triangle: DataFrame, segment: str = LOB) -> DataFrame:
    """Projected loss without tail and its standard error, per segment, method and accident year.

    The loss is carried from its latest age to the last one, and each step adds the relative
    variance of the step itself and of its estimated factor. Ages without a factor change
    nothing. The error is null where an amount, volume or variance it needs is missing or zero.
    """
    latest = triangle.where(F.col("is_latest_diagonal") & F.col(segment).isNotNull())
    joined = latest.join(age_variances(triangle, segment), [segment, "measure"], "left")
    ahead = F.filter(F.coalesce("ages", F.array().cast(_AGES)), lambda a: a["from_age"] >= F.col("development_age"))
    start = F.struct(F.col("cumulative_amount").cast("double").alias("loss"), F.lit(0.0).alias("spread"))

    def step(state: Column, age: Column) -> Column:
        own, estimated = ratio(F.lit(1.0), state["loss"]), ratio(F.lit(1.0), age["volume"])
        added = ratio(age["variance"], age["factor"] ** 2) * (own + estimated)
        moved = F.struct((state["loss"] * age["factor"]).alias("loss"), (state["spread"] + added).alias("spread"))
        return F.when(age["factor"].isNull(), state).otherwise(moved)

    error = F.when(F.col("end.spread") >= 0, F.col("end.loss") * F.sqrt("end.spread"))
    at_last_age = F.size("ahead") == 0
    return joined.withColumn("ahead", ahead).withColumn("end", F.aggregate("ahead", start, step)).select(
        segment,
        F.col("measure").alias("method"),
        "accident_year",
        F.col("end.loss").alias("projected_loss"),
        F.when(at_last_age, 0.0).otherwise(error).alias("standard_error"),
    )


_AGES = "array<struct<from_age:int,factor:double,volume:double,variance:double>>"
