"""Raw-to-silver rules: value checks that hold rows back, and policy history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservekit.functions import money
from reservekit.schemas import CLAIM_STATUSES, LINES_OF_BUSINESS, TRANSACTION_TYPES


def _not_in(col: str, values: list[str]) -> Column:
    """True when ``col`` is null or not exactly one of ``values``."""
    return F.col(col).isNull() | ~F.col(col).isin(values)


def quarantine_rules() -> dict[str, dict[str, Column]]:
    """Value rules per raw table: reason -> condition that breaks it."""
    return {
        "policies": {
            "line_of_business": _not_in("line_of_business", LINES_OF_BUSINESS),
            "state": F.col("state").isNull(),
            "annual_premium": F.col("annual_premium").isNull() | (F.col("annual_premium") <= 0),
        },
        "claims": {
            "line_of_business": _not_in("line_of_business", LINES_OF_BUSINESS),
            "state": F.col("state").isNull(),
            "status": _not_in("status", CLAIM_STATUSES),
            "report_date": F.col("report_date") < F.col("accident_date"),
        },
        "claim_transactions": {
            "line_of_business": _not_in("line_of_business", LINES_OF_BUSINESS),
            "transaction_type": _not_in("transaction_type", TRANSACTION_TYPES),
        },
    }


def silver_rules() -> dict[str, dict[str, Column]]:
    """Category rules that keep a row out of silver, per table."""
    return {
        "policies": {"line_of_business": _not_in("line_of_business", LINES_OF_BUSINESS)},
        "policy_updates": {"line_of_business": _not_in("line_of_business", LINES_OF_BUSINESS)},
        "claims": {
            "line_of_business": _not_in("line_of_business", LINES_OF_BUSINESS),
            "status": _not_in("status", CLAIM_STATUSES),
        },
        "claim_transactions": {
            "line_of_business": _not_in("line_of_business", LINES_OF_BUSINESS),
            "transaction_type": _not_in("transaction_type", TRANSACTION_TYPES),
        },
        "claims_truth": {"line_of_business": _not_in("line_of_business", LINES_OF_BUSINESS)},
    }


def broken_rules(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules a row breaks (a null condition does not break one)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )


def quarantine_rows(table_name: str, df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per distinct input row and rule it breaks; ``row_key`` is the first column."""
    key = df.columns[0]
    return df.distinct().select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("bigint").alias("row_key"),
        F.explode(broken_rules(rules)).alias("reason"),
    )


def split_silver(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``_reasons``: the category rules a row breaks (empty for silver rows)."""
    return df.withColumn("_reasons", broken_rules(rules))


def policy_history(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Type 2 history of (line, state, premium) per policy.

    Items are the current policy row (at its ``created_at``) and each
    endorsement of a known policy (at ``updated_at``), ordered by time, the
    current row first on a tie, then ``update_id``. An item opens a new
    version only when its attributes differ, null-safely and exactly (text,
    premium to the cent), from the version in force; an absorbed item equals
    the version in force, so comparing with the previous item is the same
    test. Versions run from their start to the next version's start.

    Items are compared within the hours of a policy, and one row per hour
    carries the last item, the number of versions and the next start across
    hours. A policy with a very long endorsement history is thus spread over
    its hours, and the items are shuffled once.
    """
    attrs = [
        F.col("line_of_business"),
        F.col("state"),
        money("annual_premium").alias("annual_premium"),
    ]
    base = current.select(
        "policy_id",
        F.col("created_at").alias("ts"),
        F.lit(0).alias("prio"),
        F.lit(None).cast("bigint").alias("update_id"),
        *attrs,
    )
    events = (
        updates.dropDuplicates(["update_id"])
        .join(current.select("policy_id"), "policy_id", "left_semi")
        .select("policy_id", F.col("updated_at").alias("ts"), F.lit(1).alias("prio"), "update_id", *attrs)
    )
    items = base.unionByName(events)
    items = items.withColumn("hour", F.struct("policy_id", F.date_trunc("hour", "ts").alias("start")))
    order = ["ts", "prio", "update_id"]
    names = ["line_of_business", "state", "annual_premium"]
    in_hour = Window.partitionBy("hour").orderBy(*order)
    item = F.struct(*order, *names)
    compared = items.withColumn("before", F.lag(item).over(in_hour))

    def differs(one: str, other: str) -> Column:
        return reduce(lambda a, b: a | b, [~F.col(f"{one}{c}").eqNullSafe(F.col(f"{other}{c}")) for c in names])

    # whether an hour's first item opens a version depends on the hour before; the others are settled here
    compared = compared.withColumn("opens", F.col("before").isNotNull() & differs("", "before."))
    hours = compared.groupBy("hour").agg(
        F.min(item).alias("first"),
        F.max(item).alias("last"),
        F.count_if("opens").alias("opened"),
        F.min(F.when(F.col("opens"), F.col("ts"))).alias("opened_at"),
    )
    by_hour = Window.partitionBy("hour.policy_id").orderBy("hour.start")
    hours = hours.withColumn("previous", F.lag("last").over(by_hour))
    first_opens = F.col("previous").isNull() | differs("first.", "previous.")
    hours = hours.withColumn("first_opens", first_opens)
    start = F.when(F.col("first_opens"), F.col("first.ts")).otherwise(F.col("opened_at"))
    versions = F.sum(F.col("opened") + F.col("first_opens").cast("int"))
    hours = hours.select(
        "hour",
        "first_opens",
        F.coalesce(versions.over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("versions_before"),
        F.min(start).over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("next_start"),
    )
    opening = compared.join(hours, "hour").filter(F.col("opens") | (F.col("before").isNull() & F.col("first_opens")))
    valid_to = F.coalesce(F.lead("ts").over(in_hour), F.col("next_start"))
    return opening.select(
        "policy_id",
        (F.col("versions_before") + F.row_number().over(in_hour)).cast("int").alias("version"),
        F.col("ts").alias("valid_from"),
        valid_to.alias("valid_to"),
        *names,
        valid_to.isNull().alias("is_current"),
    )
