"""Claims over time: terms at the accident, year-end snapshots, settlement, what was known when."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reservekit.functions import MONEY, to_utc
from reservekit.operators.running import running_extreme
from reservekit.operators.triangles import LOB
from reservekit.schemas import ALL_LINES
from reservekit.sources.book import materialize

STATUS_AFTER = {"OPEN": "Open", "CLOSE": "Closed", "REOPEN": "Reopened"}


def claims_at_policy_version(claims: DataFrame, history: DataFrame) -> DataFrame:
    """Each claim with the policy version in force at the end of its accident day (UTC).

    Claims and versions of a policy are put in one order of time, and each claim takes the last
    version before it. So a policy with very many claims and versions is neither gathered in one
    task nor joined claim by version. Policy columns are null where no version had begun.
    """
    version = F.struct("ts", "version", LOB, "state", "annual_premium")
    begun = history.join(claims.select("policy_id"), "policy_id", "left_semi").withColumn("ts", to_utc("valid_from"))
    begun = begun.select("policy_id", "ts", F.lit(1).alias("prio"), F.col("version").alias("id"), version.alias("terms"))
    day_after = F.date_add("accident_date", 1).cast("timestamp_ntz")
    items = claims.select(
        "policy_id", "claim_id", "accident_date", day_after.alias("ts"), F.lit(0).alias("prio"), F.col("claim_id").alias("id")
    ).unionByName(begun, allowMissingColumns=True)
    # At one instant claims come first, so a version that starts as the next day begins plays no part.
    levels = [F.to_date("ts"), F.struct("ts", "prio"), F.shiftright(F.col("id"), 12)]
    found = running_extreme(items, "policy_id", levels, F.col("id"), F.col("terms"), "in_force", before=True)
    return found.where("claim_id is not null").select(
        "claim_id",
        "policy_id",
        "accident_date",
        F.col("in_force.version").alias("policy_version"),
        F.col(f"in_force.{LOB}").alias("policy_line"),
        F.col("in_force.state").alias("policy_state"),
        F.col("in_force.annual_premium").alias("annual_premium"),
    )


def claim_year_end_snapshots(ledger: DataFrame) -> DataFrame:
    """Every claim at each year-end from its first event on: status, paid, case reserve and incurred.

    ``ledger`` is staged, each transaction once. It is summed to one row per claim and year in a
    partial aggregate; the windows then see at most one row per year of a claim, and years
    without events carry the last state on.
    """
    event = F.struct("transaction_date", "transaction_id", "transaction_type")
    yearly = materialize(
        ledger.groupBy("claim_id", F.year("transaction_date").alias("year")).agg(
            F.sum("paid_amount").alias("paid"),
            F.sum("case_reserve_change").alias("reserve"),
            F.max(F.when(F.col("transaction_type").isin(*STATUS_AFTER), event)).alias("last"),
            F.min("transaction_year").alias("first_year"),
            F.max("transaction_year").alias("last_year"),
        )
    )
    bounds = yearly.agg(F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))  # one row
    in_order = Window.partitionBy("claim_id").orderBy("year")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = yearly.drop("first_year", "last_year").select(
        "claim_id",
        "year",
        F.lead("year").over(in_order).alias("next_year"),
        F.sum("paid").over(so_far).cast(MONEY).alias("paid_to_date"),
        F.sum("reserve").over(so_far).cast(MONEY).alias("case_reserve"),
        F.max("last").over(so_far).alias("last"),
    )
    first = F.greatest("year", "first_year")
    last = F.least(F.coalesce(F.col("next_year") - 1, F.col("last_year")), F.col("last_year"))
    status = F.create_map(*[F.lit(x) for pair in STATUS_AFTER.items() for x in pair])
    return (
        states.crossJoin(F.broadcast(bounds))
        .withColumn("year", F.explode(F.when(first <= last, F.sequence(first, last))))
        .select(
            F.make_date("year", F.lit(12), F.lit(31)).alias("valuation_date"),
            "claim_id",
            F.coalesce(F.element_at(status, F.col("last.transaction_type")), F.lit("Open")).alias("claim_status"),
            "paid_to_date",
            "case_reserve",
            (F.col("paid_to_date") + F.col("case_reserve")).cast(MONEY).alias("incurred_to_date"),
        )
    )


def ledger_as_known_at(ledger: DataFrame) -> DataFrame:
    """The ledger's totals at each year-end, as known at that and every later year-end.

    ``ledger`` is staged, each transaction once, so ``created_at`` is UTC. An event belongs to the
    year of its date and is known from the end of the year it arrived in; the ledger is summed
    once by those two years, and everything after works on that small table. ``restated`` is
    what later arrivals changed since the first view of the year-end.
    """
    cells = materialize(
        ledger.groupBy(LOB, F.year("transaction_date").alias("event_year"), F.year("created_at").alias("arrival_year")).agg(
            F.count("*").alias("transactions"), F.sum("paid_amount").alias("paid"), F.sum("incurred_change").alias("incurred")
        )
    )
    bounds = cells.agg(F.max("event_year").alias("last_event"), F.max("arrival_year").alias("last_arrival"))  # one row
    valuations = F.explode(F.sequence("event_year", "last_event"))
    seen = cells.crossJoin(F.broadcast(bounds)).withColumn("valuation_year", valuations)
    first_view = F.greatest("valuation_year", "arrival_year")
    known = F.explode(F.when(first_view <= F.col("last_arrival"), F.sequence(first_view, F.col("last_arrival"))))
    seen = seen.withColumn("known_year", known)
    years = ["valuation_year", "known_year"]
    amounts = [F.sum(c).alias(c) for c in ("transactions", "paid", "incurred")]
    lines = seen.groupBy(*years, LOB).agg(*amounts)
    rows = lines.unionByName(seen.groupBy(*years).agg(*amounts).withColumn(LOB, F.lit(ALL_LINES)))
    at_first = F.max(F.when(F.col("known_year") == F.col("valuation_year"), F.col("incurred")))
    at_first = at_first.over(Window.partitionBy(LOB, "valuation_year"))
    return rows.select(
        F.make_date("valuation_year", F.lit(12), F.lit(31)).alias("valuation_date"),
        F.make_date("known_year", F.lit(12), F.lit(31)).alias("known_date"),
        LOB,
        "transactions",
        F.col("paid").cast(MONEY).alias("paid_to_date"),
        F.col("incurred").cast(MONEY).alias("incurred_to_date"),
        (F.col("incurred") - F.coalesce(at_first, F.lit(0))).cast(MONEY).alias("restated"),
    )


def settlement_curve(claims: DataFrame, ledger: DataFrame, valuation: date) -> DataFrame:
    """Share of claims still open by days since report, per line, unfinished claims included.

    A product-limit estimate: claims open at ``valuation`` count as at risk up to their age and
    never as settled. Claims are first counted per line and number of days, which bounds the rows
    that the running products see.
    """
    closes = ledger.where((F.col("transaction_type") == "CLOSE") & (F.col("transaction_date") <= F.lit(valuation)))
    first_close = closes.groupBy("claim_id").agg(F.min("transaction_date").alias("closed"))
    until = F.datediff(F.coalesce("closed", F.lit(valuation)), "report_date")
    counts = (
        claims.select("claim_id", LOB, "report_date")
        .join(first_close, "claim_id", "left")
        .groupBy(LOB, F.greatest(until, F.lit(0)).alias("days"))
        .agg(F.count("*").alias("claims"), F.count("closed").alias("settled"))
    )
    onward = Window.partitionBy(LOB).orderBy(F.col("days").desc())
    at_risk = counts.withColumn("at_risk", F.sum("claims").over(onward)).where("settled > 0")
    so_far = Window.partitionBy(LOB).orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select(
        LOB, "days", "at_risk", "settled", F.product(1 - F.col("settled") / F.col("at_risk")).over(so_far).alias("open_share")
    )


def probable_duplicates(claims: DataFrame, policies: DataFrame, ledger: DataFrame, max_days: int = 3) -> DataFrame:
    """Pairs of claims of one policyholder and line whose accidents lie at most ``max_days`` apart.

    Days are dealt into buckets of ``max_days + 1``: a claim looks for partners in its own bucket
    and the one after or before, so a holder's claims are compared only where they are close.
    ``ledger`` (staged, each transaction once) gives what each claim has incurred.
    """
    amounts = ledger.groupBy("claim_id").agg(F.sum("incurred_change").alias("incurred"))
    width = max_days + 1
    day = F.unix_date("accident_date")
    known = (
        claims.join(policies.select("policy_id", "policy_holder_id"), "policy_id")
        .join(amounts, "claim_id", "left")
        .select(
            "claim_id",
            "policy_id",
            "policy_holder_id",
            F.lower(F.trim(LOB)).alias("line"),
            day.alias("day"),
            F.coalesce("incurred", F.lit(0)).cast(MONEY).alias("incurred"),
        )
    )
    known = materialize(known)
    first = known.withColumn("bucket", F.floor(F.col("day") / width))
    reach = F.sequence(F.floor((F.col("day") - max_days) / width), F.floor((F.col("day") + max_days) / width))
    other = known.withColumn("bucket", F.explode(reach))
    other = other.select("policy_holder_id", "line", "bucket", *[F.col(c).alias(f"other_{c}") for c in ("claim_id", "policy_id", "day", "incurred")])
    apart = F.abs(F.col("day") - F.col("other_day"))
    pairs = first.join(other, ["policy_holder_id", "line", "bucket"])
    return pairs.where((F.col("claim_id") < F.col("other_claim_id")) & (apart <= max_days)).select(
        "claim_id",
        "other_claim_id",
        "policy_holder_id",
        (F.col("policy_id") == F.col("other_policy_id")).alias("same_policy"),
        apart.cast("int").alias("days_apart"),
        F.col("incurred").alias("incurred_to_date"),
        F.col("other_incurred").alias("other_incurred_to_date"),
    )
