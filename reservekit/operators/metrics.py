"""Portfolio metrics: loss ratio, frequency, lapse, settlement lag, maturity, severity.

Each metric aggregates both sides to the grouping first (map-side partial
aggregation) and only then joins, so the join sees one row per group and
never a ledger-sized input. The grouping ``by`` defaults to the line of
business; groups are matched as exact text, and a null group matches the
other side's null group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservekit.functions import MONEY, ratio
from reservekit.schemas import ALL_LINES, LINES_OF_BUSINESS

LOB = "line_of_business"


def outer_by(left: DataFrame, right: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Full outer join of two aggregates on ``by``, null groups matching each other."""
    l, r = left.alias("l"), right.alias("r")
    cond = F.lit(True)
    for k in by:
        cond = cond & F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
    joined = l.join(r, cond, "full_outer")
    others = [c for c in left.columns if c not in by] + [c for c in right.columns if c not in by]
    return joined.select(
        *[F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in by],
        *[F.col(c) for c in others],
    )


def loss_ratio(truth: DataFrame, premiums: DataFrame, by: tuple[str, ...] = (LOB,)) -> DataFrame:
    """Σ true ultimate loss / Σ earned premium per group."""
    losses = truth.groupBy(*by).agg(F.sum("ultimate_loss").cast(MONEY).alias("losses"))
    earned = premiums.groupBy(*by).agg(F.sum("earned_premium").cast(MONEY).alias("earned_premium"))
    return outer_by(losses, earned, by).select(
        *by, "losses", "earned_premium", ratio("losses", "earned_premium").alias("loss_ratio")
    )


def claim_frequency(truth: DataFrame, windows: DataFrame, by: tuple[str, ...] = (LOB,)) -> DataFrame:
    """Claims (reported or not) per exposure year, per group.

    Exposure years are ``Σ (exposure_end - effective + 1) / 365``.
    """
    claims = truth.groupBy(*by).agg(F.count(F.lit(1)).alias("claims"))
    days = F.datediff("exposure_end_date", "effective_date") + 1
    exposure = windows.groupBy(*by).agg((F.sum(days).cast("double") / 365).alias("exposure_years"))
    return outer_by(claims, exposure, by).select(
        *by, "claims", "exposure_years", ratio("claims", "exposure_years").alias("frequency")
    )


def lapse_rate(windows: DataFrame, by: tuple[str, ...] = (LOB,)) -> DataFrame:
    """Lapses over observed anniversaries per group; persistency is the complement."""
    lapsed = F.col("is_lapsed")
    return (
        windows.groupBy(*by)
        .agg(
            F.count_if(lapsed).alias("lapses"),
            F.sum(F.col("active_years") - 1 + F.when(lapsed, 1).otherwise(0)).cast("bigint").alias("anniversaries"),
        )
        .withColumn("lapse_rate", ratio("lapses", "anniversaries"))
        .withColumn("persistency", 1 - F.col("lapse_rate"))
    )


def settlement_lags(claims: DataFrame, ledger: DataFrame, by: tuple[str, ...] = (LOB,)) -> DataFrame:
    """Days from report to the first event typed exactly ``CLOSE``, one row per closed claim.

    The first close is a per-claim ``min`` (partially aggregated before the
    shuffle, so a claim with very many events costs one row per map task), and
    the join then sees one row per claim on each side.
    """
    first_close = (
        ledger.filter(F.col("transaction_type") == "CLOSE")
        .groupBy("claim_id")
        .agg(F.min("transaction_date").alias("first_close"))
    )
    return claims.select("claim_id", "report_date", *by).join(first_close, "claim_id").select(
        "claim_id", *by, F.datediff("first_close", "report_date").alias("lag_days")
    )


def settlement_lag(lags: DataFrame, by: tuple[str, ...] = (LOB,)) -> DataFrame:
    """Exact median lag per group (mean of the two middle values for an even count).

    Spark's exact percentile keeps a count per distinct value and merges the
    partial counts, so its memory is bounded by the number of distinct lags
    (whole days over a few years), not by the number of claims.
    """
    return lags.groupBy(*by).agg(
        F.count(F.lit(1)).alias("claims"),
        F.median("lag_days").cast("double").alias("median_lag_days"),
    )


def approx_settlement_lag_quantiles(lags: DataFrame, accuracy: int = 10000, by: tuple[str, ...] = (LOB,)) -> DataFrame:
    """Lag at quantiles 0.5, 0.9 and 0.99 per line from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    partial summaries, so a line with most of the book never collects its
    values into one task. With ``accuracy`` 10000 the rank error is at most
    1/10000 of the group's count.
    """
    q = F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy)
    return (
        lags.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
        .select(
            *by,
            "claims",
            F.col("_q")[0].cast("int").alias("p50_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
            F.col("_q")[2].cast("int").alias("p99_days"),
        )
    )


def development_maturity(ledger: DataFrame, truth: DataFrame, by: tuple[str, ...] = (LOB,)) -> DataFrame:
    """Paid and incurred to date as shares of the true ultimate, per group."""
    to_date = ledger.groupBy(*by).agg(
        F.sum("paid_amount").cast(MONEY).alias("paid_to_date"),
        F.sum("incurred_change").cast(MONEY).alias("incurred_to_date"),
    )
    ultimate = truth.groupBy(*by).agg(F.sum("ultimate_loss").cast(MONEY).alias("true_ultimate_loss"))
    return outer_by(to_date, ultimate, by).select(
        *by,
        "paid_to_date",
        "incurred_to_date",
        "true_ultimate_loss",
        ratio("paid_to_date", "true_ultimate_loss").alias("paid_share"),
        ratio("incurred_to_date", "true_ultimate_loss").alias("incurred_share"),
    )


def claim_severity(ledger: DataFrame) -> DataFrame:
    """Incurred to date per reported claim by line and accident year.

    Distinct claims are counted by first reducing to one row per (line,
    accident year, claim), a partial aggregate, and then counting rows, so no
    per-group set of claim ids is ever held in memory.
    """
    per_claim = ledger.groupBy(LOB, "accident_year", "claim_id").agg(F.sum("incurred_change").alias("_inc"))
    return (
        per_claim.groupBy(LOB, F.col("accident_year").cast("int").alias("accident_year"))
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("_inc").cast(MONEY).alias("incurred_to_date"))
        .withColumn("severity", ratio("incurred_to_date", "claims"))
        .select(LOB, "accident_year", "claims", "incurred_to_date", "severity")
    )


def premium_by_line_year(premiums: DataFrame, total_label: str | None = ALL_LINES) -> DataFrame:
    """Earned premium per line and earned year, plus a total row per year."""
    per_line = premiums.groupBy(LOB, F.col("earned_year").alias("accident_year")).agg(
        F.sum("earned_premium").alias("earned_premium")
    )
    if total_label is None:
        return per_line
    total = premiums.groupBy(F.col("earned_year").alias("accident_year")).agg(
        F.sum("earned_premium").alias("earned_premium")
    )
    return per_line.unionByName(total.select(F.lit(total_label).alias(LOB), "accident_year", "earned_premium"))


def ultimate_loss_ratio(reserves: DataFrame, premium_by_year: DataFrame) -> DataFrame:
    """Chain ladder ultimate over premium earned in the accident year; 0 premium when none."""
    joined = reserves.join(premium_by_year, [LOB, "accident_year"], "left")
    premium = F.coalesce(F.col("earned_premium"), F.lit(0)).cast(MONEY)
    return joined.select(
        LOB,
        "method",
        "accident_year",
        "ultimate_loss",
        premium.alias("earned_premium"),
        ratio("ultimate_loss", premium).alias("ultimate_loss_ratio"),
    )


def bornhuetter_ferguson(reserves: DataFrame, premium_by_year: DataFrame, assumptions: DataFrame) -> DataFrame:
    """Bornhuetter-Ferguson ultimate and IBNR for the named lines.

    ``bf_ultimate = to-date amount of the method + premium x ELR x (1 - 1/CDF)``;
    ``bf_ibnr = bf_ultimate - incurred_to_date``. Premium is 0 when the line
    earned nothing that year; other missing inputs give null.
    """
    named = reserves.filter(F.col(LOB).isin(LINES_OF_BUSINESS))
    elr = assumptions.select(LOB, F.col("expected_loss_ratio").cast("double"))
    joined = named.join(premium_by_year, [LOB, "accident_year"], "left").join(elr, LOB, "left")
    premium = F.coalesce(F.col("earned_premium"), F.lit(0)).cast(MONEY)
    to_date = F.when(F.col("method") == "paid", F.col("paid_to_date")).otherwise(F.col("incurred_to_date"))
    unreported = 1 - F.try_divide(F.lit(1.0), F.col("cdf_to_ultimate"))
    bf = to_date.cast("double") + premium.cast("double") * F.col("expected_loss_ratio") * unreported
    return joined.select(
        LOB,
        "method",
        "accident_year",
        premium.alias("earned_premium"),
        "expected_loss_ratio",
        "cdf_to_ultimate",
        bf.alias("bf_ultimate"),
        (bf - F.col("incurred_to_date").cast("double")).alias("bf_ibnr"),
    )
