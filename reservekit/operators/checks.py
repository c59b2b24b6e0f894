"""Data checks. Each returns the offending rows; an empty result passes.

Row checks are filters or aggregates over one table; relationship checks are
anti joins after reducing the child side to distinct keys with counts, so a
hot key costs one row per map task, not one row per child row.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reservekit.functions import MONEY
from reservekit.operators.ledger import latest_claim_event
from reservekit.operators.running import ledger_running_sums
from reservekit.schemas import ALL_LINES, CLAIM_STATUSES, LINES_OF_BUSINESS, TRANSACTION_TYPES

LOB = "line_of_business"

# Columns that must be filled, per raw table.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "policies": ["policy_id", "effective_date", "line_of_business", "state", "annual_premium"],
    "claims": ["claim_id", "policy_id", "accident_date", "report_date", "line_of_business", "status"],
    "claim_transactions": ["transaction_id", "claim_id", "transaction_date", "transaction_type", "line_of_business"],
    "claims_truth": ["claim_id", "ultimate_loss"],
}

# Primary key of each raw table.
KEYS: dict[str, str] = {
    "policies": "policy_id",
    "claims": "claim_id",
    "claim_transactions": "transaction_id",
    "claims_truth": "claim_id",
    "policy_updates": "update_id",
}

# Accepted values per (table, column); compared exactly.
ACCEPTED_VALUES: list[tuple[str, str, list[str]]] = [
    ("policies", "line_of_business", LINES_OF_BUSINESS),
    ("claims", "line_of_business", LINES_OF_BUSINESS),
    ("claim_transactions", "line_of_business", LINES_OF_BUSINESS),
    ("claims_truth", "line_of_business", LINES_OF_BUSINESS),
    ("claims", "status", CLAIM_STATUSES),
    ("claim_transactions", "transaction_type", TRANSACTION_TYPES),
]

# Child column -> parent column relations.
RELATIONS: list[tuple[str, str, str, str]] = [
    ("claims", "claim_id", "claims_truth", "claim_id"),
    ("claims", "policy_id", "policies", "policy_id"),
    ("claim_transactions", "claim_id", "claims", "claim_id"),
    ("policy_updates", "policy_id", "policies", "policy_id"),
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null(tables: dict[str, DataFrame], required: dict[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """Null counts per required column that holds nulls; one pass per table."""
    frames = []
    for table, cols in required.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
        )
        frames.append(counts.select(F.lit(table).alias("table_name"), stack))
    return _union_all(frames).filter(F.col("null_rows") > 0)


def unique_keys(tables: dict[str, DataFrame], keys: dict[str, str] = KEYS) -> DataFrame:
    """Key values held by more than one row, with the number of rows."""
    frames = [
        tables[t]
        .filter(F.col(k).isNotNull())
        .groupBy(F.col(k).cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(F.lit(t).alias("table_name"), "key_value", "copies")
        for t, k in keys.items()
    ]
    return _union_all(frames)


def accepted_values(tables: dict[str, DataFrame], rules=ACCEPTED_VALUES) -> DataFrame:
    """Values outside the accepted lists, with the rows holding each; nulls skipped."""
    frames = [
        tables[t]
        .filter(F.col(c).isNotNull() & ~F.col(c).isin(values))
        .groupBy(F.col(c).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "rows")
        for t, c, values in rules
    ]
    return _union_all(frames)


def _bit(column: str) -> Column:
    """The bit that marks a whole number in its block of 64."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(column).bitwiseAND(F.lit(63)).cast("int"))


def _without_parent(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key`` that ``children`` hold and ``parents`` do not.

    Whole numbers are compared in blocks of 64, one bit each, so a table of dense keys sends and
    holds one row per block.
    """
    if {df.schema[key].dataType for df in (children, parents)} != {LongType()}:
        return children.select(key).distinct().join(parents, key, "left_anti")
    held, known = (
        df.groupBy(F.shiftright(key, 6).alias("_block")).agg(F.bit_or(_bit(key)).alias(bits))
        for df, bits in ((children, "_held"), (parents, "_known"))
    )
    absent = F.col("_held").bitwiseAND(F.bitwise_not(F.coalesce("_known", F.lit(0).cast("bigint"))))
    return (
        held.join(known, "_block", "left")
        .where(absent != 0)
        .select(absent.alias("_absent"), F.explode(F.sequence(F.col("_block") * 64, F.col("_block") * 64 + 63)).alias(key))
        .where(F.col("_absent").bitwiseAND(_bit(key)) != 0)
        .select(key)
    )


def relationships(tables: dict[str, DataFrame], relations=RELATIONS) -> DataFrame:
    """Child key values with no parent row, and how many child rows hold them."""
    frames = []
    for child, ccol, parent, pcol in relations:
        children = tables[child].filter(F.col(ccol).isNotNull()).select(F.col(ccol).alias("orphan_value"))
        parents = tables[parent].filter(F.col(pcol).isNotNull()).select(F.col(pcol).alias("orphan_value"))
        counts = children.groupBy("orphan_value").agg(F.count(F.lit(1)).alias("rows"))
        frames.append(
            counts.join(_without_parent(children, parents, "orphan_value"), "orphan_value", "left_semi").select(
                F.lit(f"{child}.{ccol}").alias("relation"), F.col("orphan_value").cast("bigint"), "rows"
            )
        )
    return _union_all(frames)


def factors_positive(factors: DataFrame) -> DataFrame:
    """Development factors of zero or less (nulls are not reported)."""
    return factors.filter(F.col("ata_factor") <= 0).select(LOB, "measure", "from_age", "ata_factor")


def closed_claims_no_reserve(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Claims with status exactly ``Closed`` whose reserve changes do not sum to 0."""
    closed = claims.filter(F.col("status") == "Closed").select("claim_id").distinct()
    balance = ledger.groupBy("claim_id").agg(F.sum("case_reserve_change").cast(MONEY).alias("reserve_balance"))
    return balance.join(closed, "claim_id", "left_semi").filter(F.col("reserve_balance") != 0)


def lines_sum_to_total(triangle: DataFrame, total_label: str = ALL_LINES) -> DataFrame:
    """Cells where the all-lines amount differs from the sum of the named lines."""
    keys = ["measure", "accident_year", "development_age"]
    total = triangle.filter(F.col(LOB) == total_label).select(*keys, F.col("cumulative_amount").alias("all_lines"))
    lines = (
        triangle.filter((F.col(LOB) != total_label) & F.col(LOB).isNotNull())
        .groupBy(*keys)
        .agg(F.sum("cumulative_amount").cast(MONEY).alias("lines_sum"))
    )
    return total.join(lines, keys, "full_outer").filter(~F.col("all_lines").eqNullSafe(F.col("lines_sum")))


def dates_in_order(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Claims reported before their accident, and events dated before their claim's report.

    Only claims whose earliest event precedes their report can hold an
    offending event. The earliest event per claim is a partial aggregate, so
    the ledger meets the claim headers only for those candidate claims and a
    hot claim with no early event never enters a join.
    """
    c = claims.select("claim_id", "accident_date", "report_date").distinct()
    early_report = c.filter(F.col("report_date") < F.col("accident_date")).select(
        "claim_id", F.lit(None).cast("bigint").alias("transaction_id"), F.lit("report_before_accident").alias("reason")
    )
    first_event = ledger.groupBy("claim_id").agg(F.min("transaction_date").alias("_first"))
    candidates = (
        first_event.join(c.select("claim_id", "report_date"), "claim_id")
        .filter(F.col("_first") < F.col("report_date"))
        .select("claim_id", "report_date")
    )
    early_txn = (
        ledger.select("claim_id", "transaction_id", "transaction_date")
        .join(candidates, "claim_id")
        .filter(F.col("transaction_date") < F.col("report_date"))
        .select("claim_id", "transaction_id", F.lit("transaction_before_report").alias("reason"))
    )
    return early_report.unionByName(early_txn).distinct()


def paid_never_decreases(triangle: DataFrame) -> DataFrame:
    """Paid cells with a negative increment (incurred may fall)."""
    return triangle.filter((F.col("measure") == "paid") & (F.col("incremental_amount") < 0)).select(
        LOB, "accident_year", "development_age", "incremental_amount"
    )


def triangle_complete(triangle: DataFrame) -> DataFrame:
    """Segment, measure and year whose ages are not exactly 1..valuation age, once each."""
    stats = triangle.groupBy(LOB, "measure", "accident_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("development_age").alias("n_ages"),
        F.min("development_age").alias("min_age"),
        F.max("development_age").alias("max_age"),
        F.max("valuation_year").alias("_v"),
    )
    expected = F.col("_v") - F.col("accident_year") + 1
    bad = (
        (F.col("min_age") != 1)
        | (F.col("max_age") != expected)
        | (F.col("n_rows") != F.col("max_age"))
        | (F.col("n_ages") != F.col("max_age"))
    )
    return stats.filter(bad).select(LOB, "measure", "accident_year", "n_rows", "min_age", "max_age")


def triangle_reconciles(triangle: DataFrame, ledger: DataFrame, total_label: str = ALL_LINES) -> DataFrame:
    """Measures whose all-lines latest diagonal total differs from the ledger total."""
    tri_tot = (
        triangle.filter((F.col(LOB) == total_label) & F.col("is_latest_diagonal"))
        .groupBy("measure")
        .agg(F.sum("cumulative_amount").cast(MONEY).alias("triangle_total"))
    )
    led = ledger.agg(
        F.sum("paid_amount").alias("paid"), F.sum("incurred_change").alias("incurred")
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("paid").alias("measure"), F.col("paid").cast(MONEY).alias("ledger_total")),
                F.struct(F.lit("incurred").alias("measure"), F.col("incurred").cast(MONEY).alias("ledger_total")),
            )
        )
    )
    return tri_tot.join(led, "measure", "full_outer").filter(
        ~F.col("triangle_total").eqNullSafe(F.col("ledger_total"))
    ).select("measure", "triangle_total", "ledger_total")


def backtest_within(summary: DataFrame, tolerance: float = 0.05, total_label: str = ALL_LINES) -> DataFrame:
    """Methods whose all-lines total ultimate error exceeds the tolerance."""
    return summary.filter(
        (F.col(LOB) == total_label) & (F.abs(F.col("ultimate_error_pct")) > tolerance)
    ).select("method", "ultimate_error_pct")


def policies_valid(windows: DataFrame, window_end: date) -> DataFrame:
    """Policies with a bad premium or an impossible cover window."""
    end = F.lit(window_end)
    rules = {
        "premium": F.col("annual_premium").isNull() | (F.col("annual_premium") <= 0),
        "window": (F.col("exposure_end_date") < F.col("effective_date")) | (F.col("exposure_end_date") > end),
        "active_years": F.col("active_years") < 1,
        "in_force_ends_early": ~F.col("is_lapsed") & (F.col("exposure_end_date") != end),
    }
    return _reasons(windows, "policy_id", rules).select("policy_id", "reason")


def _reasons(df: DataFrame, key: str | list[str], rules: dict[str, object]) -> DataFrame:
    """One row per input row and rule it breaks (null rule results do not fire).

    Rows that break no rule, nearly all, are left out before reasons are listed.
    """
    keys = [key] if isinstance(key, str) else key
    broken = {name: F.coalesce(cond, F.lit(False)) for name, cond in rules.items()}
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in broken.items()])
    return (
        df.where(reduce(lambda a, b: a | b, broken.values()))
        .select(*keys, F.explode(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def claims_within_exposure(claims: DataFrame, windows: DataFrame, truth: DataFrame) -> DataFrame:
    """Claims outside their policy's cover, with a wrong accident year, or a non-positive ultimate."""
    c = claims.select("claim_id", "policy_id", "accident_date", "accident_year")
    w = windows.select("policy_id", "effective_date", "exposure_end_date")
    outside = (
        c.join(w, "policy_id")
        .filter((F.col("accident_date") < F.col("effective_date")) | (F.col("accident_date") > F.col("exposure_end_date")))
        .select("claim_id", F.lit("outside_window").alias("reason"))
    )
    wrong_year = c.filter(F.col("accident_year") != F.year("accident_date")).select(
        "claim_id", F.lit("accident_year").alias("reason")
    )
    bad_ultimate = (
        truth.filter(F.col("ultimate_loss") <= 0)
        .select("claim_id")
        .join(c.select("claim_id"), "claim_id", "left_semi")
        .select("claim_id", F.lit("ultimate").alias("reason"))
    )
    return outside.unionByName(wrong_year).unionByName(bad_ultimate).distinct()


def _with_policy(premiums: DataFrame, windows: DataFrame | None, columns: list[str]) -> DataFrame:
    """``premiums`` with ``columns`` of their policy: their own, or those of ``windows`` if given."""
    return premiums if windows is None else premiums.drop(*columns).join(windows.select("policy_id", *columns), "policy_id")


def premiums_within_exposure(premiums: DataFrame, windows: DataFrame | None = None) -> DataFrame:
    """Premium rows outside the cover window, non-positive, or under one day.

    Rows that carry their policy's ``effective_date`` and ``exposure_end_date``
    are checked as they are read; others need ``windows`` to look them up in.
    """
    joined = _with_policy(premiums, windows, ["effective_date", "exposure_end_date"])
    rules = {
        "outside_window": (F.col("earned_period") < F.trunc("effective_date", "month"))
        | (F.col("earned_period") > F.col("exposure_end_date")),
        "premium": F.col("earned_premium") <= 0,
        "days": F.col("earned_days") < 1,
    }
    return _reasons(joined, ["policy_id", "earned_period"], rules)


def premium_pro_rata(premiums: DataFrame, windows: DataFrame | None = None) -> DataFrame:
    """Policies whose total earned premium is off ``annual x days / 365`` by more than a cent a month.

    Rows that do not carry their policy's ``annual_premium`` need ``windows``.
    """
    carried = ["annual_premium"] if windows is None else []
    totals = premiums.groupBy("policy_id", *carried).agg(
        F.sum("earned_premium").cast(MONEY).alias("total_earned"),
        F.count(F.lit(1)).alias("months"),
        F.sum("earned_days").alias("_days"),
    )
    joined = _with_policy(totals, windows, ["annual_premium"])
    expected = F.col("annual_premium").cast("double") * F.col("_days") / 365
    diff = F.abs(F.col("total_earned").cast("double") - expected)
    return joined.select("policy_id", "total_earned", expected.alias("expected"), "months").filter(
        diff > F.col("months") * 0.01 + 1e-9
    )


def valuation_respected(claims: DataFrame, ledger: DataFrame, truth: DataFrame, valuation: date) -> DataFrame:
    """Rows dated after the valuation, and claims that differ from the reported truth."""
    v = F.lit(valuation)
    reported = truth.filter(F.col("is_reported")).select("claim_id").distinct()
    claim_ids = claims.select("claim_id").distinct()
    frames = [
        claims.filter(F.col("report_date") > v).select(F.col("claim_id").alias("key_value"), F.lit("claim_after_valuation").alias("reason")),
        ledger.filter(F.col("transaction_date") > v).select(F.col("transaction_id").alias("key_value"), F.lit("transaction_after_valuation").alias("reason")),
        claim_ids.join(reported, "claim_id", "left_anti").select(F.col("claim_id").alias("key_value"), F.lit("claim_not_in_truth").alias("reason")),
        reported.join(claim_ids, "claim_id", "left_anti").select(F.col("claim_id").alias("key_value"), F.lit("truth_not_in_claims").alias("reason")),
    ]
    return _union_all(frames).distinct()


def one_open_per_claim(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Claims without exactly one OPEN on their report date, and events without a claim."""
    c = claims.select("claim_id", "report_date")
    opens = ledger.filter(F.col("transaction_type") == "OPEN").select("claim_id", "transaction_date")
    counts = (
        opens.join(c, "claim_id")
        .filter(F.col("transaction_date") == F.col("report_date"))
        .groupBy("claim_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    bad_open = (
        c.join(counts, "claim_id", "left")
        .filter(F.coalesce(F.col("_n"), F.lit(0)) != 1)
        .select("claim_id", F.lit("open_count").alias("reason"))
    )
    no_claim = (
        ledger.select("claim_id").distinct()
        .join(c.select("claim_id"), "claim_id", "left_anti")
        .select("claim_id", F.lit("no_claim").alias("reason"))
    )
    return bad_open.unionByName(no_claim)


def settled_book_reconciles(ledger: DataFrame, truth: DataFrame) -> DataFrame:
    """Claims whose ledger ends with CLOSE but whose payments miss the true ultimate or reserve is not 0."""
    last = latest_claim_event(ledger).filter("is_closed").select("claim_id")
    totals = ledger.groupBy("claim_id").agg(
        F.sum("paid_amount").cast(MONEY).alias("paid_total"),
        F.sum("case_reserve_change").cast(MONEY).alias("reserve_total"),
    )
    return (
        totals.join(last, "claim_id", "left_semi")
        .join(truth.select("claim_id", "ultimate_loss"), "claim_id")
        .filter((F.col("paid_total") != F.col("ultimate_loss")) | (F.col("reserve_total") != 0))
        .select("claim_id", "paid_total", "reserve_total", "ultimate_loss")
    )


def balances_non_negative(ledger: DataFrame) -> DataFrame:
    """Events that leave a negative running case reserve, or pay a negative amount."""
    running = ledger_running_sums(ledger, ["case_reserve_change"])
    rules = {
        "negative_reserve": F.col("case_reserve_change_running") < 0,
        "negative_payment": F.col("paid_amount") < 0,
    }
    return _reasons(running, ["transaction_id", "claim_id"], rules)


def status_matches_ledger(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Claims whose status or closing date disagrees with their last event."""
    last = latest_claim_event(ledger)
    joined = claims.select("claim_id", "status", "closed_date").join(last, "claim_id")
    is_closed_status = F.col("status") == "Closed"
    rules = {
        "status": is_closed_status != F.col("is_closed"),
        "closed_date": F.when(
            is_closed_status, ~F.col("closed_date").eqNullSafe(F.col("last_transaction_date"))
        ).otherwise(F.col("closed_date").isNotNull()),
    }
    return _reasons(joined, "claim_id", rules)


def failure_counts(results: dict[str, DataFrame]) -> DataFrame:
    """One row per named check with its failure count and whether it passed."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")
        for name, df in results.items()
    ]
    return _union_all(frames).withColumn("passed", F.col("failures") == 0)



def _repeated(rows: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that more than one row holds.

    Whole numbers are first marked in blocks of 64, one bit each, so a table of dense keys sends
    one row per block. Only if a block has more rows than bits are the values themselves counted.
    """
    if rows.schema[column].dataType == LongType():
        blocks = rows.groupBy(F.shiftright(column, 6)).agg(F.bit_count(F.bit_or(_bit(column))).alias("values"), F.count("*").alias("n"))
        if blocks.where("n > values").isEmpty():
            return rows.limit(0)
    return rows.groupBy(column).count().where("count > 1")


def column_test_failures(
    name: str, model: DataFrame, tests: list[tuple[str, str, object]], parents: dict[str, DataFrame] | None = None
) -> DataFrame:
    """One row per (column, test, argument) of ``tests`` on one model, with its failing rows.

    ``not_null``; ``accepted_values`` with the list of values; ``unique``, which counts values held by
    more than one row; ``relationships`` with the name of a table in ``parents`` whose first column
    must hold the value. Only ``not_null`` fails on a null. Tests of single rows share one pass.
    """
    conditions = {
        "not_null": lambda c, _: F.col(c).isNull(),
        "accepted_values": lambda c, values: ~F.col(c).isin(*values),
    }
    rows = [t for t in tests if t[1] in conditions]
    result = "model_name string, column_name string, test string, failures bigint"
    counts = None
    if rows:
        structs = [
            F.struct(
                F.lit(name).alias("model_name"),
                F.lit(column).alias("column_name"),
                F.lit(test).alias("test"),
                F.count_if(conditions[test](column, argument)).alias("failures"),
            )
            for column, test, argument in rows
        ]
        counts = model.agg(F.array(*structs).alias("_tests")).select(F.inline("_tests"))
    for column, test, argument in tests:
        if test in conditions:
            continue
        present = model.where(F.col(column).isNotNull()).select(column)
        if test == "unique":
            failures = _repeated(present, column).agg(F.count("*").alias("failures"))
        elif test == "relationships":
            parent = parents[argument]
            children = present.groupBy(column).agg(F.count("*").alias("_rows"))
            orphans = children.join(parent.select(F.col(parent.columns[0]).alias(column)), column, "left_anti")
            failures = orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures"))
        else:
            raise ValueError(f"unknown column test {test!r} of {name}.{column}")
        one = failures.select(
            F.lit(name).alias("model_name"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), "failures"
        )
        counts = one if counts is None else counts.unionByName(one)
    return model.sparkSession.createDataFrame([], result) if counts is None else counts
