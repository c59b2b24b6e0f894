"""Data-check jobs over a book folder, and the gate that runs them all."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reservekit.operators import backtest as bt
from reservekit.operators import chain_ladder as cl
from reservekit.operators import checks as ck
from reservekit.operators import exposure as ex
from reservekit.operators import triangles as tri
from reservekit.operators.delivery_statistics import delivery_statistics
from reservekit.operators.staging import distinct_claims, stage_truth
from reservekit.plans.portfolio import WINDOW_END, policy_windows
from reservekit.plans.reserving import staged_ledger
from reservekit.sources.book import materialize_small, read_table, work_dir, write_result

VALUATION = date(2025, 12, 31)
RAW_TABLES = ["policies", "claims", "claim_transactions", "claims_truth", "policy_updates"]


def raw_tables(spark: SparkSession, root: str, names: list[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """The raw book tables by name."""
    return {n: read_table(spark, root, n) for n in names}


class CheckInputs:
    """The inputs the checks read, each built once per instance.

    A single check builds only what it needs. The gate shares one instance,
    so the triangle is built and materialized once, and with ``share`` the
    deduplicated ledger, claim headers and cover windows are written once to the
    shared checkpoint folder and read by every check instead of being deduplicated
    (one shuffle of the table) again per check.
    """

    def __init__(self, spark: SparkSession, root: str, share: bool = False):
        self.spark, self.root, self.share = spark, root, share
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        if not self.share:
            return df
        path = work_dir(self.spark, f"checks-{name}")
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {n: read_table(self.spark, self.root, n) for n in RAW_TABLES}

    @property
    def claims(self) -> DataFrame:
        return self._get("claims", lambda: self._shared(distinct_claims(read_table(self.spark, self.root, "claims")), "claims"))

    @property
    def ledger(self) -> DataFrame:
        return self._get("ledger", lambda: self._shared(staged_ledger(self.spark, self.root), "ledger"))

    @property
    def truth(self) -> DataFrame:
        return self._get("truth", lambda: stage_truth(read_table(self.spark, self.root, "claims_truth")))

    @property
    def triangle(self) -> DataFrame:
        return self._get(
            "triangle", lambda: materialize_small(tri.build_triangle(materialize_small(tri.ledger_cells(self.ledger))))
        )

    @property
    def factors(self) -> DataFrame:
        return self._get("factors", lambda: cl.ata_factors(self.triangle, strict=False))

    @property
    def summary(self) -> DataFrame:
        def build() -> DataFrame:
            reserves = cl.chain_ladder_reserve(self.triangle, self.factors)
            return bt.backtest_summary(bt.reserve_backtest(reserves, bt.true_ultimates(self.truth)))

        return self._get("summary", build)

    @property
    def windows(self) -> DataFrame:
        return self._get("windows", lambda: self._shared(policy_windows(self.spark, self.root), "windows"))

    @property
    def premiums(self) -> DataFrame:
        return self._get("premiums", lambda: ex.earned_premium(self.windows, keep=["effective_date", "exposure_end_date", "annual_premium"]))


# The standard checks, in the order the gate runs them.
STANDARD_CHECKS: dict[str, Callable[[CheckInputs], DataFrame]] = {
    "check_not_null": lambda b: ck.not_null(b.tables),
    "check_unique_keys": lambda b: ck.unique_keys(b.tables),
    "check_accepted_values": lambda b: ck.accepted_values(b.tables),
    "check_relationships": lambda b: ck.relationships(b.tables),
    "check_factors_positive": lambda b: ck.factors_positive(b.factors),
    "check_closed_claims_no_reserve": lambda b: ck.closed_claims_no_reserve(b.claims, b.ledger),
    "check_lines_sum_to_total": lambda b: ck.lines_sum_to_total(b.triangle),
    "check_dates_in_order": lambda b: ck.dates_in_order(b.tables["claims"], b.ledger),
    "check_paid_never_decreases": lambda b: ck.paid_never_decreases(b.triangle),
    "check_triangle_complete": lambda b: ck.triangle_complete(b.triangle),
    "check_triangle_reconciles": lambda b: ck.triangle_reconciles(b.triangle, b.ledger),
    "check_backtest_within": lambda b: ck.backtest_within(b.summary),
    "check_policies_valid": lambda b: ck.policies_valid(b.windows, WINDOW_END),
    "check_claims_within_exposure": lambda b: ck.claims_within_exposure(b.claims, b.windows, b.tables["claims_truth"]),
    "check_premiums_within_exposure": lambda b: ck.premiums_within_exposure(b.premiums),
    "check_premium_pro_rata": lambda b: ck.premium_pro_rata(b.premiums),
    "check_valuation_respected": lambda b: ck.valuation_respected(
        b.tables["claims"], b.tables["claim_transactions"], b.tables["claims_truth"], VALUATION
    ),
    "check_one_open_per_claim": lambda b: ck.one_open_per_claim(b.claims, b.ledger),
    "check_settled_book_reconciles": lambda b: ck.settled_book_reconciles(b.ledger, b.truth),
    "check_balances_non_negative": lambda b: ck.balances_non_negative(b.ledger),
    "check_status_matches_ledger": lambda b: ck.status_matches_ledger(b.claims, b.ledger),
}


def _job(name: str, doc: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, root: str) -> DataFrame:
        return STANDARD_CHECKS[name](CheckInputs(spark, root))

    job.__name__ = f"{name}_job"
    job.__doc__ = doc
    return job


check_not_null_job = _job("check_not_null", "Null counts in the columns that must be filled.")
check_unique_keys_job = _job("check_unique_keys", "Key values held by more than one row.")
check_accepted_values_job = _job("check_accepted_values", "Category values outside the accepted lists.")
check_relationships_job = _job("check_relationships", "Child rows whose parent key does not exist.")
check_factors_positive_job = _job("check_factors_positive", "Development factors of zero or less (non-strict factors).")
check_closed_claims_no_reserve_job = _job(
    "check_closed_claims_no_reserve", "Closed claims whose case reserve does not return exactly to zero."
)
check_lines_sum_to_total_job = _job("check_lines_sum_to_total", "Triangle cells where all lines differs from the sum of the lines.")
check_dates_in_order_job = _job(
    "check_dates_in_order", "Events before their claim's report and claims reported before their accident."
)
check_paid_never_decreases_job = _job("check_paid_never_decreases", "Paid triangle cells with a negative increment.")
check_triangle_complete_job = _job("check_triangle_complete", "Triangle rows whose ages are not exactly 1..valuation age.")
check_triangle_reconciles_job = _job(
    "check_triangle_reconciles", "Measures whose all-lines latest diagonal differs from the ledger total."
)
check_backtest_within_job = _job("check_backtest_within", "Methods whose all-lines total error exceeds 5%.")
check_policies_valid_job = _job("check_policies_valid", "Policies with a bad premium or an impossible cover window.")
check_claims_within_exposure_job = _job(
    "check_claims_within_exposure", "Claims outside their policy's cover, with a wrong year, or a non-positive ultimate."
)
check_premiums_within_exposure_job = _job(
    "check_premiums_within_exposure", "Earned premium rows outside the cover, non-positive, or under a day."
)
check_premium_pro_rata_job = _job(
    "check_premium_pro_rata", "Policies whose earned total is off pro rata by more than a cent a month."
)
check_valuation_respected_job = _job(
    "check_valuation_respected", "Rows after the valuation date and claims that differ from the reported truth."
)
check_one_open_per_claim_job = _job(
    "check_one_open_per_claim", "Claims without exactly one OPEN on their report date; events without a claim."
)
check_settled_book_reconciles_job = _job(
    "check_settled_book_reconciles", "Closed-out claims whose payments miss the true ultimate or keep a reserve."
)
check_balances_non_negative_job = _job(
    "check_balances_non_negative", "Events leaving a negative case reserve or paying a negative amount."
)
check_status_matches_ledger_job = _job(
    "check_status_matches_ledger", "Claims whose status or closing date disagrees with the last event."
)


def check_delivery_statistics_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Monthly ledger deliveries against the year before, recorded whether unusual or not."""
    columns = ["transaction_id", "created_at", "line_of_business", "paid_amount"]
    return write_result(delivery_statistics(read_table(spark, root, "claim_transactions").select(*columns)), "delivery-statistics", path)


class ChecksFailed(RuntimeError):
    """Raised by the gate when any check returned rows; carries the counts and where they are recorded."""

    def __init__(self, counts: list[tuple[str, int]], path: str):
        failed = [f"{name} ({n})" for name, n in counts if n]
        super().__init__(f"data checks failed: {', '.join(failed)}; counts recorded in {path}")
        self.counts = counts
        self.path = path


def run_all_checks_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Failure count per standard check, recorded in ``path`` whether checks pass or not.

    Inputs are built once for all checks. Nothing is raised here: :func:`require_passed`
    stops later steps by what was recorded.
    """
    inputs = CheckInputs(spark, root, share=True)
    counts = ck.failure_counts({name: check(inputs) for name, check in STANDARD_CHECKS.items()})
    return write_result(counts, "checks", path)


def require_passed(spark: SparkSession, path: str) -> None:
    """Raise :class:`ChecksFailed` if the counts recorded in ``path`` show a failing check."""
    rows = [(".".join(r[:-2]), int(r["failures"])) for r in spark.read.parquet(path).collect()]  # one row per check
    if any(n for _, n in rows):
        raise ChecksFailed(rows, path)


def quality_gate(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Run every standard check, record the counts in ``path``, and raise if any failed.

    The counts are written before the gate decides, so a failing run still
    records them; the caller's later steps do not run after a raise.
    """
    path = path or work_dir(spark, "checks")
    counts = run_all_checks_job(spark, root, path)
    require_passed(spark, path)
    return counts
