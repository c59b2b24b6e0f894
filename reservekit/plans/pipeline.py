"""Landing, silver, loading, publishing and the daily run.

These jobs write: each takes the folder to write under as an argument (or
takes a fresh folder under the session's shared checkpoint folder when
called as a query) and returns what it reads back.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservekit.operators import backtest as bt
from reservekit.operators import chain_ladder as cl
from reservekit.operators import exposure as ex
from reservekit.operators import lifecycle as lc
from reservekit.operators import silver as sv
from reservekit.operators import triangles as tri
from reservekit.operators.checks import column_test_failures
from reservekit.operators.staging import (
    current_policies,
    distinct_by,
    distinct_transactions,
    latest_per_key,
    stage_claims,
    stage_policies,
    stage_transactions,
    stage_truth,
    staged_columns,
)
from reservekit.plans import quality
from reservekit.plans.ledger import keyed_lifecycle_ledger
from reservekit.plans.portfolio import earned_premium_monthly_job
from reservekit.sources import sinks
from reservekit.plans.reserving import CELL_COLUMNS, staged_ledger
from reservekit.sources.book import is_missing, materialize_small, read_table, table_path, work_dir, write_result
from reservekit.sources.landing import add_lineage, describe_dataset, normalize_types, open_dataset

SILVER_PARTITIONS = {
    "policies": None,
    "policy_updates": None,
    "claims": "accident_year",
    "claim_transactions": "transaction_year",
    "claims_truth": "accident_year",
}


# Staging and deduplication ---------------------------------------------------


def stage_policies_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw policy rows typed for the warehouse, every row kept."""
    return stage_policies(read_table(spark, root, "policies"))


def stage_claims_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw claim headers typed, status renamed, every row kept."""
    return stage_claims(read_table(spark, root, "claims"))


def stage_claim_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw ledger typed with exact money and the incurred change, every row kept."""
    return stage_transactions(read_table(spark, root, "claim_transactions"))


def stage_claims_truth_job(spark: SparkSession, root: str) -> DataFrame:
    """The answer key typed with exact money."""
    return stage_truth(read_table(spark, root, "claims_truth"))


def deduplicate_policies_job(spark: SparkSession, root: str) -> DataFrame:
    """One current row per policy: the latest correction."""
    return current_policies(read_table(spark, root, "policies"))


def deduplicate_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """The raw ledger without re-delivered copies."""
    return distinct_transactions(read_table(spark, root, "claim_transactions"))


def quarantine_raw_rows_job(spark: SparkSession, root: str, reject_path: str | None = None) -> DataFrame:
    """Raw rows breaking value rules, with the rule, written to a reject table."""
    frames = [
        sv.quarantine_rows(name, read_table(spark, root, name), rules)
        for name, rules in sv.quarantine_rules().items()
    ]
    rejects = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return write_result(rejects, "quarantine", reject_path)


def policy_history_scd2_job(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Type 2 history of policy attributes, written as a table."""
    current = current_policies(read_table(spark, root, "policies"))
    history = sv.policy_history(current, read_table(spark, root, "policy_updates"))
    return write_result(history, "policy-history", history_path)


# Raw to silver ---------------------------------------------------------------


def silver_run_folder(silver_root: str, run_id: str | None = None) -> str:
    """The folder one raw-to-silver run writes under."""
    return f"{silver_root.rstrip('/')}/run-{run_id or uuid.uuid4().hex}"


def bronze_to_silver(spark: SparkSession, raw_root: str, silver_root: str, exact_folder: bool = False) -> DataFrame:
    """Typed, deduplicated silver tables with invalid categories held back.

    Per table: keep one row per key (latest ``created_at`` for policies and
    claims, one per id for the ledger and endorsements, all truth rows), then
    hold back rows whose line, status or event type is not exactly an
    accepted value. Each run writes under a new folder
    ``silver_root/run-<id>`` (or exactly ``silver_root`` with
    ``exact_folder``, which must not exist yet), touching nothing stored
    before, and then
    points the catalog views ``silver.<table>`` at it, so a rerun replaces
    what readers of the views see, one table at a time. The policy history is built from the
    deduplicated policies and endorsements, quarantined ones included. A row held back is kept whole, as
    JSON, beside its reasons. Returns the row counts per table.
    """
    silver_root = silver_root.rstrip("/") if exact_folder else silver_run_folder(silver_root)
    raw = {name: read_table(spark, raw_root, name) for name in SILVER_PARTITIONS}
    deduped = {
        "policies": latest_per_key(raw["policies"], "policy_id"),
        "policy_updates": distinct_by(raw["policy_updates"], "update_id"),
        "claims": latest_per_key(raw["claims"], "claim_id"),
        "claim_transactions": distinct_by(raw["claim_transactions"], "transaction_id"),
        "claims_truth": raw["claims_truth"],
    }
    counts = []
    held = {}
    for name, df in deduped.items():
        # Persisted, not written: the deduplicated table feeds the silver
        # write, the reject rows and the counts; a lost block is recomputed
        # from the source.
        flagged = sv.split_silver(df, sv.silver_rules()[name]).persist(StorageLevel.MEMORY_AND_DISK)
        good = flagged.filter(F.size("_reasons") == 0).drop("_reasons")
        sinks.write_table(good, f"{silver_root}/{name}", SILVER_PARTITIONS[name])
        bad = flagged.filter(F.size("_reasons") > 0).select(
            F.lit(name).alias("table_name"),
            F.col(df.columns[0]).cast("bigint").alias("row_key"),
            F.array_join("_reasons", ",").alias("reason"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        )
        bad.write.mode("append").parquet(f"{silver_root}/quarantine")
        stats = flagged.groupBy(F.size("_reasons") > 0).count().collect()  # at most two rows
        by_fate = {bool(is_bad): n for is_bad, n in stats}
        counts.append((name, raw[name].count(), by_fate.get(False, 0), by_fate.get(True, 0)))
        if name in ("policies", "policy_updates"):
            held[name] = flagged  # the history below reads them
        else:
            flagged.unpersist()
    current, updates = (held[name].drop("_reasons") for name in ("policies", "policy_updates"))
    sv.policy_history(current, updates).write.mode("errorifexists").parquet(f"{silver_root}/policy_history")
    for df in held.values():
        df.unpersist()
    sinks.ensure_namespace(spark, "silver", f"{silver_root}/_catalog/silver.db")
    for name in [*SILVER_PARTITIONS, "quarantine", "policy_history"]:
        sinks.publish_view(spark, "silver", name, f"{silver_root}/{name}")
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint"
    )


def bronze_to_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw book to silver under a fresh folder; returns the counts per table."""
    return bronze_to_silver(spark, root, work_dir(spark, "silver"))


# Landing and loading -----------------------------------------------------------


def read_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types and row count of the ledger as stored."""
    return describe_dataset(spark, table_path(spark, root, "claim_transactions"))


def normalize_types_job(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with every column at its landing type."""
    return normalize_types(open_dataset(spark, table_path(spark, root, "claim_transactions")))


def add_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with its source file and load instant on every row."""
    return add_lineage(open_dataset(spark, table_path(spark, root, "claim_transactions")))


LOAD_TABLES = ["policies", "claims", "claim_transactions", "claims_truth", "policy_updates"]


def load_raw_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Verified full refresh of the raw tables into the ``raw`` namespace."""
    target = work_dir(spark, "warehouse")
    loaded = sinks.load_tables(spark, root, target, LOAD_TABLES)
    return loaded.select("table_name", "rows_loaded", "n_columns", "partitions")


def source_freshness_job(
    spark: SparkSession,
    root: str,
    check_instant: datetime = datetime(2026, 1, 6, tzinfo=timezone.utc),
    limit_hours: int = 48,
) -> DataFrame:
    """Age of the newest row of each raw table and whether it is stale."""
    names = ["policies", "claims", "claim_transactions", "claims_truth"]
    return sinks.source_freshness({n: read_table(spark, root, n) for n in names}, check_instant, limit_hours)


# Book writing ------------------------------------------------------------------


def write_book_job(spark: SparkSession, root: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write policies, premiums, claims, ledger and truth in the standard layout."""
    stored = ["policies", "claims", "claim_transactions", "claims_truth"]
    tables = {name: open_dataset(spark, table_path(spark, root, name)) for name in stored}
    tables["premiums"] = earned_premium_monthly_job(spark, root)
    return sinks.write_book(spark, tables, target or work_dir(spark, "book"), overwrite)


def derived_book_tables(spark: SparkSession, root: str, valuation: date = lc.DEFAULT_VALUATION) -> dict[str, DataFrame]:
    """The five book tables derived from written policies and claim lifecycles."""
    lifecycles = read_table(spark, root, "claim_lifecycles")
    reopens = read_table(spark, root, "claim_reopens")
    windows = ex.exposure_window(current_policies(read_table(spark, root, "policies")), valuation)
    premiums = ex.earned_premium(windows, keyed=True)
    return {
        "policies": windows,
        "premiums": premiums,
        "claims": lc.claim_headers(lifecycles, reopens, valuation),
        "claim_transactions": lc.value_book(keyed_lifecycle_ledger(spark, root), lifecycles, valuation),
        "claims_truth": lc.claim_ultimates(lifecycles, reopens, valuation),
    }


def derive_book_from_lifecycles_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Derive and write a whole book from policies and claim lifecycles; returns row counts."""
    return sinks.write_book(spark, derived_book_tables(spark, root), target or work_dir(spark, "derived-book"))


# Marts -------------------------------------------------------------------------


def _marts(spark: SparkSession, root: str, incurred_tail: float = 1.0):
    ledger = staged_ledger(spark, root, columns=CELL_COLUMNS)
    cells = materialize_small(tri.ledger_cells(ledger))
    dev = tri.development_cells(cells)
    development = tri.claim_development(tri.triangle_spine(dev, tri.valuation_bounds(cells)), dev)
    triangle = materialize_small(tri.loss_triangle(development))
    factors = cl.ata_factors(triangle, incurred_tail=incurred_tail, strict=False)  # the checks report bad ones
    reserves = cl.chain_ladder_reserve(triangle, factors)
    truth = bt.true_ultimates(stage_truth(read_table(spark, root, "claims_truth")))
    backtest = bt.reserve_backtest(reserves, truth)
    return triangle, factors, reserves, backtest


MARTS = ("fct_loss_triangle", "fct_ata_factors", "fct_chain_ladder_reserve", "fct_reserve_backtest")
RAW_VIEWS = {
    "stg_policies": "policies",
    "stg_claims": "claims",
    "stg_claim_transactions": "claim_transactions",
    "stg_claims_truth": "claims_truth",
}
DEVELOPMENT_COLUMNS = [
    "line_of_business",
    "measure",
    "accident_year",
    "development_age",
    "calendar_year",
    "incremental_amount",
    "valuation_year",
]


def publish_views(spark: SparkSession, root: str, target: str, triangle_path: str) -> list[str]:
    """Define the staging views over the raw tables of ``root``, and claim development over a stored triangle.

    The views are SQL over stored files: they copy nothing and show what the
    files hold. Returns the names of the staging views.
    """
    for layer in ("staging", "intermediate"):
        sinks.ensure_namespace(spark, layer, f"{target}/{layer}.db")
    for view, table in RAW_VIEWS.items():
        path = table_path(spark, root, table)
        sinks.publish_query(spark, "staging", view, staged_columns(table, spark.read.parquet(path).columns), path)
    sinks.publish_query(spark, "intermediate", "int_claim_development", DEVELOPMENT_COLUMNS, triangle_path)
    return list(RAW_VIEWS)


def publish_models(spark: SparkSession, root: str, target: str, premiums_path: str | None = None) -> DataFrame:
    """Staging and intermediate results as views, marts as stored tables, one namespace per layer.

    Existing objects are replaced. The view of monthly premiums reads ``premiums_path``; without
    it, they are worked out from the policies and stored first. Returns one row per published object.
    """
    target = target.rstrip("/")
    tables = dict(zip(MARTS, _marts(spark, root)))
    version = uuid.uuid4().hex
    sinks.ensure_namespace(spark, "marts", f"{target}/marts.db")
    for name, df in tables.items():
        path = f"{target}/marts/{name}/_v={version}"
        df.write.mode("errorifexists").parquet(path)
        sinks.publish_table(spark, "marts", name, path)
    staging = publish_views(spark, root, target, f"{target}/marts/fct_loss_triangle/_v={version}")
    if premiums_path is None:
        premiums_path = f"{target}/landed/premiums/_v={version}"
        earned_premium_monthly_job(spark, root).write.mode("errorifexists").parquet(premiums_path)
    columns = staged_columns("premiums", spark.read.parquet(premiums_path).columns)
    sinks.publish_query(spark, "staging", "stg_premiums", columns, premiums_path)
    rows = [(name, "staging", "view") for name in [*staging, "stg_premiums"]]
    rows += [("int_claim_development", "intermediate", "view"), *[(name, "marts", "table") for name in tables]]
    return spark.createDataFrame(rows, "object_name string, layer string, kind string")


def publish_models_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the models of the book under a fresh folder."""
    return publish_models(spark, root, work_dir(spark, "models"))


#: Column tests of the published models: layer, model, then (column, test, argument).
MEASURE_VALUES = ["paid", "incurred"]
MODEL_TESTS: list[tuple[str, str, list[tuple[str, str, object]]]] = [
    ("staging", "stg_premiums", [
        ("premium_id", "not_null", None),
        ("premium_id", "unique", None),
        ("policy_id", "not_null", None),
        ("policy_id", "relationships", "stg_policies"),
        ("earned_premium", "not_null", None),
    ]),
    ("intermediate", "int_claim_development", [
        ("line_of_business", "not_null", None),
        ("measure", "accepted_values", MEASURE_VALUES),
        ("accident_year", "not_null", None),
        ("development_age", "not_null", None),
        ("incremental_amount", "not_null", None),
    ]),
    ("marts", "fct_loss_triangle", [
        ("measure", "accepted_values", MEASURE_VALUES),
        ("cumulative_amount", "not_null", None),
    ]),
    ("marts", "fct_ata_factors", [("ata_factor", "not_null", None), ("cdf_to_ultimate", "not_null", None)]),
    ("marts", "fct_chain_ladder_reserve", [
        ("method", "accepted_values", MEASURE_VALUES),
        ("ultimate_loss", "not_null", None),
    ]),
    ("marts", "fct_reserve_backtest", [("true_ultimate_loss", "not_null", None)]),
]


def check_published_models(spark: SparkSession, path: str) -> DataFrame:
    """Run :data:`MODEL_TESTS` on the models as published and record the counts in ``path``, failing or not.

    Returns what was recorded; :func:`reservekit.plans.quality.require_passed` stops later steps by it.
    """
    parents = {"stg_policies": spark.table("staging.stg_policies")}
    counts = [
        column_test_failures(model, spark.table(f"`{layer}`.`{model}`"), tests, parents)
        for layer, model, tests in MODEL_TESTS
    ]
    rows = counts[0]
    for more in counts[1:]:
        rows = rows.unionByName(more)
    return write_result(rows.withColumn("passed", F.col("failures") == 0), "model-checks", path)


def check_model_columns_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Publish the models of the book and run the column tests declared for them."""
    publish_models(spark, root, work_dir(spark, "models"))
    return check_published_models(spark, path or work_dir(spark, "model-checks"))


def load_and_build_models(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Load the raw tables, build every model from the loaded copies alone, and test the models.

    Each run loads into a folder of its own under ``target``, so all models read one set of table
    versions: rows that reach ``root`` later change none of them before the next run. Monthly
    premiums are worked out from the loaded policies, which they name as their source, and loaded as
    a table like the others. The
    counts of the column tests are recorded in the run's ``checks`` folder. Returns one row
    per model with its rows, read back by name.
    """
    run = f"{target.rstrip('/')}/load-{uuid.uuid4().hex}"
    loaded = f"{run}/tables"
    sinks.load_tables(spark, root, loaded, [t for t in LOAD_TABLES if t != "policy_updates"])
    premiums = earned_premium_monthly_job(spark, loaded).withColumns(
        {"earned_premium": F.col("earned_premium").cast("double"), "_source_file": F.lit(table_path(spark, loaded, "policies"))}
    )
    sinks.load_tables(spark, loaded, loaded, ["premiums"], derived={"premiums": premiums})
    models = publish_models(spark, loaded, f"{run}/models", f"{loaded}/premiums").collect()
    check_published_models(spark, f"{run}/checks")
    rows = [(m["object_name"], m["layer"], spark.table(f"`{m['layer']}`.`{m['object_name']}`").count()) for m in models]
    return spark.createDataFrame(rows, "object_name string, layer string, row_count bigint")


def load_and_build_models_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the book under a fresh folder and build and test its models."""
    return load_and_build_models(spark, root, work_dir(spark, "loaded-models"))


def write_marts(spark: SparkSession, root: str, target: str, incurred_tail: float = 1.0) -> str:
    """Write the marts and the counts of the standard checks to a new folder under ``target``; publish nothing.

    Returns the folder: marts lie in its ``build`` folder, the counts in ``checks``.
    """
    folder = f"{target.rstrip('/')}/build-{uuid.uuid4().hex}"
    for name, df in zip(MARTS, _marts(spark, root, incurred_tail)):
        df.write.mode("errorifexists").parquet(f"{folder}/build/{name}")
    quality.run_all_checks_job(spark, root, f"{folder}/checks")
    return folder


def publish_marts(spark: SparkSession, root: str, folder: str) -> None:
    """Point every view at the build in ``folder``, which must have passed its checks.

    Otherwise :class:`reservekit.plans.quality.ChecksFailed` is raised and all views, staging and
    development included, stay with the last build that passed.
    """
    quality.require_passed(spark, f"{folder}/checks")
    publish_views(spark, root, folder, f"{folder}/build/fct_loss_triangle")
    sinks.ensure_namespace(spark, "marts", f"{folder}/marts.db")
    for name in MARTS:
        sinks.publish_table(spark, "marts", name, f"{folder}/build/{name}")


def build_reserving_marts(
    spark: SparkSession, root: str, target: str, fail_on_checks: bool = True, incurred_tail: float = 1.0
) -> DataFrame:
    """Build the reserving marts, then run the standard checks as a gate.

    The triangle, factors, reserves and backtest are written first, with the check counts
    beside them. Only when every check passes are they published, with staging and development
    as views over stored files; so consumers never read a build that failed. A failure is then
    raised, unless ``fail_on_checks`` is off. Returns the reserve rows as written.
    """
    folder = write_marts(spark, root, target, incurred_tail)
    try:
        publish_marts(spark, root, folder)
    except quality.ChecksFailed:
        if fail_on_checks:
            raise
    return spark.read.parquet(f"{folder}/build/fct_chain_ladder_reserve")


def build_reserving_marts_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the marts under a fresh folder and return the reserve rows.

    The check counts are recorded and gate publication; the returned rows
    are the build's reserves whether or not the gate passed.
    """
    return build_reserving_marts(spark, root, work_dir(spark, "marts"), fail_on_checks=False)


# The daily run -----------------------------------------------------------------


def _step_output(spark: SparkSession, marker: str) -> str | None:
    """The output recorded by a completed step, or None when the step has not completed."""
    try:
        row = spark.read.json(marker).first()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    return row["output"] if row is not None else None


def daily_reserving_run(
    spark: SparkSession,
    raw_root: str,
    run_root: str,
    retries: int = 2,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Raw to silver, load, write marts, quality gate, publish; retrying steps and resuming after a stop.

    The marts and their checks read the loaded tables, which hold the whole ledger, so no
    quarantined amount is missing from the reserves. The checks run once, as the marts are
    written; the gate decides by their recorded counts, and only a build that passes is published.

    Each step writes a marker under ``run_root/_steps`` when it completes,
    holding the folder it produced; calling again with the same ``run_root``
    skips completed steps and reads their recorded output, so a stopped run
    resumes where it stopped. Every attempt writes to a folder of its own, so
    a retry never meets the partial output of the attempt before it. A
    failing step is retried up to ``retries`` times; a step that still
    fails, or a failed quality gate, stops the steps after it. Returns the
    step log.
    """
    run_root = run_root.rstrip("/")
    outputs: dict[str, str] = {}

    def raw_to_silver() -> str:
        folder = silver_run_folder(f"{run_root}/silver")
        bronze_to_silver(spark, raw_root, folder, exact_folder=True).collect()
        return folder

    def load() -> str:
        folder = f"{run_root}/warehouse/{uuid.uuid4().hex}"
        sinks.load_tables(spark, raw_root, folder, LOAD_TABLES).collect()
        return folder

    def write_build() -> str:
        return write_marts(spark, outputs["load"], f"{run_root}/marts")

    def quality_gate() -> str:
        quality.require_passed(spark, f"{outputs['write_marts']}/checks")
        return outputs["write_marts"]

    def publish() -> str:
        publish_marts(spark, outputs["load"], outputs["write_marts"])
        return outputs["write_marts"]

    steps: list[tuple[str, Callable[[], str]]] = [
        ("raw_to_silver", raw_to_silver),
        ("load", load),
        ("write_marts", write_build),
        ("quality_gate", quality_gate),
        ("publish_marts", publish),
    ]
    log = []
    stopped = False
    for name, step in steps:
        marker = f"{run_root}/_steps/{name}"
        if stopped:
            log.append((name, "skipped", 0, 0.0, None))
            continue
        done = _step_output(spark, marker)
        if done is not None:
            outputs[name] = done
            log.append((name, "resumed", 0, 0.0, None))
            continue
        started = time.monotonic()
        error = None
        for attempt in range(1, retries + 2):
            try:
                outputs[name] = step()
                error = None
                break
            except quality.ChecksFailed as failed:
                error = str(failed)
                break
            except Exception as err:  # retried, then reported in the log
                error = f"{type(err).__name__}: {err}"
        seconds = time.monotonic() - started
        if error is None:
            record = [(name, outputs[name], datetime.now(timezone.utc).isoformat())]
            spark.createDataFrame(record, "step string, output string, finished string").coalesce(1).write.mode(
                "errorifexists"
            ).json(marker)
            log.append((name, "succeeded", attempt, seconds, None))
        else:
            log.append((name, "failed", attempt, seconds, error))
            stopped = True
            if raise_on_failure:
                raise RuntimeError(f"daily run stopped at {name}: {error}")
    return spark.createDataFrame(log, "step string, status string, attempts int, seconds double, error string")


def daily_reserving_run_job(spark: SparkSession, root: str) -> DataFrame:
    """One daily run of the book under a fresh run folder; returns the step log."""
    return daily_reserving_run(spark, root, work_dir(spark, "daily-run"))
