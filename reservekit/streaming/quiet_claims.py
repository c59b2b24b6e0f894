"""Alerts on open claims that have gone quiet, kept current while the ledger streams in.

Whether a claim is quiet depends on its last event of a day and on the next day with an event, so
the stream keeps one total per claim and day instead of every event. That also bounds what meets in
one task: a claim with millions of payments has no more rows than days.

Each micro-batch stores the days it changed, works out the alerts that now hold and appends only
what differs from those stored before: an alert is ``raised`` once, and a late event may have it
``updated`` or ``withdrawn``. When a batch runs again after a stop, its days are stored once more
under the same number, which readers collapse, and the alerts already stored leave no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reservekit.functions import MONEY, money
from reservekit.streaming.ledger_streams import compact_updates, current_rows, read_ledger_stream, run_available

STATUS_EVENTS = ("OPEN", "CLOSE", "REOPEN")
DAY_KEY = ["claim_id", "transaction_date"]
ALERT_KEY = ["claim_id", "quiet_since"]
ALERT_COLUMNS = ["claim_id", "quiet_since", "alert_date", "case_reserve", "resumed_date"]
DAYS = "claim_id bigint, transaction_date date, reserve_change decimal(28,2), last_status string, _batch bigint"
CHANGES = (
    "claim_id bigint, quiet_since date, alert_date date, case_reserve decimal(18,2), resumed_date date,"
    " change string, _batch bigint"
)


def claim_days_stream(ledger_stream: DataFrame) -> DataFrame:
    """Reserve change and last status event per claim and day, each transaction once (update mode)."""
    is_status = F.col("transaction_type").isin(*STATUS_EVENTS)
    return (
        ledger_stream.dropDuplicates(["transaction_id"])
        .groupBy("claim_id", "transaction_date")
        .agg(
            F.sum(money("case_reserve_change")).alias("reserve_change"),
            F.max_by("transaction_type", F.when(is_status, F.col("transaction_id"))).alias("last_status"),
        )
    )


def quiet_alerts(days: DataFrame, quiet_days: int = 180) -> DataFrame:
    """Alerts that hold given the daily totals ``days``.

    One row per claim and day that left the claim open and was followed by ``quiet_days`` days
    without an event. The newest day of the whole ledger is taken as today. A claim without any
    status event counts as open.
    """
    today = days.agg(F.max("transaction_date")).first()[0]
    by_day = Window.partitionBy("claim_id").orderBy("transaction_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    alert_date = F.date_add("transaction_date", quiet_days)
    stretches = days.select(
        "claim_id",
        F.col("transaction_date").alias("quiet_since"),
        alert_date.alias("alert_date"),
        F.sum("reserve_change").over(so_far).cast(MONEY).alias("case_reserve"),
        F.lead("transaction_date").over(by_day).alias("resumed_date"),
        F.last("last_status", ignorenulls=True).over(so_far).alias("_status"),
    )
    quiet = F.coalesce(F.col("resumed_date") >= F.col("alert_date"), F.col("alert_date") <= F.lit(today).cast("date"))
    return stretches.where(quiet & ~F.col("_status").eqNullSafe("CLOSE")).drop("_status")


def alert_changes(alerts: DataFrame, stored: DataFrame) -> DataFrame:
    """What to add to the ``stored`` current changes so that they state ``alerts``."""
    now, before = alerts.alias("now"), stored.alias("before")
    same = (F.col("now.claim_id") == F.col("before.claim_id")) & (F.col("now.quiet_since") == F.col("before.quiet_since"))
    holds, held = F.col("now.claim_id").isNotNull(), F.coalesce(F.col("before.change") != "withdrawn", F.lit(False))
    differs = ~F.struct("now.case_reserve", "now.resumed_date").eqNullSafe(F.struct("before.case_reserve", "before.resumed_date"))
    change = (
        F.when(F.col("before.claim_id").isNull(), "raised")
        .when(held & ~holds, "withdrawn")
        .when(holds & (~held | differs), "updated")
    )
    values = [F.when(holds, F.col(f"now.{c}")).otherwise(F.col(f"before.{c}")).alias(c) for c in ALERT_COLUMNS]
    return now.join(before, same, "full_outer").select(*values, change.alias("change")).where("change is not null")


def current_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The alerts that hold after the last batch."""
    changes = current_rows(spark, f"{store}/alerts", ALERT_KEY)
    return changes.where(F.col("change") != "withdrawn").select(*ALERT_COLUMNS)


def run_quiet_claims(
    spark: SparkSession, source_folder: str, store: str, quiet_days: int = 180, files_per_batch: int = 1000
) -> DataFrame:
    """Process every ledger file available in ``source_folder`` and return the current alerts.

    ``store`` holds the stream's checkpoint, the daily totals (``days``) and the alerts with every
    change to them (``alerts``); a later run with the same ``store`` goes on where this one ended.
    """
    store = store.rstrip("/")
    days_path, alerts_path = f"{store}/days", f"{store}/alerts"
    for path, schema in ((days_path, DAYS), (alerts_path, CHANGES)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)

    def take_batch(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint").alias("_batch")
        batch.select("*", number).write.mode("append").parquet(days_path)
        alerts = quiet_alerts(current_rows(spark, days_path, DAY_KEY), quiet_days)
        changes = alert_changes(alerts, current_rows(spark, alerts_path, ALERT_KEY))
        changes.select("*", number).write.mode("append").parquet(alerts_path)

    updates = claim_days_stream(read_ledger_stream(spark, source_folder, files_per_batch))
    run_available(updates, f"{store}/checkpoint", take_batch)
    compact_updates(spark, days_path, DAY_KEY)
    compact_updates(spark, alerts_path, ALERT_KEY)
    return current_alerts(spark, store)
