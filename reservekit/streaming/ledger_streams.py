"""Keeping ledger aggregates current while the ledger arrives as a stream.

Both queries drop re-delivered copies with streaming deduplication on
``transaction_id`` (no watermark: a copy may arrive arbitrarily late, so the
seen ids are kept in the state store) and aggregate in update mode. Each
micro-batch's updated rows are appended to a Parquet table tagged with the
batch id; the current value of a key is its row from the latest batch. Each
run ends by storing the current rows, from which later reads start. The
query's checkpoint records which input files and batches are done, so a
restarted stream neither loses nor repeats events, and a re-run of a batch
writes the same rows again under the same batch id, which readers collapse.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservekit.functions import MONEY, money
from reservekit.operators.staging import latest_per_key
from reservekit.schemas import ALL_LINES, CLAIM_TRANSACTIONS
from reservekit.sources.book import current_version, version_log


def read_ledger_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """The ledger Parquet files landing in ``folder`` as a stream, with its declared schema.

    A micro-batch takes up to ``files_per_batch`` files.
    """
    return (
        spark.readStream.schema(CLAIM_TRANSACTIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the stored rows would look up every key once more as it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Keys arrive in no order; small write buffers are searched faster, and filters of stored keys stay in memory.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "64",
}


def run_available(updates: DataFrame, checkpoint: str, take_batch: Callable[[DataFrame, int], None]) -> None:
    """Give every micro-batch of all available input to ``take_batch``, in update mode.

    Each micro-batch commits one file per state partition and stateful step, however few rows it
    has. So a new stream gets as many state partitions as tasks can run at once, not as many as a
    large shuffle. Seen ids stay on disk, and a batch commits only what it changed. A stream goes on
    with the settings that its checkpoint recorded; the session's own are restored.
    """
    spark = updates.sparkSession
    settings = {**STATE_STORE, "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        query = (
            updates.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(take_batch)
            .trigger(availableNow=True)
            .start()
        )  # the query keeps a copy of the settings
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()


def _run_to_table(updates: DataFrame, table_path: str, checkpoint: str) -> None:
    """Run ``updates`` over all available input and append each batch's rows to ``table_path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_path)

    run_available(updates, checkpoint, write_batch)


def _latest_rows(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """The latest row per key with its batch: the compacted rows, brought up to date by later batches."""
    rows = spark.read.parquet(table_path)
    first_batch, compacted = current_version(spark, table_path)
    if first_batch:
        rows = rows.where(F.col("_batch") >= first_batch).unionByName(spark.read.parquet(compacted))
    return latest_per_key(rows.withColumn("_key", F.struct(*[F.col(k) for k in keys])), "_key", "_batch").drop("_key")


def current_rows(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """The latest row per key of an update table written by these streams."""
    return _latest_rows(spark, table_path, keys).drop("_batch")


def compact_updates(spark: SparkSession, table_path: str, keys: list[str]) -> None:
    """Store the latest row per key, so that later reads skip the batches before it.

    The rows go to a new folder, which readers follow once it is complete and listed. Batches are
    kept. Without new batches since the last call, nothing is written.
    """
    newest = spark.read.parquet(table_path).agg(F.max("_batch")).first()[0]
    if newest is None or newest < current_version(spark, table_path)[0]:
        return
    folder = f"_versions/{uuid.uuid4().hex}"
    _latest_rows(spark, table_path, keys).write.mode("errorifexists").parquet(f"{table_path}/{folder}")
    entry = spark.createDataFrame([(newest + 1, folder)], "number int, folder string")
    entry.coalesce(1).write.mode("append").json(version_log(table_path))


def claim_balances_stream(ledger_stream: DataFrame) -> DataFrame:
    """Per-claim totals over distinct transaction ids of a ledger stream (update mode)."""
    once = ledger_stream.dropDuplicates(["transaction_id"])
    paid = money("paid_amount")
    reserve = money("case_reserve_change")
    return (
        once.groupBy("claim_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum(paid).alias("_paid"),
            F.sum(reserve).alias("_reserve"),
            F.max("transaction_date").alias("last_transaction_date"),
        )
        .select(
            "claim_id",
            "events",
            F.col("_paid").cast(MONEY).alias("paid_to_date"),
            F.col("_reserve").cast(MONEY).alias("case_reserve"),
            (F.col("_paid") + F.col("_reserve")).cast(MONEY).alias("incurred_to_date"),
            "last_transaction_date",
        )
    )


def development_cells_stream(ledger_stream: DataFrame, total_label: str = ALL_LINES) -> DataFrame:
    """Development cells over distinct transaction ids of a ledger stream (update mode).

    Each event contributes to its own line's cell and to the total's cell, for
    both measures, in one aggregation; a null line stays its own label, never
    merged with the total.
    """
    once = ledger_stream.dropDuplicates(["transaction_id"])
    paid = money("paid_amount")
    incurred = money(paid + money("case_reserve_change"))
    rows = once.select(
        F.col("accident_year").cast("int").alias("accident_year"),
        (F.col("transaction_year") - F.col("accident_year") + 1).cast("int").alias("development_age"),
        F.explode(
            F.array(
                F.struct(F.col("line_of_business").alias("label"), F.lit(False).alias("is_total")),
                F.struct(F.lit(total_label).alias("label"), F.lit(True).alias("is_total")),
            )
        ).alias("_seg"),
        F.inline(
            F.array(
                F.struct(F.lit("paid").alias("measure"), paid.alias("amount")),
                F.struct(F.lit("incurred").alias("measure"), incurred.alias("amount")),
            )
        ),
    )
    return (
        rows.groupBy(
            F.col("_seg.label").alias("line_of_business"),
            F.col("_seg.is_total").alias("is_total"),
            "measure",
            "accident_year",
            "development_age",
        )
        .agg(F.sum("amount").cast(MONEY).alias("incremental_amount"))
    )


def run_claim_balances(
    spark: SparkSession, source_folder: str, table_path: str, checkpoint: str, files_per_batch: int = 1000
) -> DataFrame:
    """Process every ledger file available in ``source_folder`` and return current claim totals."""
    updates = claim_balances_stream(read_ledger_stream(spark, source_folder, files_per_batch))
    _run_to_table(updates, table_path, checkpoint)
    compact_updates(spark, table_path, ["claim_id"])
    return current_rows(spark, table_path, ["claim_id"])


def run_development_cells(
    spark: SparkSession, source_folder: str, table_path: str, checkpoint: str, files_per_batch: int = 1000
) -> DataFrame:
    """Process every ledger file available in ``source_folder`` and return current cells."""
    keys = ["line_of_business", "is_total", "measure", "accident_year", "development_age"]
    updates = development_cells_stream(read_ledger_stream(spark, source_folder, files_per_batch))
    _run_to_table(updates, table_path, checkpoint)
    compact_updates(spark, table_path, keys)
    return current_rows(spark, table_path, keys).select(
        "line_of_business", "measure", "accident_year", "development_age", "incremental_amount"
    )
