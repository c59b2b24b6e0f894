"""Applying later deliveries to a ledger store.

The store holds the ledger partitioned by ``transaction_year`` and the claim
header versions partitioned by ``accident_year``. A delivery appends only
ledger rows whose ``transaction_id`` is not stored yet (an anti join against
the stored ids), so stored rows are never rewritten and only the partitions
that receive new rows get new files. Claim headers are merged on read: every
new (claim_id, created_at) version is appended, and the current header of a
claim is its version with the latest ``created_at``. Re-applying a delivery,
or resuming one whose write was stopped, finds nothing new to add: Spark's
file commit publishes a job's files only when the job completes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservekit.operators.staging import latest_per_key
from reservekit.sources.book import is_missing


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None


def apply_delivery(
    spark: SparkSession,
    store_root: str,
    ledger: DataFrame,
    claims: DataFrame,
    load_id: int,
) -> None:
    """Append the unseen ledger rows and claim header versions of one delivery.

    Rows are tagged with ``_load_id`` so each load's contribution can be
    counted later.
    """
    ledger_path = f"{store_root.rstrip('/')}/claim_transactions"
    claims_path = f"{store_root.rstrip('/')}/claims"
    new_txns = ledger.dropDuplicates(["transaction_id"])
    stored = _stored(spark, ledger_path)
    if stored is not None:
        # Copies of an event share its year, so only the partitions that the delivery touches are read.
        years = [row[0] for row in ledger.select("transaction_year").distinct().collect()]
        year = F.col("transaction_year")
        stored = stored.where(year.isin([y for y in years if y is not None]) | (year.isNull() & F.lit(None in years)))
        new_txns = new_txns.join(stored.select("transaction_id"), "transaction_id", "left_anti")
    (
        new_txns.withColumn("_load_id", F.lit(load_id))
        .write.mode("append")
        .partitionBy("transaction_year")
        .parquet(ledger_path)
    )
    versions = claims.dropDuplicates(["claim_id", "created_at"])
    stored_claims = _stored(spark, claims_path)
    if stored_claims is not None:
        versions = versions.join(
            stored_claims.select("claim_id", "created_at"), ["claim_id", "created_at"], "left_anti"
        )
    versions.withColumn("_load_id", F.lit(load_id)).write.mode("append").partitionBy("accident_year").parquet(
        claims_path
    )


def current_claims(spark: SparkSession, store_root: str) -> DataFrame:
    """Current claim headers of a store: per claim the version with the latest ``created_at``."""
    versions = spark.read.parquet(f"{store_root.rstrip('/')}/claims")
    return latest_per_key(versions, "claim_id", "created_at")


def ledger_load_counts(spark: SparkSession, store_root: str, first_load: int, later_load: int) -> DataFrame:
    """Per transaction year: distinct ids stored by ``first_load`` and added by ``later_load``."""
    ledger = spark.read.parquet(f"{store_root.rstrip('/')}/claim_transactions")
    per_id = ledger.groupBy("transaction_year", "transaction_id").agg(F.min("_load_id").alias("_load"))
    return per_id.groupBy(F.col("transaction_year").cast("int").alias("transaction_year")).agg(
        F.count_if(F.col("_load") <= first_load).alias("rows_before"),
        F.count_if(F.col("_load") == later_load).alias("rows_added"),
    )
