"""Writing book tables, verified loads, publishing and file compaction.

Writes never replace a live folder in place: each load or rewrite goes to a
new version folder, is checked, and is then published by replacing a
catalog view, which is a single metadata change. Earlier versions stay on
disk for readers that are still running.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from reservekit.schemas import BOOK_PARTITIONS, RAW_SCHEMAS
from reservekit.sources.book import current_version, has_table, table_path, version_log
from reservekit.sources.landing import add_lineage, normalize_types, open_dataset

#: Columns that a raw table declares as dates are stored as dates, whatever type they arrive in.
CALENDAR_COLUMNS = {f.name for schema in RAW_SCHEMAS.values() for f in schema if isinstance(f.dataType, DateType)}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def write_table(df: DataFrame, path: str, partition_col: str | None = None, mode: str = "errorifexists") -> None:
    """Write a table as Parquet, calendar columns stored as dates, optionally partitioned."""
    casts = [
        F.col(c).cast(DateType()).alias(c) if c in CALENDAR_COLUMNS else F.col(c)
        for c in df.columns
    ]
    writer = df.select(*casts).write.mode(mode)
    if partition_col is not None:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def append_batch(df: DataFrame, path: str, partition_col: str) -> None:
    """Append a batch to a Hive-partitioned dataset without touching other batches.

    Append mode adds new files to the ``name=value`` folders and never
    removes existing ones, so batches sharing a partition keep each other's
    rows.
    """
    df.write.mode("append").partitionBy(partition_col).parquet(path)


def count_by_partition(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Rows per partition value of a dataset as read back from storage."""
    return (
        open_dataset(spark, path, partition_col)
        .groupBy(F.col(partition_col).cast("int").alias(partition_col))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def write_book(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    overwrite: bool = False,
    namespace: str | None = None,
) -> DataFrame:
    """Write the book tables in the standard layout and read back their counts.

    Premiums are partitioned by ``earned_year``, claims and truth by
    ``accident_year``, the ledger by ``transaction_year``, policies not at
    all. If any target exists and ``overwrite`` is false nothing is written
    and ``FileExistsError`` is raised. Nothing already stored is deleted: a
    first write goes to ``root/<table>``; a replacement (``overwrite``) goes
    to a folder of its own under ``root/_versions`` and is entered in the
    version log once it is complete, from when on
    :func:`reservekit.sources.book.read_table` reads it, all tables at once.

    With ``namespace``, the catalog views ``<namespace>.<table>`` are pointed at
    what was written; views that exist already count as an existing book.
    """
    root = root.rstrip("/")
    existing = [name for name in tables if has_table(spark, root, name)]
    published = [name for name in tables if namespace and spark.catalog.tableExists(f"{_quote(namespace)}.{_quote(name)}")]
    if (existing or published) and not overwrite:
        raise FileExistsError(f"book tables already exist under {root}: {', '.join(existing or published)}")
    folder = f"_versions/{uuid.uuid4().hex}"
    base = f"{root}/{folder}" if existing else root
    for name, df in tables.items():
        write_table(df, f"{base}/{name}", BOOK_PARTITIONS.get(name))
    if existing:
        entry = [(current_version(spark, root)[0] + 1, folder)]
        spark.createDataFrame(entry, "number int, folder string").coalesce(1).write.mode("append").json(version_log(root))
    if namespace:
        ensure_namespace(spark, namespace, f"{root}/_catalog/{namespace}.db")
    counts = []
    for name in tables:
        if namespace:
            publish_view(spark, namespace, name, f"{base}/{name}")
        counts.append(
            spark.read.parquet(f"{base}/{name}")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def ensure_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog namespace stored under ``location`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)} LOCATION '{location}'")


def publish_view(spark: SparkSession, namespace: str, name: str, path: str) -> str:
    """Point view ``namespace.name`` at the Parquet data in ``path`` (one catalog change)."""
    qualified = f"{_quote(namespace)}.{_quote(name)}"
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS SELECT * FROM parquet.`{path}`")
    return qualified


def publish_query(spark: SparkSession, namespace: str, name: str, columns: list[str], path: str) -> str:
    """Define view ``namespace.name`` as SQL ``columns`` of the Parquet data in ``path``; nothing is copied."""
    qualified = f"{_quote(namespace)}.{_quote(name)}"
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS SELECT {', '.join(columns)} FROM parquet.`{path}`")
    return qualified


def publish_table(spark: SparkSession, namespace: str, name: str, path: str) -> str:
    """Point table ``namespace.name`` at the Parquet data in ``path``.

    Where the columns stay the same this is one catalog change, so readers see the old data or
    the new. Otherwise the catalog entry is made anew; the data it stood for stays where it is.
    """
    qualified = f"{_quote(namespace)}.{_quote(name)}"
    if spark.catalog.tableExists(qualified):
        is_view = spark.catalog.getTable(qualified).tableType == "VIEW"
        if not is_view and spark.table(qualified).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            spark.catalog.refreshTable(qualified)
            return qualified
        spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    return qualified


class LoadMismatch(RuntimeError):
    """A side copy's row count differed from its source; the live table was kept."""


def load_tables(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    tables: Iterable[str],
    namespace: str = "raw",
    partitions: dict[str, str | None] | None = None,
    read_back: Callable[[str, str], DataFrame] | None = None,
    derived: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Verified full refresh of chosen tables into ``namespace``.

    Every table is discovered (files and schema) before any is loaded; a
    missing folder fails first. Then, one table at a time: normalize types,
    add lineage, write a side copy to a new version folder, count it, and
    publish it as the live view only when the count equals the source count.
    On a mismatch the live view is untouched and :class:`LoadMismatch` names
    the table. Loads are atomic per table, not across tables. Returns per
    table the rows loaded, column count, partition count and seconds taken.

    ``read_back(table, path)`` reads a side copy back for counting; by default
    the Parquet folder is read as written.

    Tables in ``derived`` are worked out instead of found under ``source_root``; their rows name
    their source in ``_source_file``. They are written only once, as the side copy.
    """
    partitions = BOOK_PARTITIONS if partitions is None else partitions
    source_root, target_root = source_root.rstrip("/"), target_root.rstrip("/")
    names = list(tables)
    derived = derived or {}
    stored = [name for name in names if name not in derived]
    discovered = derived | {name: open_dataset(spark, table_path(spark, source_root, name)) for name in stored}
    ensure_namespace(spark, namespace, f"{target_root}/{namespace}.db")
    results = []
    for name in names:
        started = time.monotonic()
        source = discovered[name]
        part = partitions.get(name)
        staged = add_lineage(normalize_types(source))
        version = f"{target_root}/{name}/_v={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staged.write.mode("errorifexists").parquet(version)
        written = read_back(name, version) if read_back is not None else spark.read.parquet(version)
        stats = written.agg(
            F.count(F.lit(1)).alias("n"),
            (F.count_distinct(F.col(part)) if part else F.lit(1)).alias("p"),
        ).first()
        expected = source.count()
        if stats["n"] != expected:
            raise LoadMismatch(f"load of {name}: side copy has {stats['n']} rows, source has {expected}; live table kept")
        publish_view(spark, namespace, name, version)
        results.append((name, int(stats["n"]), len(staged.columns), int(stats["p"]), time.monotonic() - started))
    return spark.createDataFrame(
        results, "table_name string, rows_loaded bigint, n_columns int, partitions int, seconds double"
    )


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files under ``path``; only the listing is read, not their content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.agg(F.sum("length")).first()[0] or 0


def compact_dataset(
    spark: SparkSession,
    source_path: str,
    target_root: str,
    partition_col: str,
    order_cols: list[str],
    num_files: int | None = None,
    namespace: str = "compacted",
    name: str = "dataset",
    file_bytes: int = 128 << 20,
) -> tuple[str, DataFrame]:
    """Rewrite a partitioned dataset into fewer, larger files and publish the new version.

    Rows are range-partitioned on ``(partition_col, *order_cols)`` so each
    task writes one contiguous slice: a large partition is split over several
    tasks and files, small partitions share a task, and the file count is
    about ``num_files`` plus the number of partitions. Unless given, ``num_files``
    follows from the bytes stored and ``file_bytes``. The new version is
    written to its own folder, counted per partition against the source, and
    only then published by replacing the view; the previous version is kept.
    Returns the new path and the per-partition counts before and after.
    """
    n = num_files or -(-stored_bytes(spark, source_path) // file_bytes) or 1
    source = open_dataset(spark, source_path, partition_col)
    version = f"{target_root.rstrip('/')}/{name}/_v={uuid.uuid4().hex}"
    (
        source.repartitionByRange(n, partition_col, *order_cols)
        .sortWithinPartitions(partition_col, *order_cols)
        .write.mode("errorifexists")
        .partitionBy(partition_col)
        .parquet(version)
    )
    before = count_by_partition(spark, source_path, partition_col).withColumnRenamed("row_count", "rows_before")
    after = count_by_partition(spark, version, partition_col).withColumnRenamed("row_count", "rows_after")
    counts = before.join(after, partition_col, "full_outer")
    mismatched = counts.filter(~F.col("rows_before").eqNullSafe(F.col("rows_after"))).count()
    if mismatched:
        raise LoadMismatch(f"compaction of {source_path} changed row counts in {mismatched} partitions")
    ensure_namespace(spark, namespace, f"{target_root.rstrip('/')}/{namespace}.db")
    publish_view(spark, namespace, name, version)
    return version, counts


def source_freshness(
    tables: dict[str, DataFrame], check_instant: datetime, limit_hours: int = 48, column: str = "created_at"
) -> DataFrame:
    """Per table: newest ``created_at``, whole hours from it to ``check_instant``, and staleness."""
    frames = []
    check = F.lit(check_instant).cast("timestamp")
    for name, df in tables.items():
        newest = df.agg(F.max(column).alias("newest"))
        hours = F.floor((F.unix_micros(check) - F.unix_micros(F.col("newest"))) / F.lit(3_600_000_000)).cast("bigint")
        frames.append(
            newest.select(F.lit(name).alias("table_name"), "newest", hours.alias("age_hours")).withColumn(
                "is_stale", F.col("age_hours") > limit_hours
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
