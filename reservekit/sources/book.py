"""Reading book tables and choosing shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservekit.schemas import RAW_SCHEMAS


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored there, not for another reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def version_log(root: str) -> str:
    """Where a book folder lists its replacements, one row (number, folder) each."""
    return f"{root.rstrip('/')}/_versions/log"


def current_version(spark: SparkSession, root: str) -> tuple[int, str]:
    """Number and folder of the newest version of the book under ``root``.

    A book that was never replaced is version 0 and lies in ``root`` itself.
    """
    try:
        log = spark.read.schema("number int, folder string").json(version_log(root))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return 0, root.rstrip("/")
    newest = log.agg(F.max(F.struct("number", "folder")).alias("newest")).first()["newest"]
    return newest["number"], f"{root.rstrip('/')}/{newest['folder']}"


def _candidates(spark: SparkSession, root: str, name: str) -> Iterator[str]:
    number, newest = current_version(spark, root)
    if number:
        yield f"{newest}/{name}"
    yield f"{root.rstrip('/')}/{name}.parquet"
    yield f"{root.rstrip('/')}/{name}"


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` or a ``name`` folder.

    Of a book that was replaced, it is the folder of the newest version. Every
    reader, loader and writer of a book finds its tables by this rule.
    """
    for candidate in _candidates(spark, root, name):
        try:
            spark.read.format("parquet").load(candidate)
            return candidate
        except AnalysisException as error:
            if not is_missing(error):
                raise
    raise FileNotFoundError(f"table {name!r} not found under {root}: no {name}.parquet file or {name} folder")


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    """Whether the book under ``root`` holds table ``name`` in any form."""
    try:
        table_path(spark, root, name)
        return True
    except FileNotFoundError:
        return False


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw book table with its declared types.

    The first location that exists is read. A copy that a verified load made
    (it has ``_loaded_at``) holds wider landing types, which are narrowed again.
    """
    schema = RAW_SCHEMAS.get(name)
    for candidate in _candidates(spark, root, name):
        try:
            stored = spark.read.parquet(candidate)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            continue
        if schema is None:
            return stored
        if "_loaded_at" in stored.columns:
            return stored.select(*[F.col(f.name).cast(f.dataType) for f in schema if f.name in stored.columns])
        return spark.read.schema(schema).parquet(candidate)
    raise FileNotFoundError(f"table {name!r} not found under {root}: no {name}.parquet file or {name} folder")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's own output, under the shared checkpoint folder.

    The cluster names its shared folder in ``spark.checkpoint.dir``. Where it is
    unset and Spark runs in local mode, a folder under the local temporary
    directory is taken and registered as the checkpoint folder; on a cluster an
    unset folder is an error, since a machine-local path would not be shared.
    """
    base = checkpoint_root(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up in local mode if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reservekit-"))
    return sc.getCheckpointDir()


def write_result(df: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """Write a job's table to ``path``, which must not exist yet, and read it back.

    Without ``path`` it goes to a fresh folder of that purpose under the shared
    checkpoint folder.
    """
    path = path or work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, group_rows: int | None = None) -> DataFrame:
    """Write an intermediate result as Parquet under the shared checkpoint folder and read it back.

    Used on results that several branches of a job read: the upstream plan
    runs once (a single job, unlike an RDD checkpoint, which computes its
    input a second time to write it), later stages start from the files,
    and a lost executor does not send the job back to the source scan.

    ``group_rows`` bounds the rows per Parquet row group. Spark may decode all arrays of a row
    group at once, so rows that hold long arrays need a small number here.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stage")
    writer = df.write if group_rows is None else df.write.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return spark.read.parquet(path)


def materialize_small(df: DataFrame) -> DataFrame:
    """Materialize a result whose size is bounded by design as one partition.

    Only for tables bounded by their key space, not by the data (for
    example segments x measures x accident years x development ages). Read
    back as a single partition, every later aggregate, window and join on it
    is satisfied without a shuffle, so the small end of a job runs in a
    handful of tasks instead of dozens of tiny stages.
    """
    return materialize(df.repartition(1))  # the merge of partial sums above stays parallel
