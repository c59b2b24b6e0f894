"""Intermediate results that leave nothing but themselves on disk.

Spark keeps a query's shuffle files until the driver happens to collect its
garbage. A job of many steps would pile them up, though no step reads the files of
an earlier one once that one's result is stored. Here they go when a step ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reservekit.sources.book import materialize

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def shuffles_removed(spark: SparkSession, arrow_rows: int | None = None) -> Iterator[None]:
    """Queries that run inside remove their shuffle files at their end.

    ``arrow_rows`` bounds the rows that reach Python at once, where rows are
    large. The session's own settings are restored.
    """
    settings = {CLEANUP: "true"} | ({} if arrow_rows is None else {ARROW_ROWS: str(arrow_rows)})
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def store(df: DataFrame, arrow_rows: int | None = None, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back from there.

    Where rows are large, ``group_rows`` bounds those that are read back at once.
    """
    with shuffles_removed(df.sparkSession, arrow_rows):
        return materialize(df, group_rows)
