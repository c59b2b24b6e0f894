"""Session settings the jobs are designed for.

The jobs never change a session's settings themselves; these are the values
to start a cluster session with. They matter at scale: adaptive execution
coalesces the many small shuffle partitions of the triangle-sized stages and
splits the partitions a hot claim makes skewed in per-claim joins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    # Re-plan at stage boundaries: coalesce tiny partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Scan splits of a size an executor core handles comfortably.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Results must not depend on the session's zone; instants are staged as UTC.
    "spark.sql.session.timeZone": "UTC",
    # No web server is needed by batch jobs.
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "reservekit",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, plus the given overrides.

    ``checkpoint_dir`` must name shared storage on a cluster; the jobs write
    their intermediate results and new table versions under it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir is not None:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
