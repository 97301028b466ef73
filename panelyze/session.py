"""Session settings and the shared storage root used by jobs that write tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job here relies on. Adaptive execution re-plans joins with
# measured sizes (broadcast only below the runtime threshold, skew splitting for
# hot keys) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "panelyze",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings.

    On a cluster leave ``master`` unset so the launcher decides. Shuffle
    partitions default to Spark's own value, which adaptive execution coalesces.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that store tables or cut lineage write below it, so every executor sees
    the same files. A single-machine session without the setting gets a fresh
    folder of its own; on a cluster the setting is required, because a
    machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that store tables need a shared folder")
        root = tempfile.mkdtemp(prefix="panelyze-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def table_path(source_dir: str, table: str) -> str:
    """Location of one source table inside a folder of Parquet tables."""
    return os.path.join(source_dir, f"{table}.parquet")
