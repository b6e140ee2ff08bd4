"""Spark session settings and shared storage locations.

The reports are plain DataFrame plans and run on any session. :func:`build_session`
only collects the settings they are tuned for: adaptive execution (runtime
broadcast decisions from measured sizes, partition coalescing and skewed-join
splitting), UTC as the session time zone, and Arrow for the few pandas steps.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove reliable-checkpoint files once the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tillroll",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be configured and point at shared storage. Only a
    local session without one gets a fresh private folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
    elif _is_local(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) visible to every executor"
        )
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the checkpoint folder for intermediate tables."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def absolute(path: str) -> str:
    """A local path made absolute; a storage URI as it is."""
    return path if "://" in path else os.path.abspath(path)


def default_output_dir(spark: SparkSession) -> str:
    """Where jobs write their tables when no folder is given: the session's warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(warehouse, "tillroll") if "://" not in warehouse else f"{warehouse.rstrip('/')}/tillroll"
