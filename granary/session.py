"""Session settings and the shared folder that jobs write through."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every granary session wants: AQE for runtime re-planning (partition
# coalescing and skew-join splitting), UTC so day and hour keys do not depend
# on the machine, Arrow for the few pandas UDFs, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "granary", extra: dict | None = None) -> SparkSession:
    """A local session with granary's defaults, for tests and single-node runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_session(app: str = "granary", local_cores: int = 8) -> SparkSession:
    """The session for a job run: the cluster's master when one is configured
    (as under spark-submit), otherwise a local session."""
    from pyspark import SparkConf

    if SparkConf().contains("spark.master"):
        builder = SparkSession.builder.appName(app)
        for key, value in DEFAULT_CONF.items():
            builder = builder.config(key, value)
        return builder.getOrCreate()
    return local_session(cores=local_cores, app=app)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep stream checkpoints or write intermediate tables
    do so under this folder, which on a cluster must be visible to every node.
    When the session names none, ``_checkpoints`` under the warehouse
    directory (shared storage on a cluster) is set and used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = ensure_checkpoint_dir(spark, f"{warehouse}/_checkpoints")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only where none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/granary/{name}-{uuid.uuid4().hex[:12]}"
