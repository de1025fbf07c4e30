"""Session settings and shared folders.

The jobs rely on adaptive query execution: it re-plans joins from the real
size of each side (broadcasting only what is measured small), coalesces
small shuffle partitions and splits skewed ones. Times are UTC.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # A small batch joined to a large stored table prunes the table's scan.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}

WAREHOUSE_CONF = "starforge.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "starforge", **conf: str) -> SparkSession:
    """A session with the recommended settings; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write.

    `starforge.warehouse.dir` when set, else `<spark.sql.warehouse.dir>/starforge`,
    which on a cluster is shared storage.
    """
    root = _conf(spark, WAREHOUSE_CONF)
    if root:
        return root.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/starforge"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    When the session names none, a folder under the warehouse root is used
    and registered as the checkpoint directory.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(root: str, purpose: str) -> str:
    """A new, unique sub-folder name under `root` for one run."""
    return f"{root.rstrip('/')}/{purpose}/{uuid.uuid4().hex}"
