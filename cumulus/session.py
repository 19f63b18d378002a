"""Session settings and the shared working folder.

On a cluster the session is built by the platform; :func:`build_session` is for
local runs and tests. Jobs that must cut lineage or stage files use
:func:`work_folder`, a fresh folder under the cluster's shared
``spark.checkpoint.dir`` (or, when the session names none, under its
warehouse folder); nothing is ever written to a machine-local temporary
folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cumulus", **conf) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, one is set under the session's warehouse
    folder (``spark.sql.warehouse.dir``, shared storage on a cluster), never
    under a machine-local temporary folder.
    """
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_cumulus_checkpoints")
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/cumulus-{purpose}-{uuid.uuid4().hex}"


def materialize(frame):
    """Compute an intermediate result once for several uses in the same job.

    Meant for small, reduced tables (per country and day), not raw rows. The
    result is written with ``checkpoint()`` to the shared checkpoint folder
    (see :func:`checkpoint_root`), which also cuts its lineage and survives
    the loss of executors.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint(eager=True)
