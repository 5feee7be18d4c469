"""Session settings and the shared storage folder.

Jobs that write (datasets, indexes, quarantines, stream checkpoints) put
their output under one shared folder.  On a cluster that folder must be
reachable by every executor, so it is taken from the session:

1. ``recordgate.store.dir`` if the session sets it, else
2. ``<spark.checkpoint.dir>/recordgate`` (the cluster's shared checkpoint folder).

Only when neither is set (a laptop or a test) does :func:`ensure_store_dir`
pick a fresh local folder and register it as the checkpoint folder too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

STORE_CONF = "recordgate.store.dir"

# Settings for local runs; under spark-submit (no master given) the
# cluster's own configuration is used unchanged.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = "local[*]", shuffle_partitions: int | None = 8, app_name: str = "recordgate"
) -> SparkSession:
    """A session for local runs and tests: UI off, AQE on, UTC clock.

    With ``master=None`` (as under ``spark-submit``) the cluster's master is
    kept, and with ``shuffle_partitions=None`` the cluster's setting.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master is not None:
        builder = builder.master(master)
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_store_dir(spark)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder as configured (stable across
    applications), else the folder this application checkpoints to."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir() or None


def ensure_store_dir(spark: SparkSession) -> str:
    """Return the shared store folder, creating a local one only when unset."""
    configured = spark.conf.get(STORE_CONF, None)
    checkpoint = _checkpoint_dir(spark)
    if configured:
        if checkpoint is None:
            spark.sparkContext.setCheckpointDir(configured.rstrip("/") + "/checkpoints")
        return configured.rstrip("/")
    if checkpoint is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"on a cluster, set spark.checkpoint.dir or {STORE_CONF} to a shared folder")
        checkpoint = tempfile.mkdtemp(prefix="recordgate-ckpt-")
        spark.sparkContext.setCheckpointDir(checkpoint)
    root = checkpoint.rstrip("/") + "/recordgate"
    spark.conf.set(STORE_CONF, root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the store for one run of ``job``."""
    return f"{ensure_store_dir(spark)}/{job}/{uuid.uuid4().hex}"


def checkpointed(df):
    """Reliable, eager checkpoint of ``df`` (cuts lineage; survives lost executors).

    Makes sure the session has a checkpoint folder first (see
    :func:`ensure_store_dir`); never a local checkpoint.
    """
    ensure_store_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def absent(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
