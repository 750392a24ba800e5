"""Session helpers: shared storage locations for checkpoints, state and tables."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (a test or a laptop), a fresh folder
    is made for this session. On a cluster an unset folder is an error: a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) for "
                "checkpoints and streaming state"
            )
        configured = tempfile.mkdtemp(prefix="orderlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def state_root(spark: SparkSession) -> str:
    """Folder for durable job state (stream checkpoints, load logs) next to the checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return root.rstrip("/") + "/orderlens"


# Raise when a job's stored state changes its meaning; older state is then left alone.
STATE_VERSION = 2


def job_location(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, so that a rerun resumes its state.

    ``STATE_VERSION`` is part of the key, the code is not: state survives any release
    that still understands it.
    """
    digest = hashlib.sha256("\x00".join((str(STATE_VERSION), *inputs)).encode()).hexdigest()[:16]
    return f"{state_root(spark)}/{job}/{digest}"


def warehouse_root(spark: SparkSession) -> str:
    """The session's table warehouse, where loaded tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan is read twice and must give the same rows both times (e.g. a
    range partitioning whose bounds come from sampling).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
