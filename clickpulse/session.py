"""Session-level helpers: the shared checkpoint folder and scratch paths."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a private folder,
    which is then also used as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; name a shared folder (for example on HDFS or "
                "object storage) so lineage cuts and streaming state survive executor loss"
            )
        configured = tempfile.mkdtemp(prefix="clickpulse-checkpoint-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/clickpulse/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows, partition ids
    and row ids as an earlier pass, even if executors are lost in between.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
