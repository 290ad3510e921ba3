"""Session construction and the shared work folder.

Jobs that must write (archives, saved models, run logs, quarantines) write below the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all executors. Only a local
session without that setting gets a private folder, created on first use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Adaptive execution re-plans at run time: it broadcasts a join side only after measuring it,
# splits skewed shuffle partitions, and merges small ones toward the advisory size. On a large
# cluster, set spark.sql.shuffle.partitions high (thousands) and let coalescing shrink it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tabwright",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on (runtime broadcast decisions, skew splitting)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; a local session without that
    setting gets a private folder, made once and registered as its checkpoint folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tabwright-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder below the checkpoint root; ``fresh`` adds a unique suffix per call."""
    base = checkpoint_root(spark)
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{base}/tabwright/{leaf}"


def local_path(path: str) -> str | None:
    """The local file system path behind ``path`` when it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else None
