"""Session helpers: a tuned local session and the shared scratch folder.

Library functions accept the caller's ``SparkSession`` and do not depend on
its time zone or ANSI setting.  The only setting they read is
``spark.checkpoint.dir``: the shared folder where jobs cut lineage and where
report jobs that need a lake of their own create one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "saleslake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so joins against dimension tables become
    broadcasts only when the measured size allows it, skewed join partitions
    (a key account, a best-selling product) are split, and small shuffle
    partitions are coalesced.  The UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Target size of a shuffle partition after coalescing and of the
        # pieces a rebalanced (Silver block) write is split into.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one locally.

    On a cluster the folder must be set (``spark.checkpoint.dir``) and shared
    by all executors.  Only a ``local`` master without the setting gets a
    fresh private folder, which is then registered with the session.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs need a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="saleslake-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder under the shared checkpoint root that no earlier run used."""
    return f"{checkpoint_root(spark)}/saleslake/{purpose}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def local_os_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_dir(path: str) -> None:
    """Create a local folder (used only for local paths such as test lakes)."""
    if is_local_path(path):
        os.makedirs(local_os_path(path), exist_ok=True)
