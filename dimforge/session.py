"""Session settings and the shared scratch folder.

Every job that writes intermediate data (a materialized load candidate, a
fresh target for a dry run, a stream checkpoint) writes below the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors, so a lost executor never takes data a later stage needs with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a dimension-load job wants. Adaptive execution re-plans joins at
# run time: a side that turns out small is broadcast (the measured size is the
# bound), hot partitions of a join are split, and small shuffle partitions are
# coalesced. forceOptimizeSkewedJoin lets Spark split a skewed join even when
# that costs one more shuffle further up, which the key checks need.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set and the master is local, a private folder is
    created and registered as the checkpoint folder of the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="dimforge-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path below the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/dimforge/{purpose}-{uuid.uuid4().hex}"
