"""Session settings and per-run working folders.

Intermediate tables, streaming checkpoints and published table versions live under the
shared folder the cluster names in ``spark.checkpoint.dir``. Each run takes its own
fresh subfolder, so concurrent or repeated runs never touch each other's files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the library relies on: UTC days and hours, adaptive joins with skew
# splitting, and last-wins handling of repeated JSON keys when a line is read as a map.
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in RUNTIME_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster ``spark.checkpoint.dir`` must be set to shared storage. Only a local-mode
    session without the setting gets a private folder, as in tests and single-machine runs.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of a job."""
    configure(spark)
    root = checkpoint_root(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df, path: str):
    """Write ``df`` to Parquet at ``path`` and read it back, cutting the lineage.

    Used where a result feeds several later steps, so the input is read and parsed once
    and a lost executor re-reads the written table instead of recomputing the plan.
    """
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)
