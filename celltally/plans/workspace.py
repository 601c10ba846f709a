"""Where jobs put the files they make.

Jobs that write (extracted members, Parquet copies, stored tables) need a
folder every executor can reach. A cluster names one in
``spark.checkpoint.dir``; jobs read it from the session and keep their
files under it, in a subfolder keyed by the input folder so runs over
different inputs never reuse each other's outputs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from celltally.sources import storage


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder all executors share"
        )
    return root


def table_folder(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder in the session's warehouse for tables published from ``source_dir``."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return storage.join(spark.conf.get("spark.sql.warehouse.dir"), "celltally", key, *parts)


def work_folder(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Stable folder for one job's outputs over ``source_dir``."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return storage.join(shared_root(spark), "celltally", key, *parts)
