"""Where jobs put the tables, quarantines and checkpoints they write.

Everything goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session.  Only a local-mode
session with no such setting gets a folder of its own, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up first in local mode if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="thermowire-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs write their tables and checkpoints to that shared folder"
    )


def file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """``path`` and its file system, as Hadoop objects: any place that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    place, files = file_system(spark, path)
    return files.exists(place)


def matching_names(spark: SparkSession, pattern: str, above: int = 0) -> list[str]:
    """Names of the files that ``pattern`` matches, or of the folders ``above`` them."""
    place, files = file_system(spark, pattern)
    found = [status.getPath() for status in files.globStatus(place) or []]
    for _ in range(above):
        found = [path.getParent() for path in found]
    return [path.getName() for path in found]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/thermowire/{job}/{uuid.uuid4().hex}"
