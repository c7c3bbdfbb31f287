"""Where jobs write their tables, checkpoints and quarantines.

Everything goes under the shared folder named by ``spark.checkpoint.dir``, which a cluster sets to
storage every executor can reach. Only Spark writes there, so any file system it supports will do.
A local session without the setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder, as configured; also made the session's checkpoint folder if it has none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not (spark.sparkContext.master or "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
        root = tempfile.mkdtemp(prefix="candlewick-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name of its own for one run of ``job``; Spark's writers create the folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/candlewick/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on local or remote storage (through Hadoop's FileSystem)."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on local or remote storage (through Hadoop's FileSystem)."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(target) and fs.getFileStatus(target).isFile()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later steps start from the files: they recompute nothing, and a lost executor costs only its tasks.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per Spark application.

    The package is zipped on the driver and added with ``addPyFile``; Spark serves it to the executors.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="candlewick-package-"), "candlewick.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in sorted(os.walk(package_dir)):
            for name in sorted(files):
                if name.endswith((".py", ".json", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
