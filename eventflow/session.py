"""Session settings and shared working folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All event times are UTC; render and parse them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A repeated key in a nested JSON object keeps its last value, as at the top level.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Jobs that write tables, stream checkpoints or
    cut lineage put their output under it, so it must be on storage every
    executor can reach. Only a local-mode session without one gets a
    fresh local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.match(r"local(\[|$)", sc.master):
        # A single-machine session: its own local folder is shared by
        # every task, so a fresh one is safe here (never on a cluster).
        root = tempfile.mkdtemp(prefix="eventflow-run-")
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(or call sparkContext.setCheckpointDir) before running this job"
        )
    return root.rstrip("/")


def numbered_folders(spark: SparkSession, parent: str, key: str) -> list[int]:
    """Numbers of the ``<key>=<number>`` folders in ``parent``, in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith(f"{key}="))


def finished_folders(spark: SparkSession, parent: str, key: str) -> list[int]:
    """Numbers of the ``<key>=<number>`` folders that are written in full.

    A query writes them in order, so only the newest can be unfinished: it
    counts once it holds a ``_SUCCESS`` marker."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(parent)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    numbers = numbered_folders(spark, parent, key)
    if numbers and not fs.exists(jvm.org.apache.hadoop.fs.Path(folder, f"{key}={numbers[-1]}/_SUCCESS")):
        numbers.pop()
    return numbers


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/eventflow-{name}-{uuid.uuid4().hex[:12]}"
