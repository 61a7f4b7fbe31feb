"""Where a job keeps the datasets it writes for itself.

Jobs that build layouts, sorted tables or reports need a folder every executor can
reach. That folder is the session's checkpoint directory (``spark.checkpoint.dir``),
which a cluster points at shared storage. Only a local-mode session with no
checkpoint directory gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a new temporary folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shardframe-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder name under the scratch root that no earlier run has used."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def delete_own_path(spark: SparkSession, path: str, run_dir: str) -> None:
    """Delete ``path``, which must lie inside ``run_dir``, a folder this run created.

    Used to drop a base table after it has been partitioned. Refuses any path outside
    the run's own folder.
    """
    root = run_dir.rstrip("/") + "/"
    if not path.startswith(root):
        raise ValueError(f"{path} is not inside this run's folder {run_dir}")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether a file or folder matches the glob ``pattern``."""
    hpath, fs = _fs(spark, pattern)
    return bool(fs.globStatus(hpath) or ())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file (layout records); fails if it exists."""
    hpath, fs = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file written by :func:`write_small_text`."""
    jvm = spark.sparkContext._jvm
    hpath, fs = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
