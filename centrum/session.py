"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Adaptive execution sizes shuffles at
# run time, turns a join into a broadcast join only once the measured side is
# small, and splits skewed join partitions (one user or word may hold a large
# share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and work tables.

    Reads ``SparkContext.getCheckpointDir()`` (set from ``spark.checkpoint.dir``
    or ``setCheckpointDir``).  Raises when the session names none, since a
    machine-local folder would not survive the loss of an executor.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared path"
        )
    return found.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return "/".join([checkpoint_root(spark), "centrum", *parts, uuid.uuid4().hex])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def create_file(spark: SparkSession, path: str, content: str) -> bool:
    """Create a small text file in one step; False, and no change, if it exists."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        return False
    temporary = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_new-{uuid.uuid4().hex}")
    out = fs.create(temporary, False)
    out.write(bytearray(content.encode()))
    out.close()
    return bool(fs.rename(temporary, target))


def read_file(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(target)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
