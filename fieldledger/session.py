"""Session helpers: storage locations and partition listings.

Jobs that store tables put them under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by every executor, unlike a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
import warnings

from pyspark.sql import SparkSession


# Parsing wide landed lines generates Java methods larger than the JIT's
# default limit; without this option they run interpreted, several times slower.
JIT_OPTIONS = "-XX:-DontCompileHugeMethods"


def build_session(master: str | None = None, app: str = "fieldledger", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, large generated methods compiled and the web UI off.

    The JVM options only apply to processes started by this session; on a
    cluster, set them in the submit configuration as well.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.extraJavaOptions", JIT_OPTIONS)
        .config("spark.executor.extraJavaOptions", JIT_OPTIONS)
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context). Only when neither is set, as in a local test session, a new
    folder is created and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="fieldledger-")
        warnings.warn(f"spark.checkpoint.dir is not set; using {root} for this session", stacklevel=2)
        spark.sparkContext.setCheckpointDir(root)
    else:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`storage_root` for one job's stored output."""
    return f"{storage_root(spark)}/fieldledger/{name}-{uuid.uuid4().hex[:12]}"


def open_path(spark: SparkSession, path: str):
    """The file system that holds a path, and the path in its terms."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = open_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = open_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column present in a stored table, from its folder names.

    A partition folder counts only if it holds at least one data file, so a
    partial write that left an empty folder does not mark a year as stored.
    """
    fs, p = open_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    prefix = column + "="
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            files = [f for f in fs.listStatus(st.getPath()) if not f.getPath().getName().startswith(("_", "."))]
            if files:
                out.append(name[len(prefix):])
    return sorted(out)
