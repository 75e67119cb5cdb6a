"""Spark session settings the jobs rely on, and the shared work folder.

Jobs that land tables or run streams need a folder every executor can
reach.  It comes from the session's ``spark.checkpoint.dir`` (or the
context's checkpoint directory).  Only a local session without one gets a
private temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job here expects.
#  - variant parsing keeps the last of repeated object keys instead of failing;
#  - AQE re-plans shuffles at run time (coalescing, skew splits);
#  - stream state (one row per open ride or window) lives in RocksDB on
#    local disk rather than in executor memory, with changelog checkpoints
#    so each micro-batch uploads only what changed.  A resumed query keeps
#    the state store its checkpoint was created with.
JOB_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings the jobs need on an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None,
    app_name: str = "ridewire",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so spark-submit decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.session.timeZone", "UTC")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return apply_job_conf(spark)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and landed tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    A local session without either gets a fresh temporary folder, set as
    its checkpoint folder; a cluster session without one is an error,
    because a machine-local folder would lose state with its executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors "
            "before running jobs that land tables or keep stream state"
        )
    folder = tempfile.mkdtemp(prefix="ridewire-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    root = shared_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` (any Hadoop file system) if it does not exist yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Jobs with pandas functions pickle references to this package.  A local
    session's workers only see the driver's working folder, so the package
    is zipped into the session's work folder and added once per application.
    Cluster deployments install the package or pass it with --py-files.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    _SHIPPED.add(sc.applicationId)
    if not _is_local(spark):
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = new_run_dir(spark, "pyfiles").replace("file:", "", 1)
    archive = os.path.join(folder, "ridewire.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
