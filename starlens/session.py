"""Session helpers: recommended configuration, the shared work folder and checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for: adaptive execution (runtime broadcast conversion with a
# measured size, partition coalescing and skew-join splitting) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keeps the state of streams on disk instead of in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Largest row count a lookup side may have before it is broadcast explicitly.
DEFAULT_BROADCAST_ROWS = 1_000_000


def build_session(master: str | None = None, app_name: str = "starlens", **conf: str) -> SparkSession:
    """Create or fetch a session with the recommended settings (plus any overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location for stage tables and state.

    The location comes from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a
    local-mode session without either gets a fresh private folder, since there every task
    shares the one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starlens-"))
        base = spark.sparkContext.getCheckpointDir()
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "starlens", *parts)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    return work_dir(spark, name, uuid.uuid4().hex)


def file_states(spark: SparkSession, path: str) -> list[str]:
    """Name, length and time of each file at ``path`` on any file system; empty if nothing is there."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return []
    return sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in fs.listStatus(target))


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and the planner (with adaptive execution,
    which measures real shuffle sizes) chooses a shuffled join instead.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


# Session setting: the number of tasks that share rows which take long to process one by one.
WORK_TASKS = "starlens.work.tasks"


def dealt_out(df: DataFrame) -> DataFrame:
    """``df`` dealt out to as many tasks as the session asks for; by default as its files are split.

    Worth a shuffle only where a table lies in fewer files than the cluster has cores.
    """
    tasks = df.sparkSession.conf.get(WORK_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context), for pandas UDFs.

    The package is zipped into the shared work folder and added with ``addPyFile``, the same
    mechanism as ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import hashlib
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    files = sorted(
        os.path.join(root, f) for root, _, names in os.walk(pkg_dir)
        for f in names if f.endswith(".py"))
    digest = hashlib.sha1()
    for f in files:
        with open(f, "rb") as fh:
            digest.update(f.encode() + fh.read())
    name = f"starlens-{digest.hexdigest()[:16]}.zip"
    target = work_dir(spark, "pyfiles", name)
    if "://" in target:
        # The shared folder is not a local path; build the archive next to the driver and let
        # Spark distribute it, as spark-submit --py-files does.
        target = os.path.join(tempfile.gettempdir(), name)
    if not os.path.exists(target):
        os.makedirs(os.path.dirname(target), exist_ok=True)
        tmp = f"{target}.{uuid.uuid4().hex}.part"
        with zipfile.ZipFile(tmp, "w") as zf:
            for f in files:
                zf.write(f, os.path.relpath(f, os.path.dirname(pkg_dir)))
        os.replace(tmp, target)
    sc.addPyFile(target)
    _SHIPPED.add(key)
