"""Spark session settings and the shared work folder.

Jobs that write (feature tables, CSV file sets, saved models, stream state)
write below the folder the cluster names in ``spark.checkpoint.dir``, so that
every executor and a restarted driver see the same files. Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time and splits skewed join
# partitions; Arrow makes the few pandas steps batch-wise.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_RUN_ID = uuid.uuid4().hex[:12]
_lock = threading.Lock()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shoplens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or from ``spark.checkpoint.dir``. A local
    session without one gets a temporary folder; a cluster session without
    one is an error, since a machine-local folder is invisible to executors.
    """
    sc = spark.sparkContext
    with _lock:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            return sc.getCheckpointDir().rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that store tables, files or "
                "stream progress need a folder shared by the whole cluster")
        folder = tempfile.mkdtemp(prefix="shoplens-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the shared folder for this process's outputs.

    With ``unique`` a random suffix keeps repeated calls apart, so nothing
    written earlier is ever overwritten or removed.
    """
    base = f"{checkpoint_root(spark)}/shoplens-work/{_RUN_ID}"
    path = "/".join([base, *[p.strip("/") for p in parts]])
    if unique:
        path = f"{path}-{uuid.uuid4().hex[:8]}"
    return path


def lasting_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder that is the same in every process.

    Spark gives each application a folder of its own below the one named in
    ``spark.checkpoint.dir``; what later runs must find again lies beside those.
    """
    base = checkpoint_root(spark).rsplit("/", 1)[0]
    return "/".join([base, "shoplens-jobs", *[p.strip("/") for p in parts]])
