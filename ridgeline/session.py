"""Session construction and the shared folder for written tables and checkpoints."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "ridgeline",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    ANSI mode stays on (division by zero raises, so operators use ``try_divide``), AQE
    re-plans shuffles at run time, and the session time zone is UTC so that
    ``TIMESTAMP_NTZ`` comparisons are stable.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         # Iterative fits run many small jobs; keep only recent job records in memory.
         .config("spark.ui.retainedJobs", "200")
         .config("spark.ui.retainedStages", "200")
         .config("spark.sql.ui.retainedExecutions", "50"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # In local mode the driver's heap also holds every task and cached block.
        b = b.config("spark.driver.memory", driver_memory)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Written tables, saved models and streaming progress live below it, so that they
    survive the loss of any executor. Only a local session without the setting gets a
    fresh private folder; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d is None:
        conf = sc.getConf().get("spark.checkpoint.dir", None)
        if conf is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            conf = tempfile.mkdtemp(prefix="ridgeline-")
        sc.setCheckpointDir(conf)
        d = sc.getCheckpointDir()
    return d


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` below the shared folder."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/ridgeline/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application.

    Functions run by Arrow-batched tasks refer to helpers of the package; workers that
    do not have it installed receive a zip of it through ``addPyFile``. The zip is
    written below the shared folder, so every executor can fetch it.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    local = tempfile.mkdtemp(prefix="ridgeline-pkg-")
    zpath = os.path.join(local, "ridgeline.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = f"{shared_dir(spark).rstrip('/')}/ridgeline-package-{uuid.uuid4().hex[:12]}.zip"
    if target.startswith("file:"):
        shutil.copyfile(zpath, target[len("file:"):])
    else:
        jvm = sc._jvm
        conf = sc._jsc.hadoopConfiguration()
        dest = jvm.org.apache.hadoop.fs.Path(target)
        dest.getFileSystem(conf).copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(zpath), dest)
    sc.addPyFile(target)
    _SHIPPED.add(app)
