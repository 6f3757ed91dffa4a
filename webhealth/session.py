"""Session helpers: building a session, and the shared folder jobs write to.

Jobs that materialise data (iteration checkpoints, exports, indexes, stream
state) write below the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must name storage every executor and the driver can
reach (HDFS, S3, ...).  Only when the session leaves it unset, as in a local
test session, do we create a local folder and register it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def ship_by_value(*module_names: str) -> None:
    """Pickle the named modules' functions by value when Spark ships UDFs.

    Python workers then need no installed copy of this package, which keeps
    a job runnable from a plain checkout; an installed copy works the same.
    """
    import sys

    from pyspark import cloudpickle

    for name in module_names:
        module = sys.modules.get(name)
        if module is not None:
            cloudpickle.register_pickle_by_value(module)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "webhealth", extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UTC, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Taken from the session's ``spark.checkpoint.dir`` (or a directory already
    registered with the SparkContext).  When neither is set, a local-mode
    session gets a fresh local folder; any other master is an error.
    """
    sc = spark.sparkContext
    registered = sc.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to storage all executors share (HDFS, S3, ...); "
                "a machine-local folder would lose checkpoints with the machine")
        configured = tempfile.mkdtemp(prefix="webhealth-ckpt-")
        spark.conf.set(_CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Spark keeps checkpoints in a new folder below it for each application;
    what later applications should find again belongs beside those.
    """
    registered = checkpoint_dir(spark)
    configured = (spark.conf.get(_CHECKPOINT_CONF, None)
                  or spark.sparkContext.getConf().get(_CHECKPOINT_CONF, None))
    return (configured or registered).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'exports', 'v')``."""
    return "/".join([shared_folder(spark), "webhealth", *parts])


def input_key(path: str) -> str:
    """A short stable key for an input location, used to name output folders."""
    return hashlib.sha1((path if "://" in path else os.path.abspath(path)).encode("utf-8")).hexdigest()[:12]


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder that no earlier run has used."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])
