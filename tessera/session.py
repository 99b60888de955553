"""Session helpers: a sensible local session, shared work folders and lineage cuts."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "tessera", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off.

    On a cluster, pass the cluster's master and leave ``spark.checkpoint.dir``
    to the cluster configuration; locally a scratch folder is made on demand.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # lineage cuts write to the checkpoint folder; remove those files once unreferenced
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stage outputs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one. Only a local session without that setting gets a fresh
    scratch folder; a cluster without it is a configuration error, because a
    machine-local folder is invisible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.removeprefix("file:")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    scratch = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir().removeprefix("file:")


def output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work folder for one run of ``job``."""
    root = spark.conf.get("tessera.output.dir", None) or os.path.join(work_dir(spark), "outputs")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def store_dir(spark: SparkSession) -> str:
    """Folder for outputs that later sessions reuse: below ``tessera.output.dir`` or ``spark.checkpoint.dir``.

    Without either, a local session has only its scratch folder, which no other session finds.
    """
    root = spark.conf.get("tessera.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None) or work_dir(spark)
    return os.path.join(root.removeprefix("file:"), "stages")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a reader over it."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tessera`` importable in Python workers before a pandas function runs.

    Local sessions point the workers at the package folder; on a cluster Spark
    hands the executors a zip of the package that the driver makes, so the work
    folder may be in any store. Runs once per application.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    if _is_local(spark):
        current = sc.environment.get("PYTHONPATH", "")
        if parent not in current.split(os.pathsep):
            sc.environment["PYTHONPATH"] = os.pathsep.join(p for p in (parent, current) if p)
    else:
        base = os.path.join(tempfile.mkdtemp(prefix="tessera-"), f"tessera-package-{uuid.uuid4().hex[:8]}")
        sc.addPyFile(shutil.make_archive(base, "zip", root_dir=parent, base_dir="tessera"))
    _SHIPPED.add(app)
