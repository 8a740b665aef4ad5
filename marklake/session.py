"""Session settings and the shared working folder.

Jobs that must cut lineage or keep intermediate tables write them under the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must
point at shared storage; only a local session without it gets a private
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK: dict[str, str] = {}
_WRITTEN: list[str] = []

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "marklake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Folder for intermediate tables and stream progress.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local
    session without it gets one temporary folder for its lifetime; any
    other master must set the option, since a machine-local folder is not
    visible to the whole cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _LOCAL_WORK:
        return _LOCAL_WORK[app]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "it holds intermediate tables and stream progress")
    folder = tempfile.mkdtemp(prefix="marklake-")
    sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    _LOCAL_WORK[app] = folder
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the work folder for an intermediate table."""
    return f"{work_root(spark)}/scratch/{label}-{uuid.uuid4().hex}"


def materialize(df, label: str):
    """Writes ``df`` to a fresh folder under the work folder and reads it back.

    Cuts lineage (for iterative jobs) with a table on shared storage, so a
    lost executor never forces a recomputation from the start.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    _WRITTEN.append(path)
    return spark.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller wrote in this run."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def materialize_last(df, label: str, since: int):
    """Like :func:`materialize`, and then removes the tables that it wrote after the first ``since``.

    For a long job whose result no longer needs its intermediate tables; take
    ``since`` from :func:`tables_written` before the job begins.
    """
    done = materialize(df, label)
    for path in _WRITTEN[since:-1]:
        remove_folder(df.sparkSession, path)
    del _WRITTEN[since:-1]
    return done


def tables_written() -> int:
    """Number of intermediate tables of this process that still exist."""
    return len(_WRITTEN)
