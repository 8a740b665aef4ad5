"""A folder of versioned Parquet tables: the sink of the report jobs.

Each table lives in ``<root>/<name>/`` as numbered versions ``v<N>/`` plus a
``_manifest`` of committed version numbers.  A write goes to the next
version folder and is committed by appending its number to the manifest
after the data is complete, so

* a job never overwrites the files it reads (upserts read version N and
  write N+1);
* a failed or interrupted write leaves the last committed version in
  force, and the retry overwrites the unfinished folder;
* readers only ever see complete versions.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.schemas import CELL_KEY
from marklake.session import work_root
from marklake.sources.cells import upsert_cells

OVERWRITE = "overwrite"
UPSERT = "upsert"


def read_existing(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its folder is absent or holds no data file.

    Any other fault is raised: a table that cannot be read is not an absent one.
    """
    try:
        return read()
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class TableStore:
    """Versioned tables under one root folder (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions this instance has looked up or committed; one writer per run.
        self._known: dict[str, int | None] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _manifest(self, name: str) -> str:
        return f"{self.path(name)}/_manifest"

    def version(self, name: str) -> int | None:
        """Latest committed version of a table, or None when it does not exist."""
        if name not in self._known:
            self._known[name] = self._read_version(name)
        return self._known[name]

    def _read_version(self, name: str) -> int | None:
        manifest = read_existing(lambda: self.spark.read.schema("version LONG, committed_at STRING").json(self._manifest(name)))
        return None if manifest is None else manifest.agg(F.max("version")).first()[0]

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A committed version of a table, by default the latest."""
        version = version if version is not None else self.version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        return self.spark.read.parquet(f"{self.path(name)}/v{version}")

    def write(self, name: str, df: DataFrame, mode: str = OVERWRITE,
              key: list[str] | None = None, partition_by: list[str] | None = None) -> DataFrame:
        """Stores ``df`` as the next version of ``name`` and returns it read back.

        ``overwrite`` replaces the table, ``upsert`` replaces rows whose ``key``
        matches and keeps the others (the table is created when absent).
        """
        if mode not in (OVERWRITE, UPSERT):
            raise ValueError(f"unknown write mode {mode!r}")
        if mode == UPSERT and not key:
            raise ValueError("an upsert needs the key of the table's rows")
        current = self.version(name)
        if current is not None and mode != OVERWRITE:
            old = self.read(name)
            df = upsert_cells(old, df, key)
        nxt = (current or 0) + 1
        target = f"{self.path(name)}/v{nxt}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        (self.spark.range(1).select(F.lit(nxt).cast("long").alias("version"),
                                    F.lit(stamp).alias("committed_at"))
         .coalesce(1).write.mode("append").json(self._manifest(name)))
        self._known[name] = nxt
        return self.spark.read.parquet(target)


def default_store_root(spark: SparkSession, base_dir: str) -> str:
    """Store folder for results computed from ``base_dir``, inside the work folder.

    The name is derived from the input folder, so reruns over the same inputs
    find (and upsert onto) the tables of earlier runs.
    """
    digest = hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/store-{digest}"
