"""Structured Streaming jobs over the mark feed and the raw cell writes.

Each job reads its source as a file stream and upserts every batch into a stored table
with the row in force of each key, by the same maximum rule as the batch jobs (latest
time, then larger value).  The rule does not depend on order, so late and redelivered
rows are harmless, and applying a batch twice changes nothing.  The stream's checkpoint
records which batches are done, so a restart neither loses nor double-counts rows.

The stored rows lie in parts (marks by year).  A batch writes the parts that it touches
as a new version and leaves the others where they are, so no worker holds more than a
share of one batch and its parts, and a batch of one term never reads the other years.

Reports are plain Parquet tables partitioned by year.  After a batch, the years that
it touched are computed again from the marks in force and replace their partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marklake.operators.current import marks_in_force
from marklake.plans import reports
from marklake.schemas import CELLS, GRADE_RECORDS
from marklake.session import remove_folder
from marklake.sources.cells import latest_cells
from marklake.sources.store import default_store_root, read_existing
from marklake.sources.tables import Tables


def _file_stream(spark: SparkSession, schema: T.StructType, source_dir: str, pattern: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{pattern}}}")


def mark_stream(spark: SparkSession, source_dir: str, pattern: str = "grade_records.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The mark feed as a file stream with its declared schema.

    ``pattern`` names a file or a folder of files under ``source_dir``; files
    added to the folder later arrive with the next run.
    """
    return _file_stream(spark, GRADE_RECORDS, source_dir, pattern, max_files_per_trigger)


def cell_stream(spark: SparkSession, source_dir: str, pattern: str = "grade_cells.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw cell writes as a file stream."""
    return _file_stream(spark, CELLS, source_dir, pattern, max_files_per_trigger)


def run_stream(rows: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Passes all that has arrived since the last run to ``handle``, batch by batch."""
    (rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


class StoredRows:
    """The rows in force of a feed, upserted batch by batch.

    ``in_force`` keeps the row in force of every key; all rows of a key share the integer
    ``part``.  Each version holds whole parts, and the log names the versions that are complete.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 in_force: Callable[[DataFrame], DataFrame], part: Column):
        self.spark, self.in_force, self.part = spark, in_force, part
        self.path, self.log = f"{root}/rows", f"{root}/versions"
        self.schema = in_force(spark.createDataFrame([], schema)).schema
        self._own: dict[int | None, int] = {}  # parts that this run wrote

    def _versions(self) -> dict[int | None, int]:
        """The version that holds each part."""
        log = read_existing(lambda: self.spark.read.schema("version INT, part INT").json(self.log))
        return {} if log is None else {r.part: r.version for r in log.groupBy("part").agg(F.max("version").alias("version")).collect()}

    def _read(self, versions: dict[int | None, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        places = [self._place(part, version) for part, version in versions.items()]
        return self.spark.read.schema(self.schema).parquet(*places)

    def _place(self, part: int | None, version: int) -> str:
        return f"{self.path}/version={version}/part={'__HIVE_DEFAULT_PARTITION__' if part is None else part}"

    def read(self) -> DataFrame:
        """All rows in force."""
        return self._read(self._versions())

    def upsert(self, arrived: DataFrame) -> DataFrame:
        """Stores a batch and returns the rows in force of the parts that it touched."""
        stored = self._versions()
        # Only a table that already holds rows needs to know beforehand which parts change.
        touched = {r.part for r in arrived.select(self.part.alias("part")).distinct().collect()} if stored else set()
        old = {part: version for part, version in stored.items() if part in touched}
        version = max(stored.values(), default=0) + 1
        (self.in_force(self._read(old).unionByName(arrived)).withColumn("part", self.part)
         .write.partitionBy("part").mode("overwrite").parquet(f"{self.path}/version={version}"))
        written = self.spark.read.schema(T.StructType([*self.schema, T.StructField("part", T.IntegerType())])).parquet(f"{self.path}/version={version}")
        parts = [r.part for r in written.select("part").distinct().collect()]
        if parts:
            self.spark.createDataFrame([(version, part) for part in parts], "version INT, part INT").coalesce(1).write.mode("append").json(self.log)
        for part in old.keys() & self._own.keys():
            remove_folder(self.spark, self._place(part, self._own[part]))
        self._own |= dict.fromkeys(parts, version)
        return written.drop("part")


class MarkStreamJob:
    """Keeps the marks in force, and optionally one report, up to date.

    ``report`` computes the report from the marks of whole years; its rows must carry
    ``year``.  Marks and report lie under ``root``, which must be shared storage.
    """

    def __init__(self, spark: SparkSession, root: str, report: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.root, self.report = spark, root.rstrip("/"), report
        self.checkpoint, self.report_path = f"{self.root}/_progress", f"{self.root}/report"
        self.marks = StoredRows(spark, f"{self.root}/marks", GRADE_RECORDS, marks_in_force, F.col("year"))

    def current(self) -> DataFrame:
        """The marks in force after the last batch."""
        return self.marks.read()

    def _handle(self, arrived: DataFrame, batch_id: int) -> None:
        marks = self.marks.upsert(arrived)
        if self.report:
            (self.report(marks).write.partitionBy("year")
             .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.report_path))

    def run(self, stream: DataFrame) -> None:
        run_stream(stream, self.checkpoint, self._handle)

    def result(self) -> DataFrame:
        """The stored report, or the marks in force if the job keeps none."""
        if self.report is None:
            return self.current()
        schema = self.report(self.current().limit(0)).schema
        stored = read_existing(lambda: self.spark.read.schema(schema).parquet(self.report_path))
        return self.spark.createDataFrame([], schema) if stored is None else stored.select(*schema.names)


def _run(spark: SparkSession, base_dir: str, name: str, report: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    job = MarkStreamJob(spark, _state_root(spark, base_dir, name), report)
    job.run(mark_stream(spark, base_dir))
    return job.result()


def _state_root(spark: SparkSession, base_dir: str, name: str) -> str:
    return f"{default_store_root(spark, base_dir)}/stream-state/{name}"


def stream_current_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marks in force maintained from the streamed feed."""
    return _run(spark, base_dir, "current_grades")


def stream_semester_pass_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term pass rates maintained from the streamed feed."""
    return _run(spark, base_dir, "semester_pass_rate", reports.semester_pass_rate)


def stream_course_year_pass_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Course-year pass rates maintained from the streamed feed (static catalog)."""
    versions = Tables(spark, base_dir).course_versions
    return _run(spark, base_dir, "course_year_pass_rate", lambda marks: reports.course_year_pass_rate(marks, versions))


def stream_program_student_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Program rankings maintained from the streamed feed (static student register)."""
    programs = Tables(spark, base_dir).student_programs
    return _run(spark, base_dir, "program_student_ranking", lambda marks: reports.program_student_ranking(marks, programs))


def stream_grade_cell_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The in-force version of every raw mark cell, maintained from streamed writes."""
    root = _state_root(spark, base_dir, "grade_cell_versions")
    # Keys of marks begin with their year; all other keys share one part.
    year = F.regexp_extract("row_key", "^([12][0-9]{3})/", 1).try_cast("int")
    cells = StoredRows(spark, f"{root}/cells", CELLS, latest_cells, year)
    run_stream(cell_stream(spark, base_dir), f"{root}/_progress", lambda arrived, _: cells.upsert(arrived))
    return cells.read()
