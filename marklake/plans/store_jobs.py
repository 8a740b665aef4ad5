"""The store run: seven jobs from the raw store exports to stored report tables.

Each job decodes its inputs from the raw cell exports, quarantines cells it
cannot decode (with their row keys), computes its report, encodes it in the
store layout and *upserts* it into its table: cells of earlier runs that
are not rewritten survive, as they do in a wide-column store.  Two jobs read
the tables that earlier jobs wrote instead of recomputing them: program
averages read the stored transcripts, instructor rates the stored
course-year rates.

A run is identified by ``run_id``.  Each job first writes the cells of this
run to ``_runs/<run_id>/<job>``, then upserts them into its table, then
records itself in the run's journal.  Restarting a run skips journaled jobs
and resumes at the first one that did not finish; redoing a job whose
upsert already committed writes the same cells again, so nothing is
duplicated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.operators import lookups
from marklake.plans import encode, reports
from marklake.schemas import CELL_KEY
from marklake.sources import cells as cellops
from marklake.sources.store import OVERWRITE, UPSERT, TableStore, default_store_root, read_existing
from marklake.sources.tables import Tables

# Job name -> table it writes.
JOB_TABLES = {
    "store_transcripts": "transcripts",
    "store_semester_pass_rate": "semester_pass_rate",
    "store_course_pass_rate": "course_pass_rate",
    "store_course_year_pass_rate": "course_year_pass_rate",
    "store_program_course_averages": "program_course_averages",
    "store_instructor_pass_rates": "instructor_pass_rates",
    "store_student_ranking": "student_ranking",
}
JOB_ORDER = list(JOB_TABLES)
CELLS_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value STRING"


class StoreRun:
    """Runs the store jobs from the exports under ``base_dir`` into ``store_root``."""

    def __init__(self, spark: SparkSession, base_dir: str, store_root: str,
                 run_id: str | None = None):
        self.spark = spark
        self.tables = Tables(spark, base_dir)
        self.store = TableStore(spark, store_root)
        self.run_id = run_id or uuid.uuid4().hex
        self.run_dir = f"{self.store.root}/_runs/{self.run_id}"
        self._decoded: dict[str, DataFrame] = {}

    # -- inputs, decoded once per job

    def _decoded_input(self, name: str, decode) -> DataFrame:
        """Decodes an input once per run: rows are written to the run folder,
        rejects to the quarantine, and later jobs read the written rows."""
        if name not in self._decoded:
            rows, rejects = decode()
            self._quarantine(name, rejects)
            path = f"{self.run_dir}/_inputs/{name}"
            rows.write.mode("overwrite").parquet(path)
            self._decoded[name] = self.spark.read.parquet(path)
        return self._decoded[name]

    def _marks(self) -> DataFrame:
        def decode():
            marks, rejects = cellops.decode_grade_cells(self.tables.grade_cells, share=True)
            return marks, rejects.select("row_key", F.lit("#").alias("family"),
                                         F.lit("G").alias("qualifier"), "value", "reason")
        return self._decoded_input("grade_cells", decode)

    def _course_versions(self) -> DataFrame:
        return self._decoded_input(
            "course_cells", lambda: cellops.decode_course_cells(self.tables.course_cells))

    def _course_staff(self) -> DataFrame:
        return self._decoded_input(
            "course_staff_cells",
            lambda: cellops.decode_course_staff_cells(self.tables.course_cells))

    def _programs(self) -> DataFrame:
        return cellops.decode_student_cells(self.tables.student_cells)

    def _quarantine(self, name: str, rejects: DataFrame) -> None:
        """Rows set aside by this run; the folder is the run's own, so a retry
        simply overwrites it."""
        rejects.write.mode("overwrite").parquet(f"{self.run_dir}/_quarantine/{name}")

    # -- the seven reports on decoded inputs

    def _report(self, job: str) -> tuple[str, DataFrame]:
        if job == "store_transcripts":
            return "student_transcripts", reports.student_transcripts(
                self._marks(), self._course_versions())
        if job == "store_semester_pass_rate":
            return "semester_pass_rate", reports.semester_pass_rate(self._marks())
        if job == "store_course_pass_rate":
            return "course_pass_rate", reports.course_pass_rate(
                self._marks(), self._course_versions())
        if job == "store_course_year_pass_rate":
            return "course_year_pass_rate", reports.course_year_pass_rate(
                self._marks(), self._course_versions())
        if job == "store_program_course_averages":
            transcripts = encode.decode_transcript_cells(self.store.read("transcripts"))
            return "program_course_averages", reports.program_course_averages(
                transcripts, self._programs())
        if job == "store_instructor_pass_rates":
            rates = encode.decode_course_year_rate_cells(self.store.read("course_year_pass_rate"))
            return "instructor_pass_rates", reports.instructor_pass_rates(
                rates, self._course_staff())
        if job == "store_student_ranking":
            programs = lookups.registered_programs(self._programs())
            return "program_student_ranking", reports.program_student_ranking(
                self._marks(), programs)
        raise ValueError(f"unknown job {job!r}")

    # -- running

    def _journal(self) -> DataFrame | None:
        return read_existing(lambda: self.spark.read.schema("job STRING").json(f"{self.run_dir}/_journal"))

    def done(self) -> set[str]:
        journal = self._journal()
        if journal is None:
            return set()
        return {r.job for r in journal.distinct().collect()}

    def _stage_part(self, job: str, kind: str) -> DataFrame:
        part = read_existing(lambda: self.spark.read.parquet(f"{self.run_dir}/{job}/kind={kind}"))
        # An empty report has no rows of this kind.
        return self.spark.createDataFrame([], CELLS_SCHEMA) if part is None else part

    def run_cells(self, job: str) -> DataFrame:
        """Cells the job wrote in this run."""
        return self._stage_part(job, "cell")

    def run_job(self, job: str) -> DataFrame:
        """Runs one job: stage this run's cells, upsert them, journal the job.

        The report is encoded once; cells and rows left out for a ``/`` in a
        packed name are written together, partitioned by kind.
        """
        report, rows = self._report(job)
        tagged = encode.encode_report_tagged(report, rows)
        tagged.write.mode("overwrite").partitionBy("kind").parquet(f"{self.run_dir}/{job}")
        staged = self.run_cells(job)
        if encode.packs_course_name(report):
            left = self._stage_part(job, "left_out")
            self._quarantine(f"{job}_left_out",
                             left.select(F.lit(report).alias("report"), "row_key", "qualifier",
                                         F.lit("slash in course_name").alias("reason")))
        self.store.write(JOB_TABLES[job], staged, UPSERT, CELL_KEY)
        (self.spark.range(1).select(F.lit(job).alias("job")).coalesce(1)
         .write.mode("append").json(f"{self.run_dir}/_journal"))
        return staged

    def run_all(self) -> DataFrame:
        """Runs the seven jobs in order, resuming after the last journaled job.

        Returns one row per job: ``job`` and ``cells``, the number of cells the
        job wrote in this run.  A failing job stops the run; earlier tables stay.
        """
        finished = self.done()
        for job in JOB_ORDER:
            if job not in finished:
                self.run_job(job)
        counts = [self.run_cells(job).select(F.lit(job).alias("job"),
                                             F.count(F.lit(1)).alias("cells")).groupBy("job")
                  .agg(F.sum("cells").cast("long").alias("cells"))
                  for job in JOB_ORDER]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out


def _store_run(spark: SparkSession, base_dir: str) -> StoreRun:
    return StoreRun(spark, base_dir, default_store_root(spark, base_dir))


def _single(job: str, needs: tuple[str, ...] = ()):
    def run_one(spark: SparkSession, base_dir: str) -> DataFrame:
        store_run = _store_run(spark, base_dir)
        for dep in needs:
            store_run.run_job(dep)
        return store_run.run_job(job)
    run_one.__name__ = job
    run_one.__doc__ = f"Runs the {job} job into the default store and returns the cells it wrote."
    return run_one


store_transcripts = _single("store_transcripts")
store_semester_pass_rate = _single("store_semester_pass_rate")
store_course_pass_rate = _single("store_course_pass_rate")
store_course_year_pass_rate = _single("store_course_year_pass_rate")
store_program_course_averages = _single("store_program_course_averages", ("store_transcripts",))
store_instructor_pass_rates = _single("store_instructor_pass_rates",
                                      ("store_course_year_pass_rate",))
store_student_ranking = _single("store_student_ranking")


def store_all_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the seven store jobs in order; one row per job with its cell count.

    The run is noted in the store when it starts and when it ends, so a call
    after a failure resumes that run at the job that failed.
    """
    root = default_store_root(spark, base_dir)
    log = f"{root}/_runs_log"
    seen = read_existing(lambda: spark.read.schema("run_id STRING, state STRING").json(log))
    unfinished = None  # as in the first run of a store
    if seen is not None:
        ended = seen.groupBy("run_id").agg(F.max(F.col("state") == "ended").alias("ended"))
        unfinished = ended.where("not ended").first()

    def note(run_id: str, state: str) -> None:
        (spark.range(1).select(F.lit(run_id).alias("run_id"), F.lit(state).alias("state"))
         .coalesce(1).write.mode("append").json(log))

    run = StoreRun(spark, base_dir, root, run_id=unfinished.run_id if unfinished else None)
    if not unfinished:
        note(run.run_id, "started")
    counts = run.run_all()
    note(run.run_id, "ended")
    return counts


def report_cells_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Program averages of the typed tables upserted onto the stored ones.

    Existing cells are the stored program-average table; update cells are the
    program-average cells computed from the typed tables.  The result is
    written to a new table version (never over the table it reads).
    """
    from marklake.plans import jobs
    store_run = _store_run(spark, base_dir)
    store_run.run_job("store_transcripts")
    store_run.run_job("store_program_course_averages")
    existing = store_run.store.read("program_course_averages")
    updates, _ = encode.encode_report("program_course_averages",
                                      jobs.program_course_averages(spark, base_dir))
    merged = cellops.upsert_cells(existing.select("row_key", "family", "qualifier", "value"),
                                  updates)
    return store_run.store.write("program_course_averages_rerun", merged, OVERWRITE)
