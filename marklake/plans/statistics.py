"""Statistics and audits over the marks in force and the catalogs: (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marklake.functions.expressions import exact_mean, mean_passes, passed, points
from marklake.operators import lookups
from marklake.operators.aggregates import member_totals
from marklake.session import materialize
from marklake.plans import jobs
from marklake.schemas import MARK_KEY
from marklake.sources.tables import Tables


def _marks(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.current_grades(spark, base_dir)


def scored_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mark in force in points, with an (inclusive) pass flag."""
    return _marks(spark, base_dir).select(*MARK_KEY, "grade_centi",
                                          points().alias("grade"), passed().alias("passed"))


def grades_with_program(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mark in force with the student's program, null for unknown students."""
    programs = Tables(spark, base_dir).student_programs.select("student_id", "program")
    return (_marks(spark, base_dir).join(programs, "student_id", "left")
            .select(*MARK_KEY, "grade_centi", "program"))


def orphan_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marks the reports cannot attribute to a registered student or a named
    course version in force.

    A course has a name in force from its first named year on, so one small row
    per course decides and the feed is read once.
    """
    t = Tables(spark, base_dir)
    marks = _marks(spark, base_dir)
    students = (lookups.registered_programs(t.student_programs).select("student_id")
                .distinct().withColumn("student_known", F.lit(True)))
    named = lookups.named_versions(t.course_versions).groupBy("course_id").agg(F.min("version_year").alias("first_named"))
    flagged = (marks.join(students, "student_id", "left").join(named, "course_id", "left")
               .select(*MARK_KEY, "grade_centi",
                       F.coalesce("student_known", F.lit(False)).alias("student_known"),
                       F.coalesce(F.col("year") >= F.col("first_named"), F.lit(False)).alias("course_known")))
    return flagged.where(~F.col("student_known") | ~F.col("course_known"))


def student_semester_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and pass flag of every student in every term."""
    totals = member_totals(_marks(spark, base_dir), ["year", "semester", "student_id"])
    return totals.select("year", "semester", "student_id", "marks",
                         exact_mean("total", "marks").alias("avg_grade"),
                         mean_passes("total", "marks").alias("passed"))


def student_year_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly record of each student: marks, passes, exact mean, best and worst."""
    return (_marks(spark, base_dir).groupBy("year", "student_id")
            .agg(F.count(F.lit(1)).alias("marks"),
                 F.count_if(passed()).alias("passed_marks"),
                 exact_mean(F.sum("grade_centi"), F.count(F.lit(1))).alias("avg_grade"),
                 F.max("grade_centi").alias("best_grade"),
                 F.min("grade_centi").alias("worst_grade")))


def program_year_pass_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of registered students per program and year whose yearly mean passes.

    Marks are summed per student and year before the program lookup.
    """
    t = Tables(spark, base_dir)
    totals = member_totals(_marks(spark, base_dir), ["year", "student_id"])
    labelled = totals.join(lookups.registered_programs(t.student_programs), "student_id")
    return (labelled.groupBy("program", "year")
            .agg(F.count(F.lit(1)).alias("students"),
                 (F.count_if(mean_passes("total", "marks")) / F.count(F.lit(1))).alias("pass_rate")))


def cohort_pass_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly pass rate of students grouped by the year of their first mark."""
    totals = member_totals(_marks(spark, base_dir), ["year", "student_id"])
    cohort = F.min("year").over(Window.partitionBy("student_id"))
    with_cohort = totals.withColumn("cohort", cohort)
    return (with_cohort.groupBy("cohort", "year")
            .agg(F.count(F.lit(1)).alias("students"),
                 (F.count_if(mean_passes("total", "marks")) / F.count(F.lit(1))).alias("pass_rate")))


def course_grade_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of marks per whole point (0 to 20) per course and year."""
    return (_marks(spark, base_dir)
            .groupBy("course_id", "year", F.expr("grade_centi div 100").cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("marks")))


def course_retakes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students who took a course in two or more terms: first, last and best marks."""
    term = F.struct("year", "semester", "grade_centi")
    return (_marks(spark, base_dir).groupBy("student_id", "course_id")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.min(term).alias("_first"), F.max(term).alias("_last"),
                 F.max("grade_centi").alias("best_grade"),
                 F.max(passed()).alias("passed_eventually"))
            .where(F.col("attempts") >= 2)
            .select("student_id", "course_id", "attempts",
                    F.col("_first.grade_centi").alias("first_grade"),
                    F.col("_last.grade_centi").alias("last_grade"),
                    "best_grade", "passed_eventually"))


def course_renames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of a course's name between consecutive named versions."""
    versions = lookups.named_versions(Tables(spark, base_dir).course_versions)
    w = Window.partitionBy("course_id").orderBy("version_year")
    paired = (versions
              .withColumn("from_year", F.lag("version_year").over(w))
              .withColumn("old_name", F.lag("course_name").over(w)))
    return (paired.where(F.col("from_year").isNotNull() & (F.col("old_name") != F.col("course_name")))
            .select("course_id", "from_year", F.col("version_year").alias("to_year"),
                    "old_name", F.col("course_name").alias("new_name")))


def course_version_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each named course version with the first year of the next one (``valid_to``)."""
    versions = lookups.named_versions(Tables(spark, base_dir).course_versions)
    return (lookups.version_periods(versions)
            .select("course_id", "version_year", "valid_to", "course_name"))


def course_version_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every course version with its staff in force, inherited from the latest
    earlier staffed version when it has none."""
    t = Tables(spark, base_dir)
    staffed = lookups.staffed_versions(t.course_staff)
    keys = (t.course_versions.select("course_id", "version_year")
            .unionByName(t.course_staff.select("course_id", "version_year")).distinct())
    own = keys.join(staffed, ["course_id", "version_year"], "left")
    running = (Window.partitionBy("course_id").orderBy("version_year")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = F.last("instructors", ignorenulls=True).over(running)
    return (own.withColumn("_found", found)
            .select("course_id", "version_year",
                    F.coalesce("_found", F.array().cast("array<string>")).alias("instructors"),
                    (F.col("instructors").isNull() & F.col("_found").isNotNull()).alias("inherited")))


def instructor_course_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct courses each instructor is credited with per year."""
    rates = jobs.instructor_pass_rates(spark, base_dir)
    return (rates.groupBy("instructor", "year")
            .agg(F.count_distinct("course_id").alias("courses")))


def approx_course_grade_quantiles(spark: SparkSession, base_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile marks per course and year.

    ``percentile_approx`` is a mergeable sketch: each task summarises its
    share of a group and only the sketches are shuffled, so a course holding a
    tenth of all marks costs no more than any other.  Its rank error is at
    most n / ``accuracy``.
    """
    q = F.percentile_approx("grade_centi", [0.1, 0.5, 0.9], accuracy)
    return (_marks(spark, base_dir).groupBy("course_id", "year")
            .agg(F.count(F.lit(1)).alias("marks"), q.alias("_q"))
            .select("course_id", "year", "marks",
                    F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def approx_distinct_students_per_course(spark: SparkSession, base_dir: str,
                                        rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct students per course (HyperLogLog++ sketch)."""
    return (_marks(spark, base_dir).groupBy("course_id")
            .agg(F.approx_count_distinct("student_id", rsd).alias("students")))


def course_adjusted_student_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student abilities from an additive student + course model of the marks."""
    from marklake.operators.additive import fit_abilities
    return fit_abilities(_marks(spark, base_dir))


def course_difficulty_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many points each course marks above or below what its students'
    abilities predict (the course term of the same additive model)."""
    from marklake.operators.additive import fit_additive
    _, effects = fit_additive(_marks(spark, base_dir))
    return effects


# Marks from this year on are scored; earlier ones train the pass-risk model.
RISK_FIRST_SCORED_YEAR = 2023


def pass_risk_model(spark: SparkSession, base_dir: str,
                    first_scored_year: int = RISK_FIRST_SCORED_YEAR) -> DataFrame:
    """Scores later marks with a pass probability learned from earlier years."""
    from marklake.operators.risk import fit_and_score, mark_features
    t = Tables(spark, base_dir)
    # Features read the marks several times; write them once.
    marks = materialize(_marks(spark, base_dir).drop("recorded_at"), "risk-marks")
    known = lookups.course_name_asof(marks, t.course_versions)
    # Training passes over the features many times; without a copy each pass would join them again.
    features = materialize(mark_features(marks, t.student_programs, known), "risk-features")
    return fit_and_score(features, first_scored_year)


def instructor_pass_rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per instructor and year: the pass rate pooled over every mark of the
    course-years they are credited with (marks matched to the version of
    their exact year, staff in force as in the instructor rates).

    Unlike averaging course rates, each mark weighs the same, so a large
    course counts for more than a small one.
    """
    from marklake.plans.reports import exact_year_matches
    t = Tables(spark, base_dir)
    matched = exact_year_matches(_marks(spark, base_dir), t.course_versions)
    per_course = materialize(
        matched.groupBy("year", "course_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(passed()).alias("passes")),
        "course-year-counts")
    staff = lookups.staff_asof(per_course, t.course_staff).select("course_id", "year",
                                                                  "instructors")
    credited = (per_course.join(staff, ["course_id", "year"])
                .select(F.explode("instructors").alias("instructor"), "course_id", "year",
                        "n", "passes"))
    return (credited.groupBy("instructor", "year")
            .agg(F.count_distinct("course_id").alias("courses"),
                 F.sum("n").cast("long").alias("marks"),
                 (F.sum("passes") / F.sum("n")).alias("pass_rate")))


LATE_AFTER_SECONDS = 60 * 86400


def late_grade_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marks first recorded more than 60 days after their term ended, per course and term.

    Corrections and redeliveries do not make a mark late; terms without an end date are left out.
    """
    t = Tables(spark, base_dir)
    key = ["year", "semester", "student_id", "course_id"]
    first = (t.grade_records.where(F.col("grade_centi").isNotNull())
             .groupBy(*key).agg(F.min("recorded_at").alias("first_at")))
    delay = F.unix_micros("first_at") - F.unix_micros("ends_at")
    late = F.col("delay") > LATE_AFTER_SECONDS * 1_000_000
    return (first.join(t.academic_terms.dropDuplicates(["year", "semester"]), ["year", "semester"])
            .withColumn("delay", delay).groupBy("year", "semester", "course_id")
            .agg(F.count("*").alias("marks"), F.count_if(late).alias("late_marks"), F.max("delay").alias("delay"))
            .where("late_marks > 0")
            .select("year", "semester", "course_id", "marks", "late_marks",
                    F.floor(F.col("delay") / 86_400_000_000).cast("int").alias("max_delay_days")))
