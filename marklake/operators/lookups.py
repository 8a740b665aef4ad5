"""Lookups of course versions, staff and student programs.

Marks are many and lookup keys are few, so every lookup first resolves the
*distinct* probe keys (a map-side combined aggregate) against the dimension,
then equi-joins the small resolved mapping back to the marks.  The planner
broadcasts that mapping when its measured size allows and falls back to a
shuffle join otherwise; no join evaluates a range or inequality condition,
so there is never a nested loop or a pair-per-candidate blow-up.

Three lookup rules exist:

* exact: the version of exactly the mark's year (plain equi-join);
* as-of: the latest version not after the mark's year, found with a running
  ``last(ignorenulls)`` over the versions and probes of one course, in one
  sort;
* forward seek ("ceiling"): the smallest store key not below the probe key
  in byte order, which may land on another course or student.  It is solved
  by the same running window inside order-preserving key-prefix buckets,
  with probes left over at the end of a bucket resolved recursively on
  coarser prefixes, ending in one tiny window over bucket minima.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marklake.functions.expressions import version_seek_key
from marklake.session import materialize

# Key-prefix lengths for the forward seek.  Each level must be shorter than
# the one before and the last is 0 (a single bucket over what remains).
# For 10-digit student ids a 5-character prefix keeps every bucket at most
# 100,000 keys and the final window at most two rows per bucket.
COURSE_SEEK_LEVELS = (3, 0)
STUDENT_SEEK_LEVELS = (5, 0)


def named_versions(course_versions: DataFrame) -> DataFrame:
    """Course versions that carry a name, one row per (course_id, version_year)."""
    return (course_versions.where(F.col("course_name").isNotNull())
            .select("course_id", "version_year", "course_name")
            .dropDuplicates(["course_id", "version_year"]))


def staffed_versions(course_staff: DataFrame) -> DataFrame:
    """Course versions with at least one staff row and their distinct instructors.

    ``instructors`` is the ascending array of distinct instructor texts; a
    person listed in two slots appears once.
    """
    slots = course_staff.dropDuplicates(["course_id", "version_year", "slot"])
    return (slots.groupBy("course_id", "version_year")
            .agg(F.sort_array(F.collect_set("instructor")).alias("instructors")))


def registered_programs(student_programs: DataFrame) -> DataFrame:
    """Students with a non-null program."""
    return (student_programs.where(F.col("program").isNotNull())
            .select("student_id", "program"))


# ---------------------------------------------------------------- as-of


def asof_backward(probes: DataFrame, versions: DataFrame, by: Sequence[str],
                  at: str, version_at: str, payload: Sequence[str]) -> DataFrame:
    """For each distinct probe, the latest version with ``version_at <= at``.

    ``probes`` holds ``by`` and ``at``; ``versions`` holds ``by``,
    ``version_at`` and the ``payload`` columns, one row per version.  Returns
    the distinct probes that have such a version, with ``version_at`` and the
    payload of that version.  Probes and versions of one ``by`` key are
    sorted together once; a running ``last(ignorenulls)`` carries the latest
    version forward, so the cost is linear in probes plus versions.
    """
    by = list(by)
    hit = F.struct(F.col(version_at), *[F.col(c) for c in payload])
    vers = versions.select(*by, F.col(version_at).alias("_t"), F.lit(0).alias("_side"),
                           hit.alias("_hit"))
    hit_type = vers.schema["_hit"].dataType
    prob = (probes.select(*by, F.col(at).alias("_t")).distinct()
            .select(*by, "_t", F.lit(1).alias("_side"), F.lit(None).cast(hit_type).alias("_hit")))
    # On equal years the version sorts before the probe: the bound is inclusive.
    running = (Window.partitionBy(*by).orderBy("_t", "_side")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (prob.unionByName(vers)
             .withColumn("_found", F.last("_hit", ignorenulls=True).over(running))
             .where((F.col("_side") == 1) & F.col("_found").isNotNull()))
    return found.select(*by, F.col("_t").alias(at),
                        *[F.col(f"_found.{c}").alias(c) for c in [version_at, *payload]])


def version_periods(versions: DataFrame, by: Sequence[str] = ("course_id",),
                    start: str = "version_year") -> DataFrame:
    """Adds ``valid_to``: the start of the next version of the same key, or null."""
    nxt = F.lead(start).over(Window.partitionBy(*by).orderBy(start))
    return versions.withColumn("valid_to", nxt)


# ---------------------------------------------------------------- forward seek


def _ceiling(probes: DataFrame, cands: DataFrame, levels: Sequence[int],
             strict: bool) -> DataFrame:
    """Smallest candidate ``_k`` >= (or > when strict) each probe ``_k``.

    probes: ``_k`` (distinct).  cands: ``_k`` (unique), ``_hit`` (non-null
    struct).  Returns ``_k``, ``_hit`` for probes that have a match.
    """
    length, rest = levels[0], levels[1:]

    def bucket(c: str) -> Column:
        return F.substring(F.col(c), 1, length) if length > 0 else F.lit("")

    hit_type = cands.schema["_hit"].dataType
    side = (F.lit(1).alias("_cand"))
    both = (probes.select("_k", F.lit(0).alias("_cand"), F.lit(None).cast(hit_type).alias("_hit"))
            .unionByName(cands.select("_k", side, "_hit"))
            .withColumn("_b", bucket("_k")))
    # Walk each bucket from its largest key down; the latest candidate seen is
    # the smallest one above the current key.  On equal keys a candidate is
    # seen first unless the comparison is strict.
    tie = F.col("_cand").desc() if not strict else F.col("_cand").asc()
    running = (Window.partitionBy("_b").orderBy(F.col("_k").desc(), tie)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    walked = (both.withColumn("_found", F.last("_hit", ignorenulls=True).over(running))
              .where(F.col("_cand") == 0).select("_k", "_b", "_found"))
    if rest:
        # Read twice below (matched probes, and probes handed to the next level).
        walked = materialize(walked, "seek-level")
    resolved = walked.where(F.col("_found").isNotNull()).select("_k", F.col("_found").alias("_hit"))
    if not rest:
        return resolved
    # Probes past the last candidate of their bucket take the smallest
    # candidate of the next bucket that has one: a strict seek over buckets.
    left = walked.where(F.col("_found").isNull()).select("_k", "_b")
    minima = (cands.groupBy(bucket("_k").alias("_bk"))
              .agg(F.min(F.struct("_k", "_hit")).alias("_m"))
              .select(F.col("_bk").alias("_k"), F.col("_m._hit").alias("_hit")))
    nxt = _ceiling(left.select(F.col("_b").alias("_k")).distinct(), minima, rest, strict=True)
    carried = (left.join(nxt.withColumnRenamed("_k", "_b"), "_b")
               .select("_k", "_hit"))
    return resolved.unionByName(carried)


def ceiling_lookup(probes: DataFrame, probe_key: Column, candidates: DataFrame,
                   candidate_key: Column, payload: Sequence[str],
                   levels: Sequence[int] = STUDENT_SEEK_LEVELS) -> DataFrame:
    """Forward seek: each distinct probe key gets the smallest candidate key
    not below it, compared as UTF-8 bytes (Spark's string order).

    Returns ``_k`` (the probe key) plus the ``payload`` columns of the match,
    for probes that have one.  Probes above every candidate give no row.
    ``levels`` are the key-prefix lengths used as buckets; the last must be 0.
    """
    if not levels or levels[-1] != 0 or list(levels) != sorted(levels, reverse=True):
        raise ValueError("levels must decrease and end with 0")
    probe_keys = materialize(probes.select(probe_key.alias("_k")).distinct(), "seek-probes")
    cands = materialize(candidates.select(candidate_key.alias("_k"),
                                          F.struct(*[F.col(c) for c in payload]).alias("_hit"))
                        .dropDuplicates(["_k"]), "seek-candidates")
    found = _ceiling(probe_keys, cands, list(levels), strict=False)
    return found.select("_k", *[F.col(f"_hit.{c}").alias(c) for c in payload])


# ---------------------------------------------------------------- course lookups


def course_name_asof(probes: DataFrame, course_versions: DataFrame) -> DataFrame:
    """(course_id, year) -> version_year, course_name of the named version in
    force: the largest named version_year not above the year."""
    return asof_backward(probes.select("course_id", "year"), named_versions(course_versions),
                         by=["course_id"], at="year", version_at="version_year",
                         payload=["course_name"])


def course_name_ceiling(probes: DataFrame, course_versions: DataFrame,
                        levels: Sequence[int] = COURSE_SEEK_LEVELS) -> DataFrame:
    """(course_id, year) -> matched_course_id, matched_version_year, course_name
    by the store's forward seek on ``course_id/(9999 - year)``."""
    pairs = materialize(probes.select("course_id", "year").distinct(), "course-year-pairs")
    cands = named_versions(course_versions).select(
        F.col("course_id").alias("matched_course_id"),
        F.col("version_year").alias("matched_version_year"), "course_name")
    found = ceiling_lookup(
        pairs, version_seek_key("course_id", "year"), cands,
        version_seek_key("matched_course_id", "matched_version_year"),
        ["matched_course_id", "matched_version_year", "course_name"], levels)
    # Written once, so that the planner knows how small the mapping is.
    return materialize(pairs.withColumn("_k", version_seek_key("course_id", "year"))
                       .join(found, "_k").drop("_k"), "course-seek")


def staff_asof(probes: DataFrame, course_staff: DataFrame) -> DataFrame:
    """(course_id, year) -> instructors of the latest staffed version not after
    the year; versions without staff are skipped, so they inherit."""
    return asof_backward(probes.select("course_id", "year"), staffed_versions(course_staff),
                         by=["course_id"], at="year", version_at="version_year",
                         payload=["instructors"])


def staff_ceiling(probes: DataFrame, course_staff: DataFrame,
                  levels: Sequence[int] = COURSE_SEEK_LEVELS) -> DataFrame:
    """(course_id, year) -> instructors of the staffed version the forward seek
    lands on, possibly another course's."""
    pairs = materialize(probes.select("course_id", "year").distinct(), "course-year-pairs")
    cands = staffed_versions(course_staff).select(
        F.col("course_id").alias("_cid"), F.col("version_year").alias("_vy"), "instructors")
    found = ceiling_lookup(pairs, version_seek_key("course_id", "year"), cands,
                           version_seek_key("_cid", "_vy"), ["instructors"], levels)
    # Written once, so that the planner knows how small the mapping is.
    return materialize(pairs.withColumn("_k", version_seek_key("course_id", "year"))
                       .join(found, "_k").drop("_k"), "course-seek")


def student_program_ceiling(probes: DataFrame, student_programs: DataFrame,
                            levels: Sequence[int] = STUDENT_SEEK_LEVELS) -> DataFrame:
    """student_id -> matched_student_id, program by the forward seek over
    registered students with a program."""
    cands = registered_programs(student_programs).select(
        F.col("student_id").alias("matched_student_id"), "program")
    found = ceiling_lookup(probes.select("student_id"), F.col("student_id"), cands,
                           F.col("matched_student_id"), ["matched_student_id", "program"], levels)
    return found.withColumnRenamed("_k", "student_id")
