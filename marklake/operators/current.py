"""The mark in force per key, and audits of how marks changed over time.

A key (year, semester, student_id, course_id) can be recorded several
times: corrections, redeliveries and late rows.  The mark in force is the
latest recording, and among recordings at the same instant the larger
mark.  That rule is a maximum over (recorded_at, grade_centi), so input order
never matters.  Few keys are recorded twice, so combining rows
before the shuffle would fill memory with nearly every row and save nothing:
the recordings are dealt by student instead.  All marks of a student then stay
together, which spares later sums per student most of their own shuffle.
Each task sorts its share by key once and takes the maxima in passing.  A hash
table would hold nearly every row as well, in several times the memory.  The
marks come out in the order of their keys, so tables partitioned by year need
no further sort and their columns compress better.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklake.functions.expressions import pack_time_int, unpack_int, unpack_time
from marklake.schemas import MARK_KEY
from marklake.session import materialize


def _with_marks(records: DataFrame, cutoff: dt.datetime | str | None) -> DataFrame:
    rows = records.where(F.col("grade_centi").isNotNull())
    if cutoff is not None:
        rows = rows.where(F.col("recorded_at") <= F.lit(cutoff).cast("timestamp"))
    return rows


def marks_in_force(records: DataFrame, cutoff: dt.datetime | str | None = None,
                   earlier: dt.datetime | str | None = None) -> DataFrame:
    """One row per mark key: the latest recording, the larger mark on a tie.

    Rows without a mark are ignored, so a later empty recording never erases
    a mark.  With ``cutoff`` only recordings at or before it count, which
    reproduces the marks as they stood then.  With ``earlier`` each row also has
    ``earlier_grade``, the key's mark as it stood at that time or null if it had
    none, so that two states of the marks cost one pass over the feed.
    """
    recording = F.struct("recorded_at", "grade_centi")
    # A recording without a time never counts as the latest one.
    states = [F.max(F.when(F.col("recorded_at").isNotNull(), recording)).alias("_m")]
    columns = [*MARK_KEY, "_m.grade_centi", "_m.recorded_at"]
    if earlier is not None:
        states.append(F.max(F.when(F.col("recorded_at") <= F.lit(earlier).cast("timestamp"), recording)).alias("_e"))
        columns.append(F.col("_e.grade_centi").alias("earlier_grade"))
    return (_with_marks(records, cutoff).select(*MARK_KEY, "recorded_at", "grade_centi").repartition("student_id")
            .groupBy(*MARK_KEY).agg(*states).select(*columns))


def mark_keys(records: DataFrame, columns: list[str],
              cutoff: dt.datetime | str | None = None) -> DataFrame:
    """Distinct values of some key columns among keys that have a mark in force.

    The keys of the marks in force are exactly the keys with at least one
    recording that carries a mark, so this reads only the named columns of the
    feed and never recomputes the marks themselves: a cheap probe set for
    lookups that must not pay for a second pass over the marks.
    """
    return _with_marks(records, cutoff).select(*columns).distinct()


def conflicting_marks(records: DataFrame) -> DataFrame:
    """Keys whose latest instant carries two or more different marks.

    The largest and the smallest mark of the latest instant come from one hash
    aggregate; only keys where they differ are looked up in the feed again.
    """
    rows = _with_marks(records, None).select(*MARK_KEY, "recorded_at", "grade_centi")
    # The complement of a mark turns the order round and fits the same 32 bits.
    ends = rows.groupBy(*MARK_KEY).agg(
        F.max(pack_time_int("recorded_at", "grade_centi")).alias("_largest"),
        F.max(pack_time_int("recorded_at", F.bitwise_not("grade_centi"))).alias("_smallest"))
    split = materialize(ends.where(unpack_int("_largest") != F.bitwise_not(unpack_int("_smallest")))
                        .select(*MARK_KEY, unpack_time("_largest").alias("recorded_at")), "conflicting-keys")
    return (rows.join(split, [*MARK_KEY, "recorded_at"]).groupBy(*MARK_KEY, "recorded_at")
            .agg(F.sort_array(F.collect_set("grade_centi")).alias("marks")))


def corrected_marks(records: DataFrame) -> DataFrame:
    """Keys recorded with two or more different marks over time.

    ``recordings`` counts distinct (recorded_at, grade_centi) pairs; the first
    mark is the earliest recording (smaller mark on a tie) and the final mark
    is the one in force.

    The recordings are dealt by mark key, so that one shuffle and one sort serve
    both the distinct pairs and the first and last mark of each key.
    """
    return (_with_marks(records, None).select(*MARK_KEY, "recorded_at", "grade_centi").repartition(*MARK_KEY)
            .select(*MARK_KEY, F.struct("recorded_at", "grade_centi").alias("_recording")).groupBy(*MARK_KEY)
            .agg(F.count_distinct("_recording").alias("recordings"),
                 F.min("_recording.grade_centi").alias("_lowest"), F.max("_recording.grade_centi").alias("_highest"),
                 F.min("_recording").alias("_first"), F.max("_recording").alias("_last"))
            .where("_lowest != _highest")
            .select(*MARK_KEY, "recordings",
                    F.col("_first.grade_centi").alias("first_grade"),
                    F.col("_last.grade_centi").alias("final_grade"),
                    F.col("_first.recorded_at").alias("first_recorded_at"),
                    F.col("_last.recorded_at").alias("last_recorded_at")))
