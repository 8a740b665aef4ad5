"""Student abilities corrected for course difficulty: an additive model.

Fits ``points ~ a[student] + d[course]`` by minimising

    sum over marks (points - a_s - d_c)^2  +  sum over courses d_c^2

(the ridge term pins the otherwise free shift between a and d).  For fixed
course effects the best ability is the student's mean residual,
``a_s = (G_s - D_s) / n_s``, so the problem reduces to a symmetric
positive-definite system over courses only:

    (n_c + 1) d_c - sum_{marks m of c} D_s(m) / n_s(m) = sum_{marks m of c} (g_m - G_s / n_s)

solved with Jacobi-preconditioned conjugate gradients.  The matrix has one
entry for every two courses that share a student:

    w[c, c'] = sum over students s of n_sc n_sc' / n_s

with ``n_sc`` marks of student s in course c.  It is summed from the marks once
and stored, so an iteration reads the pairs of courses and never the marks.
The marks are hash-partitioned by student and persisted, so no step per student
shuffles them again.  Course vectors are small tables, written to the work
folder every iteration to keep lineage short; only scalars (dot products and
moments) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marklake.session import materialize


def _sums(df: DataFrame, **exprs: F.Column) -> dict[str, float]:
    row = df.agg(*[F.sum(e).alias(k) for k, e in exprs.items()]).first()
    return {k: float(row[k] or 0.0) for k in exprs}


def shared_students(m: DataFrame) -> DataFrame:
    """(course_id, other, weight): the matrix entries of every two courses that share a student.

    ``m`` holds the marks with ``inv_n``, one over their student's number of marks.
    """
    taken = (m.where(F.col("course_id").isNotNull()).groupBy("student_id", "course_id")
             .agg(F.count(F.lit(1)).alias("n"), F.first("inv_n").alias("inv_n")))
    students = taken.groupBy("student_id").agg(F.first("inv_n").alias("inv_n"),
                                               F.sort_array(F.collect_list(F.struct("course_id", "n"))).alias("courses"))
    # The matrix is symmetric: each course meets itself and the later ones of its student.
    pairs = (students.select("inv_n", "courses", F.posexplode("courses").alias("_at", "a"))
             .select("inv_n", "a", F.explode(F.slice("courses", F.col("_at") + 1, F.size("courses"))).alias("b"))
             .groupBy(F.col("a.course_id").alias("a"), F.col("b.course_id").alias("b"))
             .agg(F.sum(F.col("a.n") * F.col("b.n") * F.col("inv_n")).alias("weight")))
    ab, ba = (F.struct(F.col(x).alias("course_id"), F.col(y).alias("other")) for x, y in ("ab", "ba"))
    both = F.when(F.col("a") == F.col("b"), F.array(ab)).otherwise(F.array(ab, ba))
    return pairs.select(F.explode(both).alias("_pair"), "weight").select("_pair.*", "weight")


def fit_abilities(marks: DataFrame, tol: float = 1e-9, max_iter: int = 500,
                  partitions: int | None = None) -> DataFrame:
    """One row per student: ``student_id``, ``ability``, ``marks``."""
    abilities, _ = fit_additive(marks, tol, max_iter, partitions)
    return abilities


def fit_additive(marks: DataFrame, tol: float = 1e-9, max_iter: int = 500,
                 partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Fits the model; returns ``(abilities, effects)``.

    abilities: ``student_id``, ``ability``, ``marks``; effects: ``course_id``,
    ``effect`` (points above or below what the students' abilities predict),
    ``marks``.  ``marks`` needs ``student_id``, ``course_id`` and
    ``grade_centi``.  The loop stops when the residual norm falls below
    ``tol`` times the norm of the right-hand side; not reaching that in
    ``max_iter`` steps is an error.
    """
    g = (F.col("grade_centi") / F.lit(100)).alias("g")
    by_student = Window.partitionBy("student_id")
    # Marks with their student's count and mean, hash-partitioned and sorted
    # by student: every per-student step below runs without a shuffle.
    # Marks in force are dealt by student already; other marks are by the window.
    by_key = marks.select("student_id", "course_id", g)
    if partitions:
        by_key = by_key.repartition(partitions, "student_id")
    m = (by_key
         .withColumn("inv_n", F.lit(1.0) / F.count(F.lit(1)).over(by_student))
         .withColumn("gbar", F.avg("g").over(by_student))
         .persist())
    shared = materialize(shared_students(m), "shared-students")
    self_weight = shared.where(F.col("course_id") == F.col("other")).select("course_id", F.col("weight").alias("_self"))
    courses = (m.groupBy("course_id")
               .agg(F.count(F.lit(1)).alias("n_c"), F.sum(F.col("g") - F.col("gbar")).alias("b"))
               .join(self_weight, "course_id")
               .select("course_id", "n_c", "b",
                       (F.col("n_c") + 1 - F.col("_self")).alias("diag")))
    courses = materialize(courses, "course-system")

    def spread(vec: DataFrame) -> DataFrame:
        """(course_id, _t) with _t = sum over marks of the course of D_s / n_s,
        where D_s sums ``_v`` over the student's marks."""
        return shared.join(vec, "other").groupBy("course_id").agg(F.sum(F.col("weight") * F.col("_v")).alias("_t"))

    # x = 0, r = b, z = r / diag, p = z
    v = courses.select("course_id", "n_c", "diag", F.lit(0.0).alias("x"),
                       F.col("b").alias("r"), (F.col("b") / F.col("diag")).alias("p"))
    start = _sums(v, rr=F.col("r") * F.col("r"), rz=F.col("r") * F.col("r") / F.col("diag"))
    b_norm, rr, rz = start["rr"] ** 0.5, start["rr"], start["rz"]
    for _ in range(max_iter):
        if b_norm == 0.0 or rr ** 0.5 <= tol * b_norm:
            break
        t = spread(v.select(F.col("course_id").alias("other"), F.col("p").alias("_v")))
        w = (v.join(t, "course_id", "left")
             .withColumn("q", (F.col("n_c") + 1) * F.col("p") - F.coalesce("_t", F.lit(0.0)))
             .drop("_t"))
        w = materialize(w, "course-vectors")
        # One pass gives p.q and the moments from which the next residual's
        # norms follow: r' = r - alpha q.
        r, q, d = F.col("r"), F.col("q"), F.col("diag")
        mom = _sums(w, pq=F.col("p") * q, rr=r * r, rq=r * q, qq=q * q,
                    rzd=r * r / d, rqd=r * q / d, qqd=q * q / d)
        alpha = rz / mom["pq"]
        rr = max(mom["rr"] - 2 * alpha * mom["rq"] + alpha * alpha * mom["qq"], 0.0)
        rz_new = max(mom["rzd"] - 2 * alpha * mom["rqd"] + alpha * alpha * mom["qqd"], 0.0)
        beta = rz_new / rz if rz else 0.0
        rz = rz_new
        v = w.select("course_id", "n_c", "diag",
                     (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"),
                     (r - F.lit(alpha) * q).alias("r"),
                     ((r - F.lit(alpha) * q) / d + F.lit(beta) * F.col("p")).alias("p"))

    if rr ** 0.5 > tol * b_norm:
        m.unpersist()
        raise RuntimeError(f"no solution after {max_iter} iterations: relative residual {rr ** 0.5 / b_norm:.2e}, wanted {tol:.0e}")

    effects = materialize(v.select("course_id", F.col("x").alias("effect"),
                                   F.col("n_c").cast("long").alias("marks")), "course-effects")
    side = effects.select("course_id", F.col("effect").alias("_v"))
    abilities = (m.join(side, "course_id").groupBy("student_id")
                 .agg(F.first("gbar").alias("gbar"),
                      F.sum(F.col("_v") * F.col("inv_n")).alias("_a"),
                      F.count(F.lit(1)).alias("marks"))
                 .select("student_id", (F.col("gbar") - F.col("_a")).alias("ability"),
                         F.col("marks").cast("long").alias("marks")))
    result = materialize(abilities, "abilities")
    m.unpersist()
    return result, effects
