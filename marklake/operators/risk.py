"""Pass-risk model: predicts whether a mark will pass from what was known before its term.

Features of a mark of student s in course c in term t use only terms
strictly before t, so a model trained on earlier years can score later ones
without leaking the outcome:

* the student's earlier mark count, exact mean and share of passed marks;
* the course's earlier pass rate and mark count;
* whether the course has a named catalog version in force, and the
  student's program (one-hot, unknown as its own level).

Running totals are taken per student and per course over term-level
aggregates (a few dozen rows per key), then joined back to the marks.  The
classifier is Spark ML's logistic regression, trained where it is
distributed; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marklake.functions.expressions import PASS_MARK

NUMERIC_FEATURES = ["s_prev_marks", "s_prev_mean", "s_prev_pass_share", "s_has_history",
                    "c_prev_marks", "c_prev_rate", "c_has_history", "course_known"]


def _term() -> F.Column:
    return F.col("year") * 10 + F.col("semester").try_cast("int")


def _earlier(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """Running totals over strictly earlier terms of ``key``."""
    per_term = (df.groupBy(key, "term")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("grade_centi").alias("total"),
                     F.count_if(F.col("grade_centi") >= PASS_MARK).alias("passes")))
    before = (Window.partitionBy(key).orderBy("term")
              .rowsBetween(Window.unboundedPreceding, -1))
    return per_term.select(
        key, "term",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{prefix}_n"),
        F.sum("total").over(before).alias(f"{prefix}_total"),
        F.sum("passes").over(before).alias(f"{prefix}_passes"))


def mark_features(marks: DataFrame, programs: DataFrame, course_known: DataFrame) -> DataFrame:
    """Marks with leak-free features and the ``label`` (1.0 when passed).

    ``programs``: student_id, program.  ``course_known``: course_id, year of
    marks whose course has a named version in force.
    """
    base = marks.withColumn("term", _term())
    s = _earlier(base, "student_id", "s")
    c = _earlier(base, "course_id", "c")
    known = course_known.select("course_id", "year").distinct().withColumn("_known", F.lit(1.0))
    out = (base.join(s, ["student_id", "term"]).join(c, ["course_id", "term"])
           .join(programs.select("student_id", "program"), "student_id", "left")
           .join(known, ["course_id", "year"], "left"))
    return out.select(
        "year", "semester", "student_id", "course_id", "grade_centi",
        F.coalesce("program", F.lit("(none)")).alias("program"),
        F.col("s_n").cast("double").alias("s_prev_marks"),
        F.coalesce(F.col("s_total") / (F.col("s_n") * 100), F.lit(0.0)).alias("s_prev_mean"),
        F.coalesce(F.col("s_passes") / F.col("s_n"), F.lit(0.0)).alias("s_prev_pass_share"),
        (F.col("s_n") > 0).cast("double").alias("s_has_history"),
        F.col("c_n").cast("double").alias("c_prev_marks"),
        F.coalesce(F.col("c_passes") / F.col("c_n"), F.lit(0.0)).alias("c_prev_rate"),
        (F.col("c_n") > 0).cast("double").alias("c_has_history"),
        F.coalesce("_known", F.lit(0.0)).alias("course_known"),
        (F.col("grade_centi") >= PASS_MARK).cast("double").alias("label"))


def fit_and_score(features: DataFrame, first_scored_year: int) -> DataFrame:
    """Trains on marks before ``first_scored_year`` and scores the rest.

    Returns the scored marks with ``pass_probability`` and ``predicted_pass``
    next to the actual ``passed``.
    """
    train = features.where(F.col("year") < first_scored_year)
    test = features.where(F.col("year") >= first_scored_year)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="program", outputCol="program_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["program_ix"], outputCols=["program_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "program_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-3),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    prob = vector_to_array("probability")[1]
    return scored.select("year", "semester", "student_id", "course_id", "grade_centi",
                         (F.col("label") == 1.0).alias("passed"),
                         prob.alias("pass_probability"),
                         (prob >= 0.5).alias("predicted_pass"))
