"""Declared schemas of the input tables.

Inputs are read with these schemas rather than inferred, so a feed whose
layout drifts fails at the scan instead of deep inside a report.
"""

from pyspark.sql import types as T

MARK_KEY = ["year", "semester", "student_id", "course_id"]
CELL_KEY = ["row_key", "family", "qualifier"]

GRADE_RECORDS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("semester", T.StringType()),
    T.StructField("student_id", T.StringType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("grade_centi", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampType()),
])

CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

STUDENT_PROGRAMS = T.StructType([
    T.StructField("student_id", T.StringType()),
    T.StructField("program", T.StringType()),
])

COURSE_VERSIONS = T.StructType([
    T.StructField("course_id", T.StringType()),
    T.StructField("version_year", T.IntegerType()),
    T.StructField("course_name", T.StringType()),
])

COURSE_STAFF = T.StructType([
    T.StructField("course_id", T.StringType()),
    T.StructField("version_year", T.IntegerType()),
    T.StructField("slot", T.StringType()),
    T.StructField("instructor", T.StringType()),
])

ACADEMIC_TERMS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("semester", T.StringType()),
    T.StructField("ends_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "academic_terms": ACADEMIC_TERMS,
    "grade_records": GRADE_RECORDS,
    "grade_cells": CELLS,
    "student_programs": STUDENT_PROGRAMS,
    "student_cells": CELLS,
    "course_versions": COURSE_VERSIONS,
    "course_staff": COURSE_STAFF,
    "course_cells": CELLS,
}

# Cell tables as stored by the report jobs carry no version time.
REPORT_CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
])
