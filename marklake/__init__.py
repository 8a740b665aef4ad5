"""marklake: academic-records analytics on Spark.

Reports over marks, versioned course catalogs, course staff and student
programs, built from typed feeds or from raw exports of a wide-column
store.  Every function takes and returns DataFrames made of built-in Spark
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
