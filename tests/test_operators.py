"""Operators checked against brute-force versions on inputs with awkward keys."""

import bisect
import random

from pyspark.sql import functions as F

from marklake.operators.lookups import ceiling_lookup
from marklake.operators.ranking import rank_in_group


def brute_ceiling(probes, cands):
    keys = sorted(cands, key=lambda k: k.encode("utf-8"))
    enc = [k.encode("utf-8") for k in keys]
    out = {}
    for p in probes:
        i = bisect.bisect_left(enc, p.encode("utf-8"))
        if i < len(keys):
            out[p] = cands[keys[i]]
    return out


def test_ceiling_lookup_matches_brute_force(spark):
    rng = random.Random(7)
    alphabet = ["0", "1", "9", "A", "a", "/", "é", "Ω", " "]
    def word():
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))
    cands = {word(): i for i in range(300)}
    probes = sorted({word() for _ in range(400)} | set(list(cands)[:50]) | {"", "￿"})
    cdf = spark.createDataFrame([(k, v) for k, v in cands.items()], "k string, v int")
    pdf = spark.createDataFrame([(p,) for p in probes], "p string")
    want = brute_ceiling(probes, cands)
    for levels in [(0,), (1, 0), (3, 1, 0), (6, 4, 2, 0)]:
        got = ceiling_lookup(pdf, F.col("p"), cdf, F.col("k"), ["v"], levels)
        assert {r["_k"]: r["v"] for r in got.collect()} == want, levels


def test_split_ranking_equals_plain_row_number(spark):
    rng = random.Random(3)
    # Made-up groups with many exact ties; ids share prefixes of every length.
    rows = [(rng.choice(["P", "Q", "R"]), rng.choice([2020, 2021]),
             f"{rng.randrange(10 ** 6):010d}" if i % 3 else f"{i:010d}",
             rng.choice([5.0, 10.0, 10.0, 10.0, 12.5, 7.25, rng.random() * 20]))
            for i in range(3000)]
    df = (spark.createDataFrame(rows, "program string, year int, student_id string, avg_grade double")
          .dropDuplicates(["program", "year", "student_id"]))
    keys = ["program", "year"]
    plain = rank_in_group(df, keys, "avg_grade", "student_id", tie_prefix=None)
    for prefix in (1, 6, 10):
        split = rank_in_group(df, keys, "avg_grade", "student_id", tie_prefix=prefix)
        assert sorted(plain.collect()) == sorted(split.collect()), prefix
        top = rank_in_group(df, keys, "avg_grade", "student_id", tie_prefix=prefix, limit=10)
        assert sorted(top.collect()) == sorted(plain.where("position < 10").collect()), prefix
    sizes = {tuple(r[:2]): r[2] for r in df.groupBy(*keys).count().collect()}
    for (p, y), n in sizes.items():
        positions = sorted(r.position for r in plain.where((F.col("program") == p) & (F.col("year") == y)).collect())
        assert positions == list(range(n))


def test_packed_time_int_orders_and_round_trips(spark):
    import datetime as dt
    from marklake.functions.expressions import pack_time_int, unpack_int, unpack_time
    times = [dt.datetime(1900, 1, 1), dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
             dt.datetime(1970, 1, 1), dt.datetime(2020, 1, 1, 0, 0, 0, 1), dt.datetime(9999, 12, 31)]
    values = [-2 ** 31, -1, 0, 999, 1000, 2 ** 31 - 1]
    rows = [(t, v) for t in times for v in values]
    df = spark.createDataFrame(rows, "t timestamp, v int").withColumn("p", pack_time_int("t", "v"))
    got = df.select("t", "v", unpack_time("p").alias("t2"), unpack_int("p").alias("v2")).collect()
    assert all(r.t == r.t2 and r.v == r.v2 for r in got)
    ordered = [(r.t, r.v) for r in df.orderBy("p").collect()]
    assert ordered == sorted(rows)


def test_catalog_tables_give_same_report(spark, small_dir):
    from marklake.plans import jobs
    from marklake.sources.tables import scan_table
    for name in ["grade_records", "course_versions"]:
        scan_table(spark, small_dir, name).createOrReplaceTempView(name)
    from_catalog = jobs.student_transcripts(spark, "catalog:")
    from_files = jobs.student_transcripts(spark, small_dir)
    assert sorted(from_catalog.collect()) == sorted(from_files.collect())
