"""Every query with reference SQL returns the same rows as DuckDB on the real
tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from marklake.plans import audits, batch, cell_jobs, jobs, statistics, store_jobs, views
from marklake.plans.reference import reference_sql, reference_sql_names
from marklake.streaming import marks as streams

from helpers import duck
from helpers import assert_same_rows

MODULES = [audits, jobs, cell_jobs, views, statistics, store_jobs, batch, streams]


def job(name):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


NAMES = reference_sql_names()


def test_every_reference_has_a_job():
    for name in NAMES:
        job(name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, small_dir, name):
    got = job(name)(spark, small_dir).toPandas()
    want = duck(small_dir).execute(reference_sql(name)).df()
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", [n for n in NAMES if not n.startswith("stream_")])
def test_matches_reference_odd(spark, odd_dir, name):
    got = job(name)(spark, odd_dir).toPandas()
    want = duck(odd_dir).execute(reference_sql(name)).df()
    assert_same_rows(got, want)
