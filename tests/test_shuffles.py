"""Plans that shuffle, sort or join large tables no more often than they need to."""

import pytest

from marklake.operators import risk
from marklake.operators.aggregates import member_totals
from marklake.operators.current import corrected_marks, marks_in_force
from marklake.plans import audits, batch, cell_jobs, reports, statistics
from marklake.session import materialize
from marklake.sources.cells import latest_cells
from marklake.sources.store import TableStore
from marklake.sources.tables import scan_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sums_per_student_need_no_shuffle_of_their_own(spark, small_dir):
    marks = marks_in_force(scan_table(spark, small_dir, "grade_records"))
    assert plan(member_totals(marks, ["year", "semester", "student_id"])).count("Exchange ") == 1


def test_risk_model_trains_on_stored_features(spark, small_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(risk, "fit_and_score", lambda features, year: seen.append(features) or features)
    statistics.pass_risk_model(spark, small_dir)
    assert "Join" not in plan(seen[0]) and seen[0].count() > 0


def test_cells_are_sorted_once(spark, small_dir):
    assert plan(latest_cells(scan_table(spark, small_dir, "grade_cells"))).count("Sort [") == 1


def test_marks_in_force_are_sorted_once_and_fill_no_hash_table(spark, small_dir):
    text = plan(marks_in_force(scan_table(spark, small_dir, "grade_records")))
    assert text.count("Sort [") == 1 and "HashAggregate" not in text


def test_corrected_marks_are_shuffled_and_sorted_once(spark, small_dir):
    text = plan(corrected_marks(scan_table(spark, small_dir, "grade_records")))
    assert text.count("Exchange ") == text.count("Sort [") == 1 and "HashAggregate" not in text


@pytest.fixture
def reads(monkeypatch):
    """Counts the tables written and results returned that read a given input or stored table."""
    tables = []

    def write(df, label):
        tables.append(df)
        return materialize(df, label)

    for module in (audits, batch, cell_jobs, reports):
        monkeypatch.setattr(module, "materialize", write)
    return lambda name, *results: sum(any(f"/{name}" in file for file in df.inputFiles()) for df in [*tables, *results])


def test_restatements_read_the_feed_once_for_both_runs(spark, small_dir, reads):
    result = audits.report_restatements(spark, small_dir)
    assert reads("grade_records.parquet", result) == 1


def test_reports_share_the_totals_of_the_marks(spark, small_dir, reads):
    results = cell_jobs.typed_reports(spark, small_dir).values()
    # Transcripts, totals per student and term, totals per course and year.
    assert reads("marks-in-force-", *results) == 3


def test_rerun_shares_the_totals_of_the_marks(spark, small_dir, reads, monkeypatch):
    stored, write = [], TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, name, df, *more: stored.append(df) or write(self, name, df, *more))
    batch.rerun_all_reports(spark, small_dir)
    # Three reads in each of the two runs; the reports of the second are written before they are merged.
    assert reads("marks-", *stored) == 6
    assert reads("course_cells.parquet", *stored) == 2  # course versions, staff
    assert reads("student_cells.parquet", *stored) == 1


def test_semester_rates_group_stored_totals_once(spark, small_dir):
    terms = materialize(reports.student_terms(marks_in_force(scan_table(spark, small_dir, "grade_records"))), "student-terms")
    assert plan(reports.semester_pass_rate(terms, summed=True)).count("Exchange ") == 1
