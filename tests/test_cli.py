"""The command line finds every job and nothing that is not one."""

import pytest

from marklake.__main__ import find_job, job_names


def test_job_names():
    names = set(job_names())
    for job in ["current_grades", "student_transcripts", "program_student_ranking_ceiling",
                "store_all_reports", "stream_semester_pass_rate", "report_cells",
                "course_adjusted_student_means", "all_reports"]:
        assert job in names
    for helper in ["default_store_root", "run_all_reports", "quarantine", "StoreRun", "Tables"]:
        assert helper not in names


def test_unknown_job_exits():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
