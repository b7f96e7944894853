"""Tests that each job with a reference SQL query returns exactly that query's result."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from medley.operators.ranking import SLICE_ROWS_SETTING
from medley.plans import JOBS, sql
from tests.comparison import assert_same_table, run_sql

JOBS_WITHOUT_SQL = sorted(set(JOBS) - set(sql.names()))


def run_selected_jobs(request, spark, data_dir) -> dict[str, Future]:
    """Run the jobs for a class's selected tests concurrently, since each mostly waits on Spark."""

    def run_job(job):
        return JOBS[job](spark, data_dir).toArrow()

    tests = [test for test in request.session.items if test.cls is request.cls]
    jobs = [test.callspec.params["job"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, sample_dir):
        return run_selected_jobs(request, spark, sample_dir)

    @pytest.mark.parametrize("job", sql.names())
    def test_matches_reference_sql(self, results, sample_dir, job):
        assert_same_table(
            results[job].result(), run_sql(sample_dir, sql.get_statement(job))
        )


class TestMessyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, messy_dir):
        """Run the jobs with the plans used at scale, in a time zone with a fractional offset."""
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set(SLICE_ROWS_SETTING, "100")
        return run_selected_jobs(request, session, messy_dir)

    @pytest.mark.parametrize("job", sql.names())
    def test_matches_reference_sql(self, results, messy_dir, job):
        expected = run_sql(messy_dir, sql.get_statement(job))
        assert expected.num_rows > 0
        assert_same_table(results[job].result(), expected)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, empty_dir):
        return run_selected_jobs(request, spark, empty_dir)

    @pytest.mark.parametrize("job", sql.names())
    def test_matches_reference_sql(self, results, empty_dir, job):
        assert_same_table(
            results[job].result(), run_sql(empty_dir, sql.get_statement(job))
        )

    @pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
    def test_jobs_without_sql_return_no_rows_or_zero_counts(self, results, job):
        count_col = {
            "continue_run": "snapshot_rows",
            "estimate_unlaunched_blend": "views",
        }.get(job)
        assert all(
            count_col and row[count_col] == 0
            for row in results[job].result().to_pylist()
        )
