"""Test jobs on sample, edge-case and empty tables, using DuckDB reference queries where available."""

import pytest

from snapgrid import crosscheck
from snapgrid.catalog import JOBS
from tests.compare import assert_matches_sql, get_physical_plan
from tests.running import LARGE_SCALE_CONFIG, in_background

REFERENCE_QUERIES = crosscheck.load_sql_statements(*crosscheck.PACKAGES)

# Even on empty input, summary jobs return one row and the header job lists its fixed columns.
EMPTY_INPUT_ROW_COUNTS = {"period_label": 1, "export_row_count": 1, "report_header": 7}


def outcomes(spark, data_dir, job_names, config=None):
    def run_job(session, name):
        result_df = JOBS[name](session, str(data_dir))
        return get_physical_plan(result_df), result_df.toArrow()

    with in_background(spark, job_names, run_job, config) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_sample(spark, data_root):
    yield from outcomes(spark, data_root / "sf0.001", REFERENCE_QUERIES)


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_dir):
    strict_config = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.crossJoin.enabled": False,
    }
    yield from outcomes(spark, awkward_dir, JOBS, LARGE_SCALE_CONFIG | strict_config)


@pytest.fixture(scope="module")
def on_empty(spark, empty_dir):
    yield from outcomes(spark, empty_dir, JOBS)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_sql_on_sample_tables(on_sample, data_root, name):
    _, actual = on_sample[name].result()
    assert_matches_sql(actual, REFERENCE_QUERIES[name], data_root / "sf0.001")


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_sql_on_edge_case_tables_with_salted_keys(
    on_awkward, awkward_dir, name
):
    _, actual = on_awkward[name].result()
    assert_matches_sql(actual, REFERENCE_QUERIES[name], awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_has_no_cross_join_or_non_vectorized_udf(on_awkward, name):
    plan, _ = on_awkward[name].result()
    assert "Physical Plan" in plan
    assert not [
        op for op in ("Cartesian", "NestedLoop", "BatchEvalPython") if op in plan
    ]


@pytest.mark.parametrize("name", JOBS)
def test_job_accepts_empty_tables(on_empty, name):
    _, actual = on_empty[name].result()
    assert actual.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
