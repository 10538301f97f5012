"""Check that every job with equivalent SQL returns the same rows as that query in DuckDB.

Jobs run on sample, empty and edge-case datasets. The edge-case runs use large-data query plans
and a session time zone that observes daylight saving time.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbflow.catalog import discover_jobs, get_equivalent_sql
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    configured,
    get_physical_plan,
    sample_folder,
    write_tables,
)

JOBS = {name: job for name, job in discover_jobs().items() if get_equivalent_sql(job)}
SETTINGS = {
    "sample": {},
    "empty": {},
    "awkward": {**LARGE_DATA_SETTINGS, "spark.sql.session.timeZone": "Europe/Berlin"},
}


def compare(spark, job, folder):
    result_df = job(spark, folder)
    plan = get_physical_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert_matches_sql(result_df, get_equivalent_sql(job), folder)


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark, tmp_path_factory):
    """Map each selected job to the future for its SQL comparison.

    Jobs this small spend most of their time waiting, so they run concurrently.
    """
    folder = sample_folder("sf0.001")
    if request.param != "sample":
        tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
        folder = write_tables(
            tmp_path_factory.mktemp(request.param) / "tables", **tables
        )
    items = request.session.items
    cases = (item.callspec.params for item in items if item.module is request.module)
    selected_jobs = [
        case["job"] for case in cases if case["comparisons"] == request.param
    ]
    with configured(spark, SETTINGS[request.param]), ThreadPoolExecutor(8) as pool:
        return {job: pool.submit(compare, spark, job, folder) for job in selected_jobs}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_matches_equivalent_sql(comparisons, job):
    comparisons[job].result()
