"""Check that every job expressible in SQL returns the same result as its reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from sessioncast.cli import discover_jobs
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_sql, settings

NON_DEFAULT_SPARK_SETTINGS = {
    **CLUSTER_LIKE_SETTINGS,
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def get_reference_sql(job):
    """Return the job's ``<JOB>_SQL`` constant from ``<module>_sql``, or None if it is not defined."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), f"{job.__name__.upper()}_SQL", None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [
    pytest.param(job, id=name)
    for name, job in discover_jobs().items()
    if get_reference_sql(job)
]


def test_all_reference_queries_are_covered():
    modules = {f"{job.__module__}_sql" for job in discover_jobs().values()}
    constants = [
        name
        for module in filter(find_spec, modules)
        for name in dir(import_module(module))
    ]
    assert len(JOBS_WITH_SQL) == sum(name.endswith("_SQL") for name in constants) > 40


@pytest.fixture(scope="module", params=["small_sample", "awkward", "unusable"])
def comparisons(request, spark):
    """Compare the selected jobs with their SQL on one dataset, concurrently since each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare_with_sql(job):
        assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)

    with settings(
        spark, NON_DEFAULT_SPARK_SETTINGS if request.param == "awkward" else {}
    ), ThreadPoolExecutor(5) as pool:
        selected_jobs = [
            params["job"]
            for params in selected_params
            if params["comparisons"] == request.param
        ]
        return {job: pool.submit(compare_with_sql, job) for job in selected_jobs}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
