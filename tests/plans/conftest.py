import inspect
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from sessioncast.models.sizes import COMPACT

# The searches are tested at full length on their own, so the jobs that contain one can do with fewer trials.
FAST_TUNING_SIZES = replace(COMPACT, boosting_trials=6, trials_per_family=3)


@pytest.fixture(scope="session")
def model_runs(request, spark, model_sample, tmp_path_factory):
    """Run the jobs of the selected accuracy tests, several at a time since each leaves most cores idle."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "model_runs" in item.fixturenames
    ]
    folders = {job: tmp_path_factory.mktemp(job.__name__) for job in jobs}

    def run(job):
        is_search = job.__name__.startswith("tune_")
        offered = {
            "output_dir": str(folders[job]),
            "sizes": COMPACT if is_search else FAST_TUNING_SIZES,
        }
        taken = {
            name: value
            for name, value in offered.items()
            if name in inspect.signature(job).parameters
        }
        return job(spark, model_sample, **taken).toPandas()

    # The longest jobs are tested last, and started first.
    with ThreadPoolExecutor(4) as pool:
        return {
            job: (pool.submit(run, job), folder)
            for job, folder in reversed(folders.items())
        }


@pytest.fixture
def result(model_runs, job):
    """What the test's job returns for the model sample, as a pandas table."""
    return model_runs[job][0].result()


@pytest.fixture
def output(model_runs, job):
    """The folder that the test's job has written to."""
    return model_runs[job][1]
