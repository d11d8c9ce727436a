"""Check that every job with a SQL definition returns exactly the same result as that SQL."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from readerpulse.catalog import JOBS
from readerpulse.definitions import has_definition
from tests.support.compare import assert_matches_definition

JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_definition(name)]
SOURCE_FIXTURES = ["sample_dir", "odd_dir", "empty_dir"]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit the selected cases to a thread pool, since one small job leaves most cores idle."""

    def check_job(name: str, data_dir: str) -> None:
        assert_matches_definition(JOBS[name](spark, data_dir), data_dir, name)

    selected_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["source"])
        for item in selected_items
    ]
    data_dirs = {source: request.getfixturevalue(source) for source in SOURCE_FIXTURES}
    pool = ThreadPoolExecutor(os.cpu_count())
    yield {
        (name, source): pool.submit(check_job, name, data_dirs[source])
        for name, source in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_DEFINITIONS]
)
def test_estimate_or_model_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
