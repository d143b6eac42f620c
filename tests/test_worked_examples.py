"""Test jobs against hand-calculated results to catch logic errors shared by a job and its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_tables
from tests.helpers import assert_rows_equal
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected job's rows. Jobs run concurrently, as one tiny job leaves most cores idle."""

    def run_job(job, input_dir):
        tables, _ = EXAMPLES[job]
        return job(
            spark,
            odd_tables.write(input_dir, dict.fromkeys(odd_tables.SCHEMAS, ()) | tables),
        ).collect()

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp("example"))
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_matches_hand_calculated_result(results, job):
    _, expected = EXAMPLES[job]
    assert_rows_equal(results[job].result(), expected)
