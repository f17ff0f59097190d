"""Test every deterministic job against its accompanying reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logloom.crosscheck import get_expected_sql
from logloom.job_index import get_all_jobs
from logloom.operators.ordered import SLICE_ROWS_KEY
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "job", [job for job in get_all_jobs().values() if get_expected_sql(job)]
)
def test_job_matches_sql(spark, subtests, sample_data, crowded_data, empty_data, job):
    def check_dataset(data_dir):
        session = spark.newSession()
        if data_dir == crowded_data:
            session.conf.set(SLICE_ROWS_KEY, "7")
        assert_matches_sql(job, job(session, data_dir), data_dir)

    data_dirs = {"sample": sample_data, "crowded": crowded_data, "empty": empty_data}
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(check_dataset, path) for name, path in data_dirs.items()
        }
    for name, future in futures.items():
        with subtests.test(name):
            future.result()
