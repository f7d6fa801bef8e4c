"""Tests that each job matches its reference SQL, where one exists, and handles edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward_data
from tests.building import write_data_folder
from tests.comparing import assert_matches_sql
from undertone.plans import sql
from undertone.plans.catalog import JOBS


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    return {
        "sample": data_dir,
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), **awkward_data.tables(seed=7)
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders, many_partitions):
    """Run the selected tests' jobs concurrently, since one small job leaves most cores idle."""

    def run_job(name: str, data: str):
        return JOBS[name](spark, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_result_matches_reference_sql(runs, folders, name, data):
    assert_matches_sql(
        runs[name, data].result(), sql.load_statement(name), folders[data]
    )


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(sql.names())))
@pytest.mark.parametrize("data", ["awkward"])
def test_jobs_without_reference_sql_succeed(runs, name, data):
    assert runs[name, data].exception() is None


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["empty"])
def test_jobs_handle_empty_input(runs, name, data):
    assert runs[name, data].result().num_rows == (
        4 if name == "scoring_rule_effects" else 0
    )
