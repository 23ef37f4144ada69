"""Tests that each query with reference SQL returns the same rows as DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from growthcast.queries.catalog import get_all_queries
from tests.compare import assert_same_rows, run_sql

QUERIES = get_all_queries()
QUERIES_REQUIRING_ROWS = {
    "training_matrix",
    "training_matrix_custom_grid",
    "clean_training_matrix",
    "time_split",
    "train_only_cleaning",
}


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running(spark, data_dir, request):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_equals_its_sql"
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in dict.fromkeys(
                test.callspec.params["name"] for test in selected_tests
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_equals_its_sql(running, data_dir, empty_dir, name):
    expected = run_sql(get_reference_sql(name), data_dir)
    assert expected.num_rows > 0 or data_dir == empty_dir
    if data_dir == empty_dir and name in QUERIES_REQUIRING_ROWS:
        with pytest.raises(ValueError, match="usable"):
            running[name].result()
    else:
        assert_same_rows(running[name].result(), expected)
