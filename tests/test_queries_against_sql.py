"""Check that every query with a reference SQL statement matches the DuckDB result."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill.queries.catalog import QUERIES
from tests.support import assert_same_table, run_sql


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since each mostly waits when tables are small."""

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_table(
        results[name].result(), run_sql(data_dir, get_reference_sql(name))
    )
