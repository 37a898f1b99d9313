"""Compare each catalog query with its DuckDB reference on regular, edge-case and empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from hirelake.plans.catalog import QUERIES
from hirelake.plans.sql import list_statement_names
from tests import made_up
from tests.support import assert_tables_equal, run_reference_query


@pytest.fixture(scope="module")
def settings(spark, strained_spark, odd_folder, tmp_path_factory):
    return {
        "regular": (spark, f"{os.environ.get('TEST_DATA_DIR')}/sf0.001"),
        "odd": (strained_spark, odd_folder),
        "empty": (spark, made_up.write_tables(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Yield a future per selected case. These small queries mostly wait, so run them in parallel."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name, tables):
        return QUERIES[name](*settings[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["regular", "odd", "empty"])
def test_query_matches_reference(name, tables, results, settings, request):
    if tables == "regular":
        request.getfixturevalue("data_dir")
    result = results[name, tables].result()
    if name in list_statement_names():
        assert_tables_equal(
            result, run_reference_query(settings[tables][1], f"SELECT * FROM {name}")
        )
    elif tables == "regular":
        assert result.num_rows > 0
