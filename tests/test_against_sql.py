"""Parity tests between Spark queries and their DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import write_landing_tables
from tidemark.plans import all_queries, sql
from tidemark.sources.inputs import SCHEMAS


@pytest.fixture(scope="module")
def folders(tmp_path_factory, data_dir, awkward):
    empty_dir = write_landing_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )
    return {"sample": str(data_dir / "sf0.01"), "awkward": awkward, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the queries for all selected tests in a thread pool, since a single query would leave most cores idle."""

    def run_query(tables: str, name: str):
        return all_queries()[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", all_queries())
def test_empty_input_returns_no_rows(runs, name, tables):
    assert runs[tables, name].result().num_rows == 0
