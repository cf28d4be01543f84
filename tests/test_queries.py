"""Test each query against its reference SQL on typical data, edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from basketmine.queries import all_queries
from tests.comparison import assert_same_table, run_sql, get_reference_sql
from tests.odd_warehouse import write_warehouse

QUERIES = all_queries()
CASES = [
    (name, data)
    for data in ("ordinary", "odd", "empty")
    for name, query in QUERIES.items()
    if get_reference_sql(query) or data != "ordinary"
]


@pytest.fixture(scope="module")
def warehouses(data_root, odd_warehouse, tmp_path_factory):
    empty_warehouse = write_warehouse(tmp_path_factory.mktemp("empty"), {})
    return {
        "ordinary": f"{data_root}/sf0.001",
        "odd": odd_warehouse,
        "empty": empty_warehouse,
    }


@pytest.fixture(scope="module")
def results(request, spark, warehouses):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(name, data):
        return QUERIES[name](spark, warehouses[data]).toArrow()

    selected = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query(results, warehouses, name, data):
    result = results[name, data].result()
    reference_sql = get_reference_sql(QUERIES[name])
    if reference_sql:
        assert_same_table(result, run_sql(reference_sql, warehouses[data]))
        assert result.num_rows > 0 or data != "ordinary"
    else:
        assert (result.num_rows == 0) == (data == "empty")
