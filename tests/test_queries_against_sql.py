"""Check each query with reference SQL: declared schema, same rows as DuckDB, equi-joins only."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward_data
from tests.helpers import row_multiset, declared_columns, connect_duckdb, final_plan
from tillbook.errors import MissingInputError
from tillbook.queries.catalog import all_queries, sql_for
from tillbook.storage.scratch import scratch_scope

WITH_SQL = [name for name in all_queries() if sql_for(name)]
QUERIES_REQUIRING_FILES = [
    "consolidate_input_folder",
    "load_input_folder",
    "load_refunds",
    "migration_check",
    "read_customer_files",
    "read_order_files",
    "run_direct_summary",
    "run_staged_summary",
]
CASES = [
    (dataset, name)
    for dataset in ("sample", "awkward", "empty")
    for name in WITH_SQL
    if dataset != "empty" or name not in QUERIES_REQUIRING_FILES
]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": str(
            awkward_data.write(tmp_path_factory.mktemp("data"), awkward_data.tables())
        ),
        "empty": str(awkward_data.write(tmp_path_factory.mktemp("data"), {})),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Run the selected cases concurrently, since query planning dominates on small datasets."""

    def run_query(dataset, name):
        with scratch_scope(spark):
            result_df = all_queries()[name](spark, folders[dataset])
            return result_df.dtypes, row_multiset(result_df), final_plan(result_df)

    test_items = (
        item
        for item in request.session.items
        if item.function is test_query_matches_sql
    )
    selected_cases = [item.callspec.params["case"] for item in test_items]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql(results, folders, case):
    dataset, name = case
    expected = connect_duckdb(folders[dataset]).execute(sql_for(name))
    dtypes, rows, plan = results[case].result()
    assert dtypes == declared_columns(name)
    assert list(dict(dtypes)) == [column[0] for column in expected.description]
    assert rows == row_multiset(expected.fetchall())
    assert rows or dataset == "empty"
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize("name", QUERIES_REQUIRING_FILES)
def test_file_jobs_raise_on_missing_input(spark, folders, name):
    with pytest.raises(MissingInputError):
        all_queries()[name](spark, folders["empty"])
