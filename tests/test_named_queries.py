"""Check that each named query with a reference SQL statement returns exactly the same result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotelytics.plans.catalog import named_queries
from quotelytics.plans.statements import has_statement
from quotelytics.sources.datasets import SCHEMAS
from tests.builders import write_tables
from tests.comparison import assert_matches_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
CASES = [
    *((name, "sample") for name in QUERIES_WITH_SQL),
    *((name, "awkward") for name in QUERIES_WITH_SQL),
    *((name, "empty") for name in QUERIES),
]


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir, tmp_path_factory):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def check_query(name: str, tables: str) -> None:
        result_df = QUERIES[name](spark, data_dirs[tables])
        if tables == "empty" and name not in QUERIES_WITH_SQL:
            assert result_df.collect() == []
        else:
            row_count = assert_matches_sql(result_df, name, data_dirs[tables])
            assert row_count > 0 or tables == "empty"

    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(check_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()
