"""Check every query that has an exact SQL equivalent against DuckDB, on sample and adversarial data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tillbook.registry import QUERIES
from tillbook.sql_equivalents import load_sql_equivalents

SQL = load_sql_equivalents()

# Queries with approximate or open-ended output are tested separately.
QUERIES_WITHOUT_SQL = {
    "paying_users_approx",
    "settlement_delay_quantiles",
    "retry_recovery_scores",
    "payments_v2_build",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, hostile_dir):
    """Yield futures for the selected comparisons, run concurrently because each leaves most cores idle."""
    dataset_dirs = {"sample": data_dir / "sf0.01", "hostile": hostile_dir}

    def assert_matches_sql(name: str, dataset: str) -> None:
        expected = run_sql(SQL[name], dataset_dirs[dataset])
        assert expected.num_rows > 0
        assert_same_rows(
            QUERIES[name](spark.newSession(), dataset_dirs[dataset]), expected
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if getattr(item, "function", None) is test_query_matches_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(assert_matches_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def test_every_query_has_sql_equivalent_or_is_exempt():
    assert QUERIES.keys() - SQL.keys() == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("tables", ["sample", "hostile"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL])
def test_query_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()
