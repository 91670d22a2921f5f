"""Tests that each built-in query with reference SQL returns the same columns, types and rows as that SQL in DuckDB."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import martforge.queries
from tests.hostile_tables import generate_adversarial_tables
from tests.shop_tables import write_tables
from tests.support import assert_matches_sql


def _collect_queries_with_sql() -> dict:
    queries_by_name = {}
    for module in pkgutil.iter_modules(
        martforge.queries.__path__, "martforge.queries."
    ):
        if module.name.endswith("_sql"):
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                if name.isupper() and callable(
                    getattr(query_module, name.lower(), None)
                ):
                    queries_by_name[name.lower()] = (
                        getattr(query_module, name.lower()),
                        sql,
                    )
    return queries_by_name


QUERIES_WITH_SQL = _collect_queries_with_sql()


@pytest.fixture(scope="module", params=["sample", "hostile"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_tables(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_tables()
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently in separate Spark sessions and yield their futures by query name."""

    def compare_with_sql(name: str) -> None:
        query, sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark.newSession(), data_dir), sql, data_dir)

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(compare_with_sql, name)
            for name in QUERIES_WITH_SQL
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
