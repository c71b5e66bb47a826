"""Test that every registered query with a reference SQL statement returns exactly the same rows as that SQL."""

from __future__ import annotations

import pytest

from saldo.catalog import get_registered_queries
from saldo.plain_sql import PACKAGE_DIR, load_sql
from tests.support import assert_matches_sql, get_sample_folder, started_side_by_side

SQL_QUERY_NAMES = {path.stem for path in PACKAGE_DIR.rglob("*.sql")}
QUERIES = {
    name: query
    for name, query in get_registered_queries().items()
    if name in SQL_QUERY_NAMES
}


@pytest.fixture(scope="module")
def comparisons(request, spark, shuffling_spark, odd_books):
    def compare(books: str, name: str) -> None:
        if books == "sample":
            session = spark
            folder = get_sample_folder("sf0.001")
        else:
            session, folder = shuffling_spark, odd_books
        assert_matches_sql(QUERIES[name](session, folder), load_sql(name), folder)

    with started_side_by_side(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("books", ["sample", "odd_without_broadcasts"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, comparisons, books, name):
    comparisons[request.node.name].result()
