"""Test each catalog query against its reference SQL, or its expectations if it has no SQL."""

import pytest

from rimelake.plans.catalog import discover_queries, get_reference_sql
from rimelake.session import settings
from tests import expectations
from tests.support import assert_matches_sql

QUERIES = discover_queries()
WITHOUT_SQL = [
    name for name, query in QUERIES.items() if get_reference_sql(query) is None
]


def assert_query_result(spark, query_name, data_dir):
    query = QUERIES[query_name]
    if reference_sql := get_reference_sql(query):
        assert_matches_sql(query(spark, data_dir), data_dir, reference_sql)
    else:
        getattr(expectations, query_name)(query(spark, data_dir), data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_typical_tables(spark, name, small_lake, medium_lake):
    # Error bounds and accuracy checks need enough rows to be meaningful.
    assert_query_result(spark, name, medium_lake if name in WITHOUT_SQL else small_lake)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_tables_without_broadcasts(
    spark, name, awkward_lake, as_if_large
):
    assert_query_result(spark, name, awkward_lake)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, name, empty_lake):
    assert_query_result(spark, name, empty_lake)


@pytest.mark.parametrize(
    "name", ["network_temperature_series", "rain_days_for_requests"]
)
def test_query_without_ansi_mode(spark, name, awkward_lake):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_query_result(spark, name, awkward_lake)
