"""Compare every query that has an exact result with its brute-force reference SQL."""

import pytest

from atrium.queries import sql
from atrium.queries.catalogue import get_query_registry
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("query", sql.list_sql_queries())
def test_query_matches_reference_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_sql(get_query_registry()[query](spark, odd_dir), query, odd_dir)
