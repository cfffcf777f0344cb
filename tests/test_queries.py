"""Tests that each catalog query with reference SQL returns the same rows as that SQL."""

import pytest

from tarmac.queries.catalog import all_queries, get_reference_sql
from tests.awkward_tables import write_edge_case_tables
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    query = QUERIES[name]
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables_in_non_default_time_zone(
    spark, configure, awkward_dir, name
):
    configure({"spark.sql.session.timeZone": "Pacific/Chatham"})
    query = QUERIES[name]
    assert_matches_sql(query(spark, awkward_dir), get_reference_sql(query), awkward_dir)
