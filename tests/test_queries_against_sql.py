"""Check that every query with a SQL spec matches the result of running that spec in DuckDB."""

import pytest

from assayline.operators.skew import HOT_GROUP_ROWS
from assayline.plans.silver.gate import PreconditionError
from assayline.queries import discover_queries
from assayline.sql_specs import list_spec_names
from tests.support import assert_matches_spec, session_settings

QUERIES = discover_queries()
QUERIES_WITH_SQL_SPEC = sorted(QUERIES.keys() & list_spec_names())

# Force large-cluster plans (skewed groups split, auto-broadcast disabled) and use a time zone far from UTC.
LARGE_SCALE_CONF = {
    HOT_GROUP_ROWS: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/Caracas",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_spec_on_shared_tables(spark, data_dir, name):
    assert_matches_spec(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_spec_on_edge_case_tables(spark, awkward_dir, name):
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_matches_spec(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name == "silver_production_load":
        with pytest.raises(PreconditionError):
            QUERIES[name](spark, empty_dir)
    elif name in QUERIES_WITH_SQL_SPEC:
        assert_matches_spec(QUERIES[name](spark, empty_dir), name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
