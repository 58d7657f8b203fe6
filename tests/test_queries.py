"""Test each registered query against its SQL spec."""

import pytest

from clickloom.queries import QUERIES
from clickloom.specs import has_sql_spec, sql_spec
from tests.support import assert_same_rows, get_executed_plan, write_inputs

QUERIES_WITH_SQL_SPEC = [name for name in QUERIES if has_sql_spec(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_sql_spec(name, spark, small_dir):
    result_df = QUERIES[name](spark, small_dir)
    assert_same_rows(result_df.toArrow(), sql_spec(name), small_dir)
    plan = get_executed_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_handles_edge_cases_and_hot_keys_without_broadcasts(
    name, cramped, awkward_dir
):
    rows = QUERIES[name](cramped, awkward_dir).toArrow()
    assert rows.num_rows
    assert_same_rows(rows, sql_spec(name), awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_inputs(name, spark, tmp_path):
    rows = QUERIES[name](spark, write_inputs(tmp_path)).collect()
    if name == "olap_column_widths":
        assert [(row.filled, row.over_limit, row.max_bytes) for row in rows] == [
            (0, 0, None)
        ] * 15
    elif name == "warehouse_upkeep_job":
        assert [row[1:] for row in rows] == [(0, None, None, 0, 0)] * 4
    else:
        assert rows == []
