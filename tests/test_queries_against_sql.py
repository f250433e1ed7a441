"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import importlib
import pkgutil

import pytest

import foldwise.queries
from tests.helpers import assert_same_rows, executed_plans, run_sql


def _discover_query_sql_pairs():
    for module_info in pkgutil.iter_modules(foldwise.queries.__path__):
        members = vars(importlib.import_module(f"foldwise.queries.{module_info.name}"))
        for name, query in members.items():
            if callable(query) and f"{name.upper()}_SQL" in members:
                yield pytest.param(query, members[f"{name.upper()}_SQL"], id=name)


def _assert_query_matches_sql(spark, folder, query, statement):
    with executed_plans(spark) as plans:
        result = query(spark, folder).toArrow()
    assert_same_rows(result, run_sql(folder, statement))
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in "".join(plans)


@pytest.mark.parametrize(("query", "statement"), list(_discover_query_sql_pairs()))
def test_matches_sql_on_sample_tables(spark, folder, query, statement):
    _assert_query_matches_sql(spark, folder, query, statement)


@pytest.mark.parametrize(("query", "statement"), list(_discover_query_sql_pairs()))
def test_matches_sql_on_edge_cases_without_broadcast(
    spark, odd_folder, no_broadcast, query, statement
):
    _assert_query_matches_sql(spark, odd_folder, query, statement)
