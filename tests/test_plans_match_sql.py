"""Check each plan's output against its DuckDB reference query, where one exists."""

import importlib

import pytest

from tests.comparing import assert_matches_sql
from tickertone.cli import PLAN_MODULES, discover_plans

ORDERED_PLANS = {
    "sort_new",
    "sort_top",
    "sort_comments",
    "sort_hot",
    "sort_relevance",
    "search_posts",
    "order_daily",
}


def collect_sql_test_cases() -> list:
    cases = []
    for module in PLAN_MODULES:
        sql_module = importlib.import_module(f"{module.__name__}_sql")
        for name, plan in discover_plans(module).items():
            if hasattr(sql_module, name.upper()):
                cases.append(
                    pytest.param(plan, getattr(sql_module, name.upper()), id=name)
                )
    return cases


@pytest.mark.parametrize(("plan", "sql"), collect_sql_test_cases())
def test_plan_matches_sql_on_edge_case_data(spark, awkward_dir, plan, sql):
    assert_matches_sql(
        plan(spark, awkward_dir), awkward_dir, sql, plan.__name__ in ORDERED_PLANS
    )
