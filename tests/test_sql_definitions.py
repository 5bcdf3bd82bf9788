"""Tests that every job with a SQL definition returns the same result as that query."""

import importlib

import pytest

from rainledger.cli import PLAN_MODULES
from tests.comparing import assert_matches_sql


def iter_plans_with_sql():
    """Yield (plan, sql) test parameters, matching jobs to SQL constants by uppercased name."""
    for module in PLAN_MODULES:
        for name, sql in vars(
            importlib.import_module(f"{module.__name__}_sql")
        ).items():
            plan = getattr(module, name.lower(), None)
            if name.isupper() and getattr(plan, "__module__", None) == module.__name__:
                yield pytest.param(plan, sql, id=name.lower())


parametrize_plans = pytest.mark.parametrize("plan, sql", list(iter_plans_with_sql()))


@parametrize_plans
def test_matches_sql_on_sample_tables(spark, sample_dir, plan, sql):
    assert_matches_sql(plan(spark, sample_dir), sql, sample_dir)


@parametrize_plans
def test_matches_sql_on_edge_case_tables_without_broadcast(
    spark, configure, odd_dir, plan, sql
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(plan(spark, odd_dir), sql, odd_dir)


@parametrize_plans
def test_matches_sql_on_empty_tables(spark, empty_dir, plan, sql):
    assert_matches_sql(plan(spark, empty_dir), sql, empty_dir)
