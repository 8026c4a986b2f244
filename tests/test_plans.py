"""Physical plans: no Cartesian products, no Python in the hot path, scans pruned."""

from __future__ import annotations

import pytest

from marketlift.plans.models import MODEL_TABLES, Models


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def m(spark, sf001):
    return Models.from_location(spark, sf001)


@pytest.mark.parametrize("table", [t for t in MODEL_TABLES if t not in ("int_date_spine", "dim_date")])
def test_model_plans_have_no_cartesian_or_python(m, table):
    plan = _plan(m.table(table))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (table, bad)


def test_scans_read_only_needed_columns(m):
    plan = _plan(m.int_product_key_resolution)
    # Key resolution reads the key columns of the point-of-sale table, nothing else.
    assert "ReadSchema: struct<product_key:string>" in plan


def test_lift_interval_join_is_an_equi_join(m):
    plan = _plan(m.fct_marketing_lift)
    assert "CartesianProduct" not in plan
    assert ("SortMergeJoin" in plan) or ("BroadcastHashJoin" in plan) or ("ShuffledHashJoin" in plan)


# Analyses that join a one-row aggregate to every row; that side is broadcast.
ONE_ROW_SIDE = {"retailer_reporting_gaps"}


def _analyses():
    import inspect

    from marketlift.plans import analysis

    for name, fn in inspect.getmembers(analysis, inspect.isfunction):
        if fn.__module__ != analysis.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters.values())
        if params and params[0].name == "m" and all(p.default is not inspect.Parameter.empty for p in params[1:]):
            yield name


@pytest.mark.parametrize("name", sorted(_analyses()))
def test_analysis_plans_have_no_cartesian_or_python(m, name):
    from marketlift.plans import analysis

    plan = _plan(getattr(analysis, name)(m))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)
    if name not in ONE_ROW_SIDE:
        assert "BroadcastNestedLoopJoin" not in plan, name


@pytest.mark.parametrize("name", ["fct_marketing_lift", "rpt_marketing_effectiveness"])
def test_nothing_is_joined_or_shuffled_after_sales_meet_campaigns(spark, sf001, name):
    """Sales and campaigns of a product multiply, so rows made of both only get written."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(Models.from_location(spark, sf001).table(name))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    last_join = plan[plan.index("Join"):].splitlines()[0]
    assert "week_start_date" in last_join and "product_id" in last_join, last_join
    assert "Exchange" not in plan[:plan.index("Join")]


def test_campaigns_spread_over_weeks_are_not_broadcast(spark, sf001):
    """Their size is known only after they are spread, and grows many times over."""
    plan = _plan(Models.from_location(spark, sf001).fct_marketing_lift)
    assert plan[:plan.index("Join")].split()[-1].endswith("SortMerge")


def test_merged_retailers_are_added_up_before_campaigns_repeat_them(spark, m):
    from marketlift.plans import reports

    none = spark.createDataFrame([], "retailer_id string, cluster_id string")
    plan = _plan(reports.lift_merged_retailers(m, none))
    after_join = plan[:plan.index("Join")]
    assert "Aggregate" not in after_join and "Exchange" not in after_join


def test_sales_counted_once_carry_only_the_columns_asked_for(m):
    from marketlift.plans import analysis

    assert set(analysis.pos_once(m, ["units_sold"]).columns) == {
        "pos_id", "retailer_id", "product_key_raw", "week_start_date", "product_id", "units_sold", "is_confirmed_promo_week"}
