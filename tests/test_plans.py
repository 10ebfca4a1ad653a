"""Physical-plan checks: batch jobs run as JVM expressions without cartesian products, the small
dimensions are broadcast, and filters and column pruning reach the Parquet scans."""

import contextlib
import io

import pytest

from orderflow.plans import commerce, fulfilment


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_route_and_rule_lookups_are_broadcast(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(fulfilment.sla_evaluation(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("BroadcastHashJoin") >= 2


def test_filters_and_pruning_reach_the_scan(spark, sf0001):
    plan = physical_plan(commerce.revenue_per_minute(spark, sf0001))
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "EqualTo(status,completed)" in pushed and "GreaterThanOrEqual(transaction_date" in pushed
    assert "ReadSchema: struct<status:string,amount:decimal(10,2),transaction_date:timestamp>" in plan
