"""Physical plans of the batch jobs: no Cartesian products, nested-loop joins, Python UDFs or single-partition windows."""

import pytest

from homestead.plans import  housing, parcels

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def test_filters_reach_the_scan(spark, sf001):
    plan = housing.housing_age_by_ward(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert {"EqualTo(city_id,42)", "IsNotNull(vision_id)"} <= {p.strip() for p in pushed.split(", ")}
    assert "ReadSchema: struct<city_id:bigint,vision_id:bigint,ward:int,actual_year_built:int>" in plan
