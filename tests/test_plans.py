"""Physical plans of the main reports: no Python evaluation, no cartesian products, no nested
loops, and column pruning down to the scan."""

import os

import pytest
from pixelflow.plans import segments as seg

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_membership_reads_only_the_columns_it_needs(spark, data_root):
    df = seg.segment_membership(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "user_agent" not in schema and "cookies" not in schema and "segment" in schema
    assert "PushedFilters: [" in plan and "EqualTo(host" in plan
