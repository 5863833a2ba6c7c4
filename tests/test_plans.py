"""Shapes of physical plans: one window per feature family, no Python on the JVM paths."""

import re

from tracksight.plans import panel, traffic

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def outside_subqueries(plan: str) -> str:
    """The plan lines that are not part of a scalar subquery."""
    return "\n".join(line for line in plan.split("\n") if not line.lstrip().startswith(":"))


def test_event_features_use_one_window_and_no_python(spark, sf001):
    plan = physical(traffic.event_features_job(spark, sf001))
    assert len(re.findall(r"\bWindow \[", plan)) == 1
    assert not any(node in plan for node in PYTHON_NODES)
    # partial counts by (route, bucket, user) for the distinct count, then by
    # (route, bucket), then one exchange by route for the whole window
    assert outside_subqueries(plan).count("Exchange hashpartitioning") == 3


def test_labels_shuffle_the_panel_once_by_account(spark, sf001):
    # one exchange collapses exact copies (keyed by every column, combined
    # map-side), one brings each account's distinct rows together
    plan = outside_subqueries(physical(panel.churn_labels_job(spark, sf001)))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^,]+),", plan)
    assert len(exchanges) == 2 and exchanges.count(exchanges[0]) == 2
    assert len(re.findall(r"\bWindow \[", plan)) == 2
