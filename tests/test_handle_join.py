"""How captures meet their directives."""

from hoplens.plans import inputs


def test_captures_are_not_sorted_to_meet_their_directives(spark, sf001):
    plan = inputs.fdhs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [pd_id" in plan and "SortMergeJoin [pd_id" not in plan
