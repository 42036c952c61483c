"""One row per logged event, without work before the shuffle."""

from starflow.operators.analytics import unique_events


def test_copies_are_sought_after_the_shuffle_only(spark):
    rows = [(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (2, 1, "c")]
    unique = unique_events(spark.createDataFrame(rows, "sessionId long, itemInSession int, page string"))
    plan = unique._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, unique.collect())) == sorted(set(rows))
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]
