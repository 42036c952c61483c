"""Facts are numbered after the last shuffle, and keys stay unique over several loads."""

from starflow import jobs
from starflow.plans import warehouse


def test_no_shuffle_after_the_key(spark, tiny, monkeypatch):
    written = []
    store = warehouse.overwrite_partitions

    def seen(df, table):
        written.append(df._jdf.queryExecution().executedPlan().toString())
        store(df, table)

    monkeypatch.setattr(warehouse, "overwrite_partitions", seen)
    facts = jobs.continue_songplay_keys(spark, tiny)
    assert len(written) == 2
    for plan in written:
        above, _, below = plan.partition("monotonically_increasing_id")
        assert "Exchange" not in above and "REBALANCE" in below
    assert facts.select("songplayId").distinct().count() == facts.count() > 0
