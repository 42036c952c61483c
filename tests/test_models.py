"""Model jobs: segments cover every user; scores rank held-out users well.

The play log here is made up for the test: a few hundred invented users
over three months, where users about to cancel (or upgrade) behave
differently in the month before.
"""

from __future__ import annotations

import random

from starflow.operators import models as M
from starflow.schemas import EVENT_STG
from starflow.session import stored

MONTH_STARTS = [1788220800000, 1790812800000, 1793491200000]   # 2026-09/10/11-01 UTC
DAY = 86_400_000


def made_up_log(spark, n_users=240, seed=11):
    rnd = random.Random(seed)
    rows, session = [], 1
    for u in range(1, n_users + 1):
        risky = u % 4 == 0
        keen = u % 5 == 0
        for m, start in enumerate(MONTH_STARTS):
            for d in range(rnd.randint(3, 8)):
                ts = start + rnd.randint(0, 27) * DAY + rnd.randint(0, DAY - 1)
                session += 1
                pages = ["NextSong"] * rnd.randint(3, 12)
                if risky:
                    pages += ["Thumbs Down"] * 3 + ["Roll Advert"] * 3
                if keen:
                    pages += ["Upgrade"] * 2
                for i, page in enumerate(pages):
                    rows.append(dict(userId=u, sessionId=session, itemInSession=i, page=page,
                                     ts=ts + i * 60_000, level="free", auth="Logged In",
                                     method="GET", status=200, registration=1780000000000))
            if m < 2 and risky and rnd.random() < 0.7:
                rows.append(dict(userId=u, sessionId=session, itemInSession=99,
                                 page="Cancellation Confirmation", ts=MONTH_STARTS[m + 1] + DAY,
                                 level="free", auth="Cancelled", method="GET", status=200,
                                 registration=1780000000000))
            if m < 2 and keen and rnd.random() < 0.7:
                rows.append(dict(userId=u, sessionId=session, itemInSession=98,
                                 page="Submit Upgrade", ts=MONTH_STARTS[m + 1] + 2 * DAY,
                                 level="free", auth="Logged In", method="PUT", status=307,
                                 registration=1780000000000))
    full = [{c: r.get(c) for c in EVENT_STG.columns} for r in rows]
    return spark.createDataFrame(full, EVENT_STG.schema)


def test_segments_cover_every_user_once(spark):
    events = made_up_log(spark)
    seg = M.user_segments(events, k=4).collect()
    users = {r["userId"] for r in events.where("userId is not null").select("userId").distinct().collect()}
    assert sorted(r["userId"] for r in seg) == sorted(users)
    assert {r["segment"] for r in seg} <= set(range(4))
    again = {r["userId"]: r["segment"] for r in M.user_segments(events, k=4).collect()}
    assert again == {r["userId"]: r["segment"] for r in seg}


def test_churn_and_upgrade_scores_rank_held_out_month(spark):
    events = made_up_log(spark)
    assert M.holdout_auc(events, "cancelled") > 0.8
    assert M.holdout_auc(events, "upgraded") > 0.8
    scores = M.churn_scores(events).collect()
    assert scores and all(0.0 <= r["churn_probability"] <= 1.0 for r in scores)


def test_scores_after_an_observed_write_in_the_same_session(spark):
    from starflow.plans import pipeline as P
    from starflow.plans.warehouse import Warehouse

    events = made_up_log(spark, n_users=60)
    wh = Warehouse.fresh(spark, "t")
    P.stage_events(wh, events, "one")   # a write that observes its row count
    assert M.churn_scores(events).count() > 0
    assert M.user_segments(events, k=3).count() == 60


def input_tables(df):
    """Names, without their random part, of the folders that a frame reads."""
    return {path.rsplit("/", 2)[-2].rsplit("-", 1)[0] for path in df.inputFiles()}


def test_upgrade_scores_read_the_log_once(spark):
    events = stored(made_up_log(spark, n_users=60), "log")
    assert input_tables(M.upgrade_scores(events)) == {"user-months"}


def test_churn_scores_read_the_log_once(spark):
    events = stored(made_up_log(spark, n_users=60), "log")
    assert input_tables(M.churn_scores(events)) == {"user-months"}


def test_segments_read_the_log_once(spark):
    events = stored(made_up_log(spark, n_users=60), "log")
    assert input_tables(M.user_segments(events, k=3)) == {"user-features"}
