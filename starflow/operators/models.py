"""Models over the play log: listening segments, churn and upgrade scores.

Features are per-user (or per user-month) aggregates computed with
DataFrame grouping, so they scale with the log; the models are Spark ML
estimators trained on the cluster. Scores use the log's own history as
labels: what each user did in the following calendar month. Features are
stored before a model reads them, which it does many times.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.functions.timeparts import month_start, utc_date, utc_hour
from starflow.session import new_location, stored

SEGMENT_FEATURES = ["plays", "sessions", "active_days", "paid_share", "thumbs_up_rate",
                    "thumbs_down_rate", "night_share", "morning_share", "afternoon_share",
                    "evening_share", "plays_per_session"]


#: Events of a session that share a task, at most.
SESSION_CHUNK = 1024


def daily_marks(events: DataFrame, *marks: Column) -> DataFrame:
    """``marks``, aggregates over the logged events of each known user, session and UTC day.

    Copies of an event share (sessionId, itemInSession) and count once. Neighbours in
    a session go to the same task, so that few rows are left after it.
    """
    key = ["sessionId", "chunk", "itemInSession"]
    e = events.where(F.col("userId").isNotNull()).withColumn("chunk", F.floor(F.col("itemInSession") / SESSION_CHUNK))
    return (e.repartition("sessionId", "chunk").dropDuplicates(key)
            .groupBy("userId", "sessionId", utc_date("ts").alias("day"), month_start("ts").alias("month")).agg(*marks))


def user_features(events: DataFrame) -> DataFrame:
    """Activity, plan and time-of-day features per known user."""
    play = F.col("page") == "NextSong"
    hours = {"night": (0, 5), "morning": (6, 11), "afternoon": (12, 17), "evening": (18, 23)}
    marks = {"plays": play, "thumbs_up": F.col("page") == "Thumbs Up", "thumbs_down": F.col("page") == "Thumbs Down",
             "paid": F.col("level") == "paid", "levels": F.col("level").isNotNull(),
             **{f"{n}_plays": play & utc_hour("ts").between(lo, hi) for n, (lo, hi) in hours.items()}}
    days = daily_marks(events, *[F.count_if(mark).alias(name) for name, mark in marks.items()])
    base = days.groupBy("userId").agg(
        F.countDistinct("sessionId").alias("sessions"), F.countDistinct("day").alias("active_days"),
        *[F.sum(name).alias(name) for name in marks]).withColumn("paid_share", F.try_divide("paid", "levels"))
    denom = F.greatest(F.col("plays"), F.lit(1))
    return base.select(
        "userId", F.col("plays").cast("double"), F.col("sessions").cast("double"),
        F.col("active_days").cast("double"), "paid_share",
        (F.col("thumbs_up") / denom).alias("thumbs_up_rate"),
        (F.col("thumbs_down") / denom).alias("thumbs_down_rate"),
        *[(F.col(f"{n}_plays") / denom).alias(f"{n}_share")
          for n in ("night", "morning", "afternoon", "evening")],
        (F.col("plays") / F.greatest(F.col("sessions"), F.lit(1))).alias("plays_per_session"))


def user_segments(events: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Each known user's listening segment (k-means on scaled features)."""
    # A fixed row order makes the seeded initialisation repeatable.
    feats = stored(user_features(events), "user-features").orderBy("userId")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=30)])
    return _fit_stored(pipe, feats).transform(feats).select(
        "userId", F.col("segment").cast("int"), F.col("plays").cast("bigint"),
        "paid_share", "night_share", "plays_per_session")


MONTH_FEATURES = ["plays", "sessions", "active_days", "thumbs_down", "thumbs_up", "adverts",
                  "errors", "downgrade_visits", "upgrade_visits", "paid", "tenure_days"]


def monthly_features(events: DataFrame) -> DataFrame:
    """Per (user, UTC month): activity counts, plan and tenure."""
    page = F.col("page")
    counts = {"plays": page == "NextSong", "thumbs_down": page == "Thumbs Down", "thumbs_up": page == "Thumbs Up",
              "adverts": page == "Roll Advert", "errors": F.col("status") == 404,
              "downgrade_visits": page.isin("Downgrade", "Submit Downgrade"),
              "upgrade_visits": page.isin("Upgrade", "Submit Upgrade")}
    flags = {"paid": (F.col("level") == "paid").cast("double"), "cancelled": (page == "Cancellation Confirmation").cast("int"),
             "upgraded": (page == "Submit Upgrade").cast("int"), "free": (F.col("level") == "free").cast("int")}
    days = daily_marks(events, *[F.count_if(mark).alias(name) for name, mark in counts.items()],
                       *[F.max(flag).alias(name) for name, flag in flags.items()],
                       F.max("ts").alias("last"), F.min("registration").alias("registration"))
    return days.groupBy("userId", "month").agg(
        F.countDistinct("sessionId").cast("double").alias("sessions"),
        F.countDistinct("day").cast("double").alias("active_days"),
        *[F.sum(name).cast("double").alias(name) for name in counts],
        *[F.max(name).alias(name) for name in flags],
        F.coalesce((F.max("last") - F.min("registration")) / F.lit(86_400_000.0), F.lit(0.0)).alias("tenure_days"))


def _labelled(months: DataFrame, event: str) -> DataFrame:
    """Each user-month with label = the event happened in the next month."""
    nxt = months.select("userId", F.add_months("month", -1).alias("month"),
                        F.col(event).alias("label"))
    return months.join(nxt, ["userId", "month"], "left").withColumn(
        "label", F.coalesce("label", F.lit(0)).cast("double"))


def _fit_stored(pipe: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit, store the model below the scratch root, and load it back.

    Scoring uses the stored model: it is the artifact a later run would
    load, and unlike the freshly fitted one it carries no training summary
    (which holds the session and cannot be shipped to tasks).
    """
    path = new_location(train.sparkSession, "model")
    pipe.fit(train).write().save(path)
    return PipelineModel.load(path)


def _score(events: DataFrame, event: str, population, out_col: str) -> DataFrame:
    """Train on months whose next month is in the log; score the last month."""
    months = stored(monthly_features(events), "user-months")
    last = months.agg(F.max("month").alias("m")).first()["m"]
    rows = _labelled(months, event).where(population)
    train = rows.where(F.col("month") < F.lit(last))
    score = rows.where(F.col("month") == F.lit(last))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=MONTH_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)])
    scored = _fit_stored(pipe, train).transform(score)
    return scored.select("userId", "month",
                         vector_to_array("probability")[1].alias(out_col))


def churn_scores(events: DataFrame) -> DataFrame:
    """Each user active in the last month: chance of cancelling the next month.

    Users who already cancelled in that month are not scored.
    """
    return _score(events, "cancelled", F.col("cancelled") == 0, "churn_probability")


def upgrade_scores(events: DataFrame) -> DataFrame:
    """Each user on the free plan in the last month: chance of upgrading next month."""
    return _score(events, "upgraded", (F.col("free") == 1) & (F.col("upgraded") == 0),
                  "upgrade_probability")


def holdout_auc(events: DataFrame, event: str = "cancelled") -> float:
    """Area under ROC of the monthly model on its last labelled month.

    Trains on all earlier labelled months and evaluates on the last month
    whose next month is in the log: a held-out check of the score's use.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    months = stored(monthly_features(events), "user-months")
    ordered = [r["month"] for r in months.select("month").distinct().orderBy("month").collect()]
    if len(ordered) < 3:
        raise ValueError("need at least three months: train, held-out, and its next month")
    test_month = ordered[-2]
    population = (F.col("cancelled") == 0) if event == "cancelled" else (
        (F.col("free") == 1) & (F.col("upgraded") == 0))
    rows = _labelled(months, event).where(population)
    train = rows.where(F.col("month") < F.lit(test_month))
    test = rows.where(F.col("month") == F.lit(test_month))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=MONTH_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)])
    scored = _fit_stored(pipe, train).transform(test)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
