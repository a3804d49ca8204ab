"""How likely each member is to buy soon, learned from what members did before earlier dates."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What is known about a member at a date: orders so far and lately, days since the last and the first, days of membership.
SIGNALS = ["orders", "orders_30", "orders_90", "since_last", "since_first", "known_for"]

# Days since an order that never took place.
NEVER = 3650


def order_times(history: DataFrame, events: DataFrame) -> DataFrame:
    """(user_id, at) of every order: lines bought by a member at the same moment are one order."""
    earlier = history.select("user_id", F.col("purchased_at").alias("at"))
    recent = events.where(F.col("event_type") == "purchase").select("user_id", F.col("ts").alias("at"))
    return earlier.union(recent).where(F.col("user_id").isNotNull()).distinct()


def buying_signals(members: DataFrame, orders: DataFrame, dates: list[dt.datetime], horizon_days: int = 30) -> DataFrame:
    """One row per member and date: the signals known just before the date, and ``label``, 1 if an order follows within the horizon.

    All dates are summed up in one pass over ``orders``, so its rows are neither repeated nor shuffled per date.
    """
    at, day = F.unix_seconds("at"), 86_400

    def summary(date: dt.datetime):
        start = F.unix_seconds(F.lit(date).cast("timestamp"))
        age = start - at
        before = age > 0
        return F.struct(
            F.lit(date).cast("timestamp").alias("date"), F.count_if(before).alias("orders"),
            F.count_if(before & (age <= 30 * day)).alias("orders_30"), F.count_if(before & (age <= 90 * day)).alias("orders_90"),
            (F.min(F.when(before, age)) / day).alias("since_last"), (F.max(F.when(before, age)) / day).alias("since_first"),
            F.count_if((age <= 0) & (age > -horizon_days * day)).alias("following"))

    per_member = orders.groupBy("user_id").agg(F.array(*[summary(d) for d in dates]).alias("_dates"))
    none = F.array(*[F.struct(F.lit(d).cast("timestamp").alias("date"), *[F.lit(0).cast("bigint").alias(c) for c in SIGNALS[:3]],
                              F.lit(None).cast("double").alias("since_last"), F.lit(None).cast("double").alias("since_first"),
                              F.lit(0).cast("bigint").alias("following")) for d in dates])
    rows = (members.select("user_id", "joined_at").join(per_member, "user_id", "left")
            .select("user_id", "joined_at", F.inline(F.coalesce("_dates", none))))
    known_for = (F.unix_seconds("date") - F.unix_seconds("joined_at")) / day
    return rows.select("user_id", "date", *SIGNALS[:3], F.coalesce("since_last", F.lit(NEVER)).alias("since_last"),
                       F.coalesce("since_first", F.lit(NEVER)).alias("since_first"),
                       F.greatest(F.coalesce(known_for, F.lit(0.0)), F.lit(0.0)).alias("known_for"),
                       (F.col("joined_at") < F.col("date")).alias("is_member"),
                       (F.col("following") > 0).cast("double").alias("label"))


def _scaled(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.log1p(F.col(c).cast("double")) for c in SIGNALS})


def train_buyer_model(signals: DataFrame) -> PipelineModel | None:
    """A logistic regression over the members of each date; None if there are no members to learn from."""
    known = _scaled(signals.where("is_member"))
    if known.isEmpty():
        return None
    steps = [VectorAssembler(inputCols=SIGNALS, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"),
             LogisticRegression(regParam=0.001, maxIter=50)]
    return Pipeline(stages=steps).fit(known)


def score_buyers(model: PipelineModel | None, signals: DataFrame) -> DataFrame:
    """(user_id, score): each member's estimated probability to buy within the horizon; 0 without a model."""
    if model is None:
        return signals.select("user_id", F.lit(0.0).alias("score"))
    return model.transform(_scaled(signals)).select("user_id", vector_to_array("probability")[1].alias("score"))
