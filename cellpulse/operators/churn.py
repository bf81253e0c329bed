"""Forecast of subscribers who fall silent, learned from the week before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.times import MS_PER_DAY
from cellpulse.operators.profiles import user_base_clean
from cellpulse.session import materialize

HORIZON_DAYS = 7
# How far back habits are read. Both moments need this much history.
LOOK_BACK_DAYS = 14
SIGNS = ["last_days", "last_week", "two_weeks", "active_days", "texts", "since", "since_week", "payments", "tenure"]


def _signs(events: DataFrame, profiles: DataFrame, moment: int) -> DataFrame:
    """What is known at ``moment`` of each user active before: one row of numbers a user."""
    ago = (F.lit(moment) - F.col("time")) / MS_PER_DAY
    seen = events.where(F.col("time") < moment).withColumn("ago", ago)
    act = F.col("kind") != "payment"

    def count(condition):
        return F.log1p(F.count(F.when(condition, 1)))

    recent = F.col("ago") <= LOOK_BACK_DAYS
    since = F.min(F.when(act, F.least("ago", F.lit(LOOK_BACK_DAYS))))
    users = seen.groupBy("user_id").agg(
        count(act & (F.col("ago") <= 3)).alias("last_days"), count(act & (F.col("ago") <= 7)).alias("last_week"),
        count(act & recent).alias("two_weeks"),
        F.size(F.collect_set(F.when(act & recent, F.floor("ago")))).cast("double").alias("active_days"),
        count((F.col("kind") == "text") & recent).alias("texts"),
        F.log1p(since).alias("since"), (since > 7).cast("double").alias("since_week"),
        count(~act & recent).alias("payments"))
    tenure = profiles.select("user_id", F.log1p(F.greatest("ol_days", F.lit(0))).alias("tenure"))
    return users.where("since is not null").join(tenure, "user_id", "left").fillna(0.0, ["tenure"])


def churn_forecast(calls: DataFrame, texts: DataFrame, spending: DataFrame, profiles: DataFrame,
                   moment: int) -> DataFrame:
    """(user_id, p_silent): how likely each user neither calls nor texts in the week from ``moment``.

    ``moment`` is in epoch milliseconds; later rows are never read. The model
    is fitted to what was known a week earlier and to who fell silent since,
    then applied to what is known now. Rows without a time are left out.
    Where the past week has no one to learn from, or all its users did the
    same, everyone gets that week's share of silent users, drawn a little
    towards one half.
    """
    events = materialize(
        calls.select(F.col("from_id").alias("user_id"), F.col("call_time").alias("time"), F.lit("call").alias("kind"))
        .union(texts.select("user_id", "text_time", F.lit("text")))
        .union(spending.select("user_id", "consume_time", F.lit("payment")))
        .where(F.col("time") < moment), "activity")
    known = user_base_clean(profiles)
    before = moment - HORIZON_DAYS * MS_PER_DAY
    stayed = events.where((F.col("time") >= before) & (F.col("kind") != "payment")).select("user_id").distinct()
    past = materialize(
        _signs(events, known, before).join(stayed.withColumn("silent", F.lit(0.0)), "user_id", "left")
        .fillna(1.0, ["silent"]), "past-week")
    users, silent = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("silent"), F.lit(0.0))).first()
    now = _signs(events, known, moment)
    if silent in (0, users):
        return now.select("user_id", F.lit((silent + 1) / (users + 2)).alias("p_silent"))
    wide = VectorAssembler(inputCols=SIGNS, outputCol="features")
    model = LogisticRegression(labelCol="silent", regParam=1e-4, maxIter=100).fit(wide.transform(past))
    # Rounded, since the order in which numbers are added moves the last digits.
    chance = F.round(vector_to_array("probability")[1], 6)
    return model.transform(wide.transform(now)).select("user_id", chance.alias("p_silent"))
