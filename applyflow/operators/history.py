"""What the log of status changes tells over time: past states, and how long answers take."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from applyflow.functions.dates import utc_day
from applyflow.operators.quality import RESPONSE_ANSWERS, status_history, status_transitions

#: Statuses that end an application, and how their chances are named.
ENDS = {"Offer": "offer", "Rejected": "rejected", "Withdrawn": "withdrawn"}


def applications_as_of(apps: DataFrame, changes: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """The status that each application had at the end (UTC) of each day, from its date of applying on.

    A stay in a status is looked up in a calendar that names, for each date, the first of the
    days that sees it. Of the stays that begin between two days only the last counts, which
    partial aggregates find, so an application with very many changes leaves one row per day
    at most. Each of these rows then covers the days up to the next.
    """
    spark, days = apps.sparkSession, sorted(set(days))
    if not days:
        return apps.select(F.lit(None).cast("date").alias("day"), "id", "status").limit(0)
    dates = [days[0] + dt.timedelta(n) for n in range((days[-1] - days[0]).days + 1)]
    calendar = F.broadcast(spark.createDataFrame([(d, bisect_left(days, d)) for d in dates], "begun DATE, first INT"))
    begun = F.greatest(F.coalesce(utc_day(F.col("valid_from")), F.lit(days[0])), F.lit(days[0]))
    stays = status_history(apps, changes).select("id", "pos", "status", begun.alias("begun")).join(calendar, "begun")
    last = stays.groupBy("id", "first").agg(F.max_by("status", "pos").alias("status"))
    until = F.lead("first", 1, len(days)).over(Window.partitionBy("id").orderBy("first"))
    seen = last.select("id", "status", F.slice(F.lit(days), F.col("first") + 1, until - F.col("first")).alias("days"))
    rows = seen.select(F.explode("days").alias("day"), "id", "status")
    return rows.join(apps.select("id", "date_applied"), "id").where("date_applied <= day").select("day", "id", "status")


def response_survival(apps: DataFrame, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """The chance of an employer's answer within each number of days, by the Kaplan-Meier estimator.

    Every application still stored as Applied is a wait, which an answer or a withdrawal ends.
    One without either counts as waiting up to ``as_of`` and drops out there, so recent
    applications don't pass for unanswered ones.
    """
    waits = apps.where((F.col("status") == "Applied") & (F.col("date_applied") <= F.lit(as_of))).select("id", "date_applied")
    day = utc_day(F.col("requested_at"))
    ends = changes.where(F.col("status").isin(*RESPONSE_ANSWERS, "Withdrawn") & F.col("requested_at").isNotNull() & (day <= F.lit(as_of)))
    # One row per application and day before the join: one application may receive a large share of all changes.
    daily = ends.groupBy("id", day.alias("day")).agg(F.min_by("status", F.struct("requested_at", "seq")).alias("status"))
    ended = waits.join(daily, "id").where("day >= date_applied").groupBy("id").agg(F.min("day").alias("end"), F.min_by("status", "day").alias("by"))
    length = F.datediff(F.coalesce("end", F.lit(as_of)), F.col("date_applied"))
    answered = F.count_if(F.coalesce(F.col("by").isin(*RESPONSE_ANSWERS), F.lit(False)))
    lengths = waits.join(ended, "id", "left").groupBy(length.alias("days")).agg(answered.alias("answered"), F.count(F.lit(1)).alias("n"))
    # One row per number of days: these windows are bounded by the calendar.
    longer = Window.orderBy(F.desc("days"))
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = lengths.withColumn("waiting", F.sum("n").over(longer))
    return rows.select(
        "days",
        "waiting",
        "answered",
        (F.col("n") - F.col("answered")).alias("unanswered"),
        (1 - F.product(1 - F.col("answered") / F.col("waiting")).over(shorter)).alias("answer_chance"),
    )


def stage_forecast(apps: DataFrame, changes: DataFrame) -> DataFrame:
    """For each status, the chances that its applications end in an offer, a rejection or a withdrawal.

    The recorded moves between statuses make a Markov chain that ends at the first of these three.
    Joining the table of moves with itself doubles the moves it spans, until nothing more is absorbed.
    A status that is never left keeps what reaches it.
    """
    counted = status_transitions(apps, changes).where((F.col("from_status") != F.col("to_status")) & ~F.col("from_status").isin(*ENDS))
    counted = counted.checkpoint()
    total = counted.groupBy("from_status").agg(F.sum("cnt").alias("moves"))
    shares = counted.join(total, "from_status").select("from_status", "to_status", (F.col("cnt") / F.col("moves")).alias("share"))
    stay = counted.select(F.col("to_status").alias("from_status")).distinct().join(total, "from_status", "left_anti")
    chain = shares.unionByName(stay.select("from_status", F.col("from_status").alias("to_status"), F.lit(1.0).alias("share"))).checkpoint()
    absorbed = -1.0
    while (now := chain.where(F.col("to_status").isin(*ENDS)).agg(F.sum("share")).first()[0] or 0.0) > absorbed + 1e-13:
        absorbed = now
        further = chain.toDF("to_status", "_then", "_share")
        chain = chain.join(further, "to_status").groupBy("from_status", F.col("_then").alias("to_status")).agg(F.sum(F.col("share") * F.col("_share")).alias("share")).checkpoint()
    chances = [F.coalesce(F.sum(F.when(F.col("to_status") == end, F.col("share"))), F.lit(0.0)).alias(f"{name}_chance") for end, name in ENDS.items()]
    ended = chain.groupBy("from_status").agg(*chances)
    return total.join(ended, "from_status").select(F.col("from_status").alias("status"), "moves", *(f"{x}_chance" for x in ENDS.values()))
