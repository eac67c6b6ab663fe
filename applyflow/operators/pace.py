"""When applications were entered: sittings of forms, and periods of steady pace."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from applyflow.operators.ingest import validate_submissions

_HOUR = 3_600_000_000  # microseconds
#: A form posted later than this after the one before starts a new sitting.
BREAK_HOURS = 2


def hourly_forms(checked: DataFrame) -> DataFrame:
    """Validated forms by hour: first and last time, how many, and how many were rejected. A batch or a stream."""
    return checked.groupBy(F.floor(F.unix_micros("submitted_at") / F.lit(_HOUR)).alias("hour")).agg(
        F.min("submitted_at").alias("started_at"),
        F.max("submitted_at").alias("ended_at"),
        F.count(F.lit(1)).alias("forms"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )


def sittings(hours: DataFrame) -> DataFrame:
    """Sittings from hourly counts. No break fits into an hour, so only the hours need an order: one row each."""
    in_order = Window.orderBy("hour")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    new = F.when(pause <= BREAK_HOURS * _HOUR, 0).otherwise(1)
    return hours.withColumn("_new", new).withColumn("_sitting", F.sum("_new").over(in_order)).groupBy("_sitting").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("forms").alias("forms"), F.sum("rejected").alias("rejected")
    ).drop("_sitting")


def application_sprees(subs: DataFrame) -> DataFrame:
    """The sittings in which forms were posted, rejected forms and single ones included."""
    return sittings(hourly_forms(validate_submissions(subs)))


def steady_periods(counts: np.ndarray) -> list[int]:
    """Where the weekly counts are best cut into periods of steady pace: the first week of each.

    Square roots of counts scatter alike at any pace. A period costs the squared deviations from
    its mean root, plus the logarithm of the number of weeks. From the last week back, each week
    takes the cheapest end of a period that begins there; among equals the fewest periods, then
    the earliest end.
    """
    n, roots = len(counts), np.sqrt(counts)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (roots, roots * roots))
    cost, periods, end = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        to = np.arange(i + 1, n + 1)
        costs = np.log(n) + squares[to] - squares[i] - (sums[to] - sums[i]) ** 2 / (to - i) + cost[to]
        equal = to[costs <= costs.min() + 5e-10]
        end[i] = equal[np.argmin(periods[equal])]
        cost[i], periods[i] = costs[end[i] - i - 1], periods[end[i]] + 1
    starts = [0] if n else []
    while starts and end[starts[-1]] < n:
        starts.append(int(end[starts[-1]]))
    return starts


def activity_shifts(apps: DataFrame, as_of: dt.date) -> DataFrame:
    """The periods between real changes of the pace of applying, with the weeks and applications of each."""
    back = F.floor(F.datediff(F.lit(as_of), F.col("date_applied")) / 7).cast("int")
    weekly = apps.where(F.col("date_applied") <= F.lit(as_of)).groupBy(back.alias("back")).agg(F.count(F.lit(1)).alias("cnt")).collect()  # one row per week
    counts = np.zeros(max((r.back for r in weekly), default=-1) + 1, np.int64)
    for r in weekly:
        counts[len(counts) - 1 - r.back] = r.cnt
    starts = [*steady_periods(counts), len(counts)]
    day = lambda week: as_of - dt.timedelta(7 * (len(counts) - week) - 1)
    rows = [(day(a), day(b) - dt.timedelta(1), b - a, int(counts[a:b].sum()), float(counts[a:b].sum() / (b - a))) for a, b in zip(starts, starts[1:])]
    return apps.sparkSession.createDataFrame(rows, "start_date DATE, end_date DATE, weeks INT, cnt BIGINT, per_week DOUBLE")
