"""Time series: weekly and monthly buckets, daily counts and the month calendar.

Each series filters the scan to its date range first (the bounds are
literals, so they reach the Parquet scan), aggregates per bucket, and joins
the few aggregated rows onto a spine of buckets built from the parameters.
The spines have a fixed, parameter-bound size (12 weeks, 6 months, at most
42 calendar cells), so broadcasting them is safe at any data size.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applyflow.functions.dates import month_label, week_label
from applyflow.functions.ordering import with_position
from applyflow.operators.reports import (
    filled,
    activity_figures,
    count_order,
)
from applyflow.schema import KNOWN_STATUSES

STATUS_MIX = (*KNOWN_STATUSES, "Other")


def filter_date_range(apps: DataFrame, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """Rows with ``start <= date_applied <= end``; no ``end`` keeps later dates too."""
    d = F.col("date_applied")
    cond = d >= F.lit(start)
    if end is not None:
        cond = cond & (d <= F.lit(end))
    return apps.where(cond)


def _week_pos(as_of: dt.date, weeks: int) -> Column:
    """Week number 1..weeks (oldest first) of ``date_applied`` in the window."""
    back = F.datediff(F.lit(as_of), F.col("date_applied"))
    return (F.lit(weeks) - F.floor(back / F.lit(7))).cast("int")


def _week_window(apps: DataFrame, as_of: dt.date, weeks: int) -> DataFrame:
    # Dates after as_of fall in no week, so they are cut here rather than by
    # the bucket arithmetic.
    start = as_of - dt.timedelta(days=7 * weeks - 1)
    return filter_date_range(apps, start, as_of)


def _week_spine(spark: SparkSession, as_of: dt.date, weeks: int) -> DataFrame:
    pos = F.col("id").cast("int")
    end = F.date_sub(F.lit(as_of), (F.lit(weeks) - pos) * 7)
    return spark.range(1, weeks + 1).select(
        pos.alias("pos"),
        F.date_sub(end, 6).alias("start_date"),
        end.alias("end_date"),
    )


def weekly_activity(apps: DataFrame, as_of: dt.date, weeks: int = 12) -> DataFrame:
    """Rows per seven-day week for the ``weeks`` weeks ending on ``as_of``."""
    counts = (
        _week_window(apps, as_of, weeks)
        .groupBy(_week_pos(as_of, weeks).alias("pos"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    spine = _week_spine(apps.sparkSession, as_of, weeks)
    return (
        spine.join(F.broadcast(counts), "pos", "left")
        .select(
            "pos",
            "start_date",
            "end_date",
            week_label(F.col("start_date")).alias("label"),
            F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("cnt"),
        )
        .orderBy("pos")
    )


def weekly_share_of_peak(apps: DataFrame, as_of: dt.date, weeks: int = 12) -> DataFrame:
    """The weekly counts plus each as a percentage of the busiest week (4 when all are 0)."""
    series = weekly_activity(apps, as_of, weeks)
    # The window spans the ``weeks`` aggregated rows only.
    peak = F.max("cnt").over(Window.partitionBy())
    share = F.when(peak == 0, F.lit(4.0)).otherwise(F.col("cnt") / peak * F.lit(100.0))
    return series.withColumn("share", share.cast("double")).orderBy("pos")


def weekly_status_mix(apps: DataFrame, as_of: dt.date, weeks: int = 12) -> DataFrame:
    """The weekly buckets split into the five known statuses and Other."""
    status = F.col("status")
    category = F.when(status.isin(*KNOWN_STATUSES), status).otherwise(F.lit("Other"))
    counts = (
        _week_window(apps, as_of, weeks)
        .groupBy(_week_pos(as_of, weeks).alias("pos"), category.alias("status"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    spine = _week_spine(apps.sparkSession, as_of, weeks).select(
        "pos", "start_date", F.explode(F.array(*[F.lit(s) for s in STATUS_MIX])).alias("status")
    )
    return spine.join(F.broadcast(counts), ["pos", "status"], "left").select(
        "pos", "status", "start_date", F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("cnt")
    )


def month_starts(as_of: dt.date, months: int, mode: str) -> list[dt.date]:
    """First days of the ``months`` buckets ending at ``as_of``'s month, oldest first.

    ``calendar`` steps back whole calendar months. ``stride30`` steps back 30
    days per month from the first of ``as_of``'s month and takes the month of
    the day reached, as the stored reports did: a month can repeat and
    another be skipped.
    """
    first = as_of.replace(day=1)
    starts = []
    for back in range(months - 1, -1, -1):
        if mode == "calendar":
            y, m = divmod(first.year * 12 + first.month - 1 - back, 12)
            starts.append(dt.date(y, m + 1, 1))
        elif mode == "stride30":
            starts.append((first - dt.timedelta(days=30 * back)).replace(day=1))
        else:
            raise ValueError(f"unknown month mode {mode!r}")
    return starts


def _last_day(d: dt.date) -> dt.date:
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def _month_spine(spark: SparkSession, starts: list[dt.date]) -> DataFrame:
    rows = [(i + 1, s, _last_day(s)) for i, s in enumerate(starts)]
    return spark.createDataFrame(rows, "pos INT, start_date DATE, end_date DATE")


def monthly_trend(
    apps: DataFrame, as_of: dt.date, months: int = 6, mode: str = "calendar"
) -> DataFrame:
    """Rows per month for the ``months`` months up to ``as_of``'s month, zero-filled."""
    starts = month_starts(as_of, months, mode)
    counts = (
        filter_date_range(apps, min(starts), _last_day(max(starts)))
        .groupBy(F.trunc("date_applied", "month").alias("start_date"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    spine = _month_spine(apps.sparkSession, starts)
    # Aggregated per month before the join, so a repeated month repeats its count.
    return (
        spine.join(F.broadcast(counts), "start_date", "left")
        .select(
            "pos",
            "start_date",
            "end_date",
            month_label(F.col("start_date")).alias("label"),
            F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("cnt"),
        )
        .orderBy("pos")
    )


def daily_counts(apps: DataFrame, year: int, month: int) -> DataFrame:
    """Rows per date within one calendar month; days without rows are absent."""
    first = dt.date(year, month, 1)
    return (
        filter_date_range(apps, first, _last_day(first))
        .groupBy("date_applied")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def calendar_grid(apps: DataFrame, as_of: dt.date, year: int = 0, month: int = 0) -> DataFrame:
    """A Monday-first month grid of whole weeks with per-day counts and heat.

    A 0 ``year`` or ``month`` is taken from ``as_of``. Padding cells have NULL
    day, date, count, today mark and heat.
    """
    y = year or as_of.year
    m = month or as_of.month
    first = dt.date(y, m, 1)
    last = _last_day(first)
    lead = first.weekday()
    n_cells = -(-(lead + last.day) // 7) * 7
    prev_last = first - dt.timedelta(days=1)
    after = last + dt.timedelta(days=1)

    cell = F.col("id").cast("int")
    day_num = cell - F.lit(lead) + 1
    in_month = (day_num >= 1) & (day_num <= last.day)
    day = F.when(in_month, day_num)
    spine = apps.sparkSession.range(n_cells).select(
        (F.floor(cell / 7) + 1).cast("int").alias("week_row"),
        (cell % 7).cast("int").alias("weekday"),
        day.alias("day"),
        F.when(in_month, F.date_add(F.lit(first), day_num - 1)).alias("date"),
    )
    counts = daily_counts(apps, y, m).withColumnRenamed("date_applied", "date")
    cnt = F.when(F.col("day").isNotNull(), F.coalesce(F.col("cnt"), F.lit(0)).cast("long"))
    heat = (
        F.when(F.col("day").isNull(), F.lit(None))
        .when(cnt >= 5, 3)
        .when(cnt >= 3, 2)
        .when(cnt >= 1, 1)
        .otherwise(0)
    )
    return (
        spine.join(F.broadcast(counts), "date", "left")
        .select(
            "week_row",
            "weekday",
            "day",
            "date",
            cnt.alias("cnt"),
            F.when(F.col("day").isNotNull(), F.col("date") == F.lit(as_of)).alias("is_today"),
            heat.cast("int").alias("heat"),
            F.lit(calendar.month_name[m]).alias("month_name"),
            F.lit(prev_last.year).alias("prev_year"),
            F.lit(prev_last.month).alias("prev_month"),
            F.lit(after.year).alias("next_year"),
            F.lit(after.month).alias("next_month"),
        )
        .orderBy("week_row", "weekday")
    )


def analytics_report(apps: DataFrame, as_of: dt.date, weeks: int = 12, months: int = 6) -> DataFrame:
    """The analytics page as ``(section, pos, label, value)`` rows from one pass.

    One grouping-sets aggregate over a single pruned scan produces the
    status, company, location, seniority, week and month counts together
    (one shuffle of partially aggregated rows); it is checkpointed and every
    section is cut from it. The activity figures come from a global
    aggregate over it, so that an empty table still reports 0, 1 and 0.0.
    """
    d = F.col("date_applied")
    week_start = as_of - dt.timedelta(days=7 * weeks - 1)
    starts = month_starts(as_of, months, "calendar")
    month_lo, month_hi = min(starts), _last_day(max(starts))
    keyed = apps.select(
        "status",
        "company",
        F.when(filled(F.col("location")), F.col("location")).alias("location"),
        F.when(filled(F.col("seniority_level")), F.col("seniority_level")).alias("seniority"),
        F.when((d >= F.lit(week_start)) & (d <= F.lit(as_of)), _week_pos(as_of, weeks)).alias(
            "week"
        ),
        F.when((d >= F.lit(month_lo)) & (d <= F.lit(month_hi)), F.trunc(d, "month")).alias(
            "month"
        ),
        d,
    )
    dims = ["status", "company", "location", "seniority", "week", "month"]
    # Checkpointed so the sections below read one aggregate: otherwise each
    # section's grouping filter is pushed under the aggregate and every
    # section scans the table again.
    agg = (
        keyed.groupingSets([[c] for c in dims], *dims)
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.min("date_applied").alias("first"),
            F.grouping_id().alias("gid"),
        )
        .checkpoint(eager=True)
    )
    # grouping_id has one bit per dimension, the first dimension highest; the
    # set that keeps dimension i has every bit set except bit (n - 1 - i).
    full = (1 << len(dims)) - 1

    def level(name: str) -> DataFrame:
        bit = 1 << (len(dims) - 1 - dims.index(name))
        return agg.where(F.col("gid") == F.lit(full ^ bit))

    def counted(name: str) -> DataFrame:
        rows = level(name)
        # Blank locations and seniority levels were turned into NULL above and
        # are left out; a NULL status or company is a label of its own.
        if name in ("location", "seniority"):
            rows = rows.where(F.col(name).isNotNull())
        return rows.select(F.col(name).alias("label"), "cnt")

    def as_section(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(
            F.lit(name).alias("section"),
            F.col("pos").cast("int").alias("pos"),
            F.col("label").cast("string").alias("label"),
            F.col("value").cast("double").alias("value"),
        )

    def ranked_sections(parts: dict[str, DataFrame]) -> dict[str, DataFrame]:
        # One positioning pass over both ranked sections, then each section's
        # positions restart at 1.
        rows = None
        for name, part in parts.items():
            tagged = part.withColumn("_section", F.lit(name))
            rows = tagged if rows is None else rows.unionByName(tagged)
        numbered = with_position(rows, [F.col("_section"), *count_order()])
        starts = numbered.groupBy("_section").agg(F.min("pos").alias("_start"))
        numbered = numbered.join(F.broadcast(starts), "_section").select(
            "_section", (F.col("pos") - F.col("_start") + 1).alias("pos"), "label", F.col("cnt").alias("value")
        )
        return {name: numbered.where(F.col("_section") == F.lit(name)) for name in parts}

    def top(rows: DataFrame, k: int) -> DataFrame:
        limited = rows.orderBy(*count_order()).limit(k)
        return limited.select(
            F.row_number().over(Window.orderBy(*count_order())).alias("pos"),
            "label",
            F.col("cnt").alias("value"),
        )

    spark = apps.sparkSession
    weekly = (
        _week_spine(spark, as_of, weeks)
        .join(level("week").select(F.col("week").alias("pos"), "cnt"), "pos", "left")
        .select("pos", week_label(F.col("start_date")).alias("label"),
                F.coalesce(F.col("cnt"), F.lit(0)).alias("value"))
    )
    monthly = (
        _month_spine(spark, starts)
        .join(level("month").select(F.col("month").alias("start_date"), "cnt"), "start_date", "left")
        .select("pos", month_label(F.col("start_date")).alias("label"),
                F.coalesce(F.col("cnt"), F.lit(0)).alias("value"))
    )
    # The status level holds every row exactly once (a NULL status is a group too).
    totals = level("status").agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("total"), F.min("first").alias("first")
    )
    days_active, per_week = activity_figures(F.col("total"), F.col("first"), as_of)
    def entry(pos: int, label: str, value: Column) -> Column:
        return F.struct(
            F.lit(pos).alias("pos"), F.lit(label).alias("label"), value.cast("double").alias("value")
        )

    activity = totals.select(
        F.inline(
            F.array(
                entry(1, "total", F.col("total")),
                entry(2, "days_active", days_active),
                entry(3, "apps_per_week", F.coalesce(per_week, F.lit(0.0))),
            )
        )
    )
    ranked = ranked_sections({"status": counted("status"), "seniority": counted("seniority")})
    sections = [
        as_section("status", ranked["status"]),
        as_section("companies", top(counted("company"), 10)),
        as_section("weekly", weekly),
        as_section("monthly", monthly),
        as_section("locations", top(counted("location"), 8)),
        as_section("seniority", ranked["seniority"]),
        as_section("activity", activity),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
