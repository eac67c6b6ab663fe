"""Counts, rates and top-k reports over the stored table.

Every report is one aggregate over a pruned scan: Spark aggregates partially
in each task before the shuffle, so a company or status that holds a large
share of rows is reduced to one row per task before it moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from applyflow.functions.dates import days_since, stale_level
from applyflow.functions.ordering import with_position
from applyflow.functions.text import percent_rounded, round_one_decimal
from applyflow.schema import KNOWN_STATUSES, RESPONSE_STATUSES

CRITERIA_COLUMNS = ("seniority_level", "employment_type", "job_function", "industries")


def filled(col: Column) -> Column:
    """True when the text is neither NULL nor ''."""
    return col.isNotNull() & (col != F.lit(""))


def count_order() -> list[Column]:
    """Largest count first, then label by code point."""
    return [F.col("cnt").desc(), F.col("label").asc()]


def ranked_counts(counts: DataFrame) -> DataFrame:
    """Number ``(label, cnt)`` rows from 1 by count descending, then label."""
    return with_position(counts, count_order()).select(
        F.col("pos").cast("int").alias("pos"), "label", "cnt"
    )


def top_counts(counts: DataFrame, k: int) -> DataFrame:
    """The first ``k`` ``(label, cnt)`` rows by count descending, then label."""
    top = counts.orderBy(*count_order()).limit(k)
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*count_order())).alias("pos"), "label", "cnt"
    )


def counts_by(apps: DataFrame, col: str, drop_blank: bool = False) -> DataFrame:
    """Rows per exact value of ``col`` as ``(label, cnt)``."""
    rows = apps.where(filled(F.col(col))) if drop_blank else apps
    return rows.groupBy(F.col(col).alias("label")).agg(F.count(F.lit(1)).alias("cnt"))


def total_count(apps: DataFrame) -> DataFrame:
    """One row: the row count."""
    return apps.agg(F.count(F.lit(1)).alias("cnt"))


def status_counts(apps: DataFrame) -> DataFrame:
    """Rows per stored status, unknown ones included, largest first."""
    return ranked_counts(counts_by(apps, "status"))


def status_stage_counts(apps: DataFrame) -> DataFrame:
    """Exactly five rows: the known statuses in pipeline order, zero-filled."""
    one_row = apps.agg(
        *[F.count_if(F.col("status") == F.lit(s)).alias(s) for s in KNOWN_STATUSES]
    )
    stacked = one_row.unpivot([], list(KNOWN_STATUSES), "label", "cnt")
    return stacked.select(
        F.array_position(F.array(*[F.lit(s) for s in KNOWN_STATUSES]), F.col("label"))
        .cast("int")
        .alias("pos"),
        "label",
        F.col("cnt").cast("long").alias("cnt"),
    )


def this_week_count(apps: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows dated ``as_of`` minus 7 days or later, future dates included."""
    return apps.agg(
        F.count_if(F.col("date_applied") >= F.date_sub(F.lit(as_of), 7)).alias("cnt")
    )


def distinct_companies(apps: DataFrame) -> DataFrame:
    """Exact count of distinct company values, '' included."""
    return apps.agg(F.count_distinct("company").alias("cnt"))


def response_band(rate: Column) -> Column:
    """'high' from 20 percent, 'medium' from 10, else 'low'."""
    return F.when(rate >= 20, "high").when(rate >= 10, "medium").otherwise("low")


def response_rate(apps: DataFrame) -> DataFrame:
    """Share of rows at Interviewing or Offer as a rounded percentage with a band."""
    totals = apps.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status").isin(*RESPONSE_STATUSES)).alias("responded"),
    )
    rate = percent_rounded(F.col("responded"), F.col("total"))
    return totals.select(
        "total", "responded", rate.alias("rate"), response_band(rate).alias("band")
    )


def seniority_breakdown(apps: DataFrame) -> DataFrame:
    """Rows per non-blank seniority level, largest first, no limit."""
    return ranked_counts(counts_by(apps, "seniority_level", drop_blank=True))


def activity_figures(total: Column, first_date: Column, as_of: dt.date) -> tuple[Column, Column]:
    """``days_active`` and ``apps_per_week`` from a row count and the earliest date."""
    days_active = F.coalesce(F.datediff(F.lit(as_of), first_date) + 1, F.lit(1))
    per_week = total.cast("double") / F.greatest(days_active / F.lit(7.0), F.lit(1.0))
    return days_active.cast("int"), round_one_decimal(per_week)


def activity_rate(apps: DataFrame, as_of: dt.date) -> DataFrame:
    """How long the search has run and how many applications per week it averaged."""
    agg = apps.agg(F.count(F.lit(1)).alias("total"), F.min("date_applied").alias("first"))
    days_active, per_week = activity_figures(F.col("total"), F.col("first"), as_of)
    return agg.select(
        "total", days_active.alias("days_active"), per_week.alias("apps_per_week")
    )


def top_companies(apps: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent companies, blank company included."""
    return top_counts(counts_by(apps, "company"), k)


def top_locations(apps: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` most frequent locations, NULL and '' excluded."""
    return top_counts(counts_by(apps, "location", drop_blank=True), k)


def dashboard_stats(apps: DataFrame, as_of: dt.date) -> DataFrame:
    """The dashboard's headline figures in one aggregate."""
    status = F.col("status")
    agg = apps.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("date_applied") >= F.date_sub(F.lit(as_of), 7)).alias("this_week"),
        F.count_distinct("company").alias("companies"),
        *[F.count_if(status == F.lit(s)).alias(s.lower()) for s in KNOWN_STATUSES],
    )
    return agg.withColumn(
        "response_rate", percent_rounded(F.col("interviewing") + F.col("offer"), F.col("total"))
    )


def company_funnel(apps: DataFrame) -> DataFrame:
    """Per company: rows at each known status, the rest, and the response rate."""
    status = F.col("status")
    agg = apps.groupBy("company").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(status == F.lit(s)).alias(s.lower()) for s in KNOWN_STATUSES],
    )
    known = sum((F.col(s.lower()) for s in KNOWN_STATUSES[1:]), F.col(KNOWN_STATUSES[0].lower()))
    return agg.select(
        "company",
        "total",
        *[s.lower() for s in KNOWN_STATUSES],
        (F.col("total") - known).alias("other"),
        percent_rounded(F.col("interviewing") + F.col("offer"), F.col("total")).alias(
            "response_rate"
        ),
    )


def criteria_breakdown(apps: DataFrame) -> DataFrame:
    """Rows per non-blank value of each job-criteria column, ranked within the column."""
    long = apps.select(*CRITERIA_COLUMNS).unpivot([], list(CRITERIA_COLUMNS), "field", "value")
    counts = (
        long.where(filled(F.col("value")))
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    ranked = with_position(counts, [F.col("field"), F.col("cnt").desc(), F.col("value")])
    # One row per field: the position where each field starts.
    starts = ranked.groupBy("field").agg(F.min("pos").alias("_start"))
    return ranked.join(F.broadcast(starts), "field").select(
        "field", "value", "cnt", (F.col("pos") - F.col("_start") + 1).cast("int").alias("pos")
    )


def stale_by_company(apps: DataFrame, as_of: dt.date) -> DataFrame:
    """Per company, rows at Applied for two weeks (warning) and three (critical)."""
    level = stale_level(F.col("status"), days_since(as_of))
    flagged = apps.select("company", level.alias("level")).where(F.col("level") != "none")
    return flagged.groupBy("company").agg(
        F.count_if(F.col("level") == "warning").alias("warning"),
        F.count_if(F.col("level") == "critical").alias("critical"),
    )


def cohort_response_rates(apps: DataFrame) -> DataFrame:
    """Per calendar month of applying: rows, answers, rejections and the response rate.

    A cohort view of the response rate, to see whether recent applications
    fare better or worse; ``month`` is the first day of the month.
    """
    status = F.col("status")
    agg = apps.groupBy(F.trunc("date_applied", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status.isin(*RESPONSE_STATUSES)).alias("responded"),
        F.count_if(status == F.lit("Rejected")).alias("rejected"),
    )
    return agg.withColumn("response_rate", percent_rounded(F.col("responded"), F.col("total")))
