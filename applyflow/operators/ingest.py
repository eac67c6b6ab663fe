"""Ingest of posted "add application" forms.

The path is: validate, drop URLs already stored, keep the first submission
per URL, fetch the latest page of each surviving URL, extract, apply typed
overrides and assign ids. The duplicate checks run before the page join, so
only pages of new URLs reach the extraction stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applyflow.functions.dates import parse_iso_date
from applyflow.functions.joins import checked_broadcast
from applyflow.functions.ordering import with_position
from applyflow.functions.text import blank_if_null
from applyflow.operators.extraction import latest_postings
from applyflow.schema import POSTING_FIELDS
from applyflow.sources.tables import apply_defaults

TYPED_FIELDS = ("job_title", "company", "location", "notes")
# Typed values that override extracted ones, by extracted field.
OVERRIDABLE = {"job_title": "title", "company": "company", "location": "location"}


def reject_reason(url: Column, parsed_date: Column) -> Column:
    """'missing_url' for a NULL or '' URL, else 'bad_date' for an unreadable date, else NULL."""
    return F.when(url.isNull() | (url == F.lit("")), F.lit("missing_url")).when(
        parsed_date.isNull(), F.lit("bad_date")
    )


def validate_submissions(subs: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each submission with its parsed date, typed fields ('' for NULL) and reject reason.

    Rows delivered twice share a seq and are identical; ``dedupe`` keeps one.
    Callers that aggregate per URL by lowest seq can skip it, since copies
    cannot change that result.
    """
    rows = subs.dropDuplicates(["seq"]) if dedupe else subs
    parsed = parse_iso_date(F.col("date_applied"))
    reason = reject_reason(F.col("linkedin_url"), parsed)
    extra = [c for c in ("submitted_at",) if c in subs.columns]
    return rows.select(
        "seq",
        "linkedin_url",
        F.when(reason.isNull(), parsed).alias("date_applied"),
        *[blank_if_null(F.col(c)).alias(c) for c in TYPED_FIELDS],
        reason.alias("reject_reason"),
        *extra,
    )


def _after_deletions(valid: DataFrame, apps: DataFrame, deletions: DataFrame) -> DataFrame:
    """Submissions whose URL no stored row holds any more when their turn comes."""
    urls = checked_broadcast(valid.select("linkedin_url").distinct())
    removed = checked_broadcast(deletions.groupBy("id").agg(F.min("seq").alias("_gone")))
    holders = apps.select("id", "linkedin_url").join(urls, "linkedin_url", "left_semi").join(removed, "id", "left")
    # The seq that frees the URL; NULL while a row that is never deleted holds it.
    held = holders.groupBy("linkedin_url").agg(
        F.when(F.count_if(F.col("_gone").isNull()) == 0, F.max("_gone")).alias("_free"), F.lit(True).alias("_held")
    )
    joined = valid.join(checked_broadcast(held), "linkedin_url", "left")
    return joined.where(F.col("_held").isNull() | (F.col("seq") > F.col("_free"))).drop("_held", "_free")


def first_new_submissions(subs: DataFrame, apps: DataFrame, deletions: DataFrame | None = None) -> DataFrame:
    """Valid submissions whose URL is not stored, the lowest seq per URL.

    With ``deletions`` (``id`` and ``seq``), stored rows go in seq order among the
    submissions: once all rows of a URL are deleted, the next form for it counts.
    The per-URL aggregate keeps one candidate per URL in each task before the
    shuffle, so a URL posted in every batch costs one row per task.
    """
    valid = validate_submissions(subs, dedupe=False).where(F.col("reject_reason").isNull())
    if deletions is not None:
        valid = _after_deletions(valid, apps, deletions)
    payload = ["seq", "date_applied", *TYPED_FIELDS]
    firsts = valid.groupBy("linkedin_url").agg(
        F.min_by(F.struct(*payload), F.col("seq")).alias("_s")
    )
    firsts = checked_broadcast(firsts.select("linkedin_url", *[F.col(f"_s.{c}").alias(c) for c in payload]))
    if deletions is not None:
        return firsts
    # Stored URLs among the candidates: the stored table is filtered as it is
    # scanned (candidates broadcast when small) rather than shuffled.
    stored = apps.select("linkedin_url").join(firsts.select("linkedin_url"), "linkedin_url", "left_semi")
    return firsts.join(stored.distinct(), "linkedin_url", "left_anti")


def reject_duplicate_submissions(subs: DataFrame, apps: DataFrame) -> DataFrame:
    """``(seq, linkedin_url)`` of each valid submission kept for ingest."""
    return first_new_submissions(subs, apps).select("seq", "linkedin_url")


def find_duplicates(subs: DataFrame, apps: DataFrame) -> DataFrame:
    """For each submitted URL already stored: the stored row with the lowest id."""
    url = F.col("linkedin_url")
    submitted = subs.where(url.isNotNull() & (url != F.lit(""))).select(url.alias("url")).distinct()
    shown = ["id", "job_title", "company", "status", "date_applied"]
    # Only stored rows whose URL was submitted are aggregated.
    submitted = checked_broadcast(submitted)
    matching = apps.join(submitted, apps["linkedin_url"] == submitted["url"], "left_semi")
    stored = matching.groupBy(F.col("linkedin_url").alias("url")).agg(
        F.min_by(F.struct(*shown), F.col("id")).alias("_a")
    )
    return stored.select("url", *[F.col(f"_a.{c}").alias(c) for c in shown])


def resolve_overrides(rows: DataFrame) -> list[Column]:
    """Stored-table columns from typed fields and extracted ``x_*`` fields.

    A typed title, company or location wins when it is not '' (it is not
    trimmed, so ' ' wins); otherwise the extracted value, else ''.
    """
    cols = []
    for column, field in OVERRIDABLE.items():
        cols.append(
            F.coalesce(F.nullif(F.col(column), F.lit("")), F.col(f"x_{field}"), F.lit("")).alias(column)
        )
    for field in POSTING_FIELDS:
        if field not in OVERRIDABLE.values():
            cols.append(F.coalesce(F.col(f"x_{field}"), F.lit("")).alias(field))
    return cols


def ingest_rows(
    apps: DataFrame,
    subs: DataFrame,
    pages: DataFrame,
    high_water: int,
    now: dt.datetime,
    deletions: DataFrame | None = None,
    issued: DataFrame | None = None,
) -> DataFrame:
    """New stored rows (16 columns) plus the ``seq`` of the submission each came from.

    Submissions that ``issued`` (seq, id) names keep their id; the others are numbered above
    ``high_water`` in seq order. Only seqs are put in order, never the rows with their texts.
    """
    firsts = first_new_submissions(subs, apps, deletions).checkpoint()
    fresh = firsts.select("seq") if issued is None else firsts.select("seq").join(issued, "seq", "left_anti")
    ids = with_position(fresh, [F.col("seq").asc()], pos_col="_pos").select("seq", (F.lit(high_water) + F.col("_pos")).cast("long").alias("id"))
    if issued is not None:
        ids = ids.unionByName(issued.select("seq", "id"))
    postings = latest_postings(pages, firsts.select(F.col("linkedin_url").alias("url")))
    extracted = postings.select(
        F.col("url").alias("linkedin_url"), *[F.col(f).alias(f"x_{f}") for f in POSTING_FIELDS]
    )
    rows = firsts.join(ids, "seq").join(extracted, "linkedin_url", "left")
    new = rows.select(
        "id",
        "linkedin_url",
        "date_applied",
        "notes",
        "seq",
        *resolve_overrides(rows),
        F.lit("Applied").alias("status"),
        F.lit(0).alias("starred"),
    )
    return apply_defaults(new, now, keep=("seq",))


def ingest_submissions(
    apps: DataFrame,
    subs: DataFrame,
    pages: DataFrame,
    high_water: int,
    now: dt.datetime,
) -> DataFrame:
    """New stored rows from a batch of submissions, all 16 columns.

    Ids are ``high_water`` plus the rank of the submission's seq among the
    survivors, so they are distinct, above ``high_water`` and rise with seq.
    """
    return ingest_rows(apps, subs, pages, high_water, now).drop("seq")
