"""Batches of change requests applied to the stored table.

Each operator returns the next version of the table; none writes over its
input. Requests are first reduced to one row per application id with
``max_by``/``count`` aggregates, which Spark computes partially in every task,
so an application that receives a large share of all requests is reduced to
one row per task before the shuffle. The reduced rows are then joined to the
table on ``id``, broadcast when their checked size allows, so the stored
table streams through without a shuffle. The result equals applying the
requests one at a time in ``seq`` order: the highest seq wins for status and edits, toggles flip once
per distinct seq, and a deletion removes the row for good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from applyflow.functions.joins import checked_broadcast
from applyflow.operators.extraction import latest_postings
from applyflow.schema import APPLICATION_COLUMNS, POSTING_FIELDS, POSTING_TO_COLUMN

EDIT_FIELDS = ("job_title", "company", "location", "notes")
#: What requests can change. The description is most of a row's bytes, and only a refresh changes it.
CHANGEABLE = ("status", "starred", "notes", *[POSTING_TO_COLUMN[f] for f in POSTING_FIELDS])
SHORT = tuple(c for c in CHANGEABLE if c != "description")


def _filled(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))


def valid_edit(job_title: Column, company: Column) -> Column:
    """An edit counts only when both title and company are non-NULL and not ''."""
    return _filled(job_title) & _filled(company)


def flipped_star(starred: Column, toggles: Column) -> Column:
    """``starred`` after ``toggles`` flips; each flip turns 1 into 0 and anything else into 1."""
    was_on = starred == F.lit(1)
    odd = F.when(was_on, F.lit(0)).otherwise(F.lit(1))
    even = F.when(was_on, F.lit(1)).otherwise(F.lit(0))
    return (
        F.when(toggles.isNull() | (toggles == 0), starred)
        .when(toggles % 2 == 1, odd)
        .otherwise(even)
        .cast("int")
    )


def _ordered(df: DataFrame) -> DataFrame:
    return df.select(*APPLICATION_COLUMNS)


def apply_status_changes(apps: DataFrame, changes: DataFrame) -> DataFrame:
    """Each row's status becomes that of its highest-seq change, verbatim."""
    latest = changes.groupBy("id").agg(F.max_by(F.struct("status"), F.col("seq")).alias("_c"))
    joined = apps.join(checked_broadcast(latest), "id", "left")
    return _ordered(
        joined.withColumn(
            "status", F.when(F.col("_c").isNotNull(), F.col("_c.status")).otherwise(F.col("status"))
        )
    )


def apply_star_toggles(apps: DataFrame, toggles: DataFrame) -> DataFrame:
    """Flip ``starred`` once per distinct toggle seq."""
    counts = toggles.groupBy("id").agg(F.count_distinct("seq").alias("_n"))
    joined = apps.join(checked_broadcast(counts), "id", "left")
    return _ordered(joined.withColumn("starred", flipped_star(F.col("starred"), F.col("_n"))))


def _edit_struct(edits: DataFrame) -> Column:
    return F.struct(
        F.col("job_title"),
        F.col("company"),
        F.coalesce(F.col("location"), F.lit("")).alias("location"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
        F.col("seq"),
    )


def apply_edits(apps: DataFrame, edits: DataFrame) -> DataFrame:
    """Title, company, location and notes from each row's highest-seq valid edit."""
    valid = edits.where(valid_edit(F.col("job_title"), F.col("company")))
    latest = valid.groupBy("id").agg(F.max_by(_edit_struct(valid), F.col("seq")).alias("_e"))
    joined = apps.join(checked_broadcast(latest), "id", "left")
    edited = F.col("_e").isNotNull()
    return _ordered(
        joined.withColumns(
            {c: F.when(edited, F.col(f"_e.{c}")).otherwise(F.col(c)) for c in EDIT_FIELDS}
        )
    )


def delete_applications(apps: DataFrame, deletions: DataFrame) -> DataFrame:
    """Every row whose id is named by no deletion."""
    return apps.join(checked_broadcast(deletions.select("id").distinct()), "id", "left_anti")


def refreshed_fields(apps: DataFrame, ids: DataFrame, pages: DataFrame) -> DataFrame:
    """Per requested id: the posting fields of its URL's latest page, prefixed ``x_``.

    Only pages of the requested rows' URLs reach the extraction stage. An id
    without a page gets NULL fields, which change nothing.
    """
    wanted = checked_broadcast(ids.select("id").distinct())
    targets = checked_broadcast(apps.join(wanted, "id", "left_semi").select("id", "linkedin_url"))
    postings = latest_postings(pages, targets.select(F.col("linkedin_url").alias("url")))
    fields = targets.join(postings, targets["linkedin_url"] == postings["url"], "left").select(
        "id", *[F.col(f).alias(f"x_{f}") for f in POSTING_FIELDS]
    )
    return checked_broadcast(fields)


def refresh_postings(apps: DataFrame, requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Requested rows take each non-empty extracted posting field; other values stay."""
    fields = refreshed_fields(apps, requests, pages)
    joined = apps.join(fields, "id", "left")
    updates = {}
    for field in POSTING_FIELDS:
        column = POSTING_TO_COLUMN[field]
        new = F.col(f"x_{field}")
        updates[column] = F.when(_filled(new), new).otherwise(F.col(column))
    return _ordered(joined.withColumns(updates))


def refresh_report(apps: DataFrame, requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Per stored row that a refresh names: which of the nine posting fields the refresh changes."""
    fields = refreshed_fields(apps, requests, pages)
    changed = []
    for field in POSTING_FIELDS:
        column, new = POSTING_TO_COLUMN[field], F.col(f"x_{field}")
        differs = _filled(new) & ~new.eqNullSafe(F.col(column))
        changed.append(F.coalesce(differs, F.lit(False)).alias(f"{column}_changed"))
    return apps.join(fields, "id").select("id", *changed)


def request_log(
    status_changes: DataFrame | None = None,
    star_toggles: DataFrame | None = None,
    edits: DataFrame | None = None,
    refresh_requests: DataFrame | None = None,
    deletions: DataFrame | None = None,
) -> DataFrame:
    """All requests in one table: ``kind``, ``seq``, ``id`` and the edit and status payload."""
    null_str = F.lit(None).cast("string")

    def part(df: DataFrame | None, kind: str, status=False, edit=False) -> DataFrame | None:
        if df is None:
            return None
        return df.select(
            F.lit(kind).alias("kind"),
            F.col("seq").cast("long").alias("seq"),
            F.col("id").cast("long").alias("id"),
            (F.col("status") if status else null_str).alias("status"),
            *[(F.col(c) if edit else null_str).alias(c) for c in EDIT_FIELDS],
        )

    parts = [
        part(status_changes, "status_change", status=True),
        part(star_toggles, "star_toggle"),
        part(edits, "edit", edit=True),
        part(refresh_requests, "refresh"),
        part(deletions, "deletion"),
    ]
    present = [p for p in parts if p is not None]
    log = present[0]
    for p in present[1:]:
        log = log.unionByName(p)
    return log


def reduce_requests(log: DataFrame, *within: str) -> DataFrame:
    """One row per id, and per value of the columns ``within``, summarising its requests in seq order.

    ``_status``: the highest-seq status change; ``_toggles``: distinct toggle
    seqs; ``_edit``: the highest-seq valid edit with its seq; ``_refresh_seq``:
    the highest refresh seq; ``_deleted``: whether any deletion names the id.
    """
    kind = F.col("kind")
    seq = F.col("seq")
    is_edit = (kind == "edit") & valid_edit(F.col("job_title"), F.col("company"))
    edit = F.struct(
        F.col("job_title"),
        F.col("company"),
        F.coalesce(F.col("location"), F.lit("")).alias("location"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
        seq.alias("seq"),
    )
    return log.groupBy("id", *within).agg(
        F.max_by(F.struct("status"), F.when(kind == "status_change", seq)).alias("_status"),
        F.count_distinct(F.when(kind == "star_toggle", seq)).alias("_toggles"),
        F.max_by(edit, F.when(is_edit, seq)).alias("_edit"),
        F.max(F.when(kind == "refresh", seq)).alias("_refresh_seq"),
        F.max(kind == "deletion").alias("_deleted"),
    )


def _after_requests() -> dict[str, Column]:
    """What requests can change, as it is after them: of rows joined to their reduced requests and refreshed fields."""
    edit = F.col("_edit")
    edited = edit.isNotNull()
    refresh_seq = F.col("_refresh_seq")
    updates = {
        "status": F.when(F.col("_status").isNotNull(), F.col("_status.status")).otherwise(F.col("status")),
        "starred": flipped_star(F.col("starred"), F.col("_toggles")),
        "notes": F.when(edited, F.col("_edit.notes")).otherwise(F.col("notes")),
    }
    for field in POSTING_FIELDS:
        column = POSTING_TO_COLUMN[field]
        new = F.col(f"x_{field}")
        refreshed = refresh_seq.isNotNull() & _filled(new)
        if column in EDIT_FIELDS:
            edit_wins = edited & (~refreshed | (F.col("_edit.seq") > refresh_seq))
            updates[column] = (
                F.when(edit_wins, F.col(f"_edit.{column}"))
                .when(refreshed, new)
                .otherwise(F.col(column))
            )
        else:
            updates[column] = F.when(refreshed, new).otherwise(F.col(column))
    return updates


def apply_requests(apps: DataFrame, log: DataFrame, pages: DataFrame) -> DataFrame:
    """Apply a request log of all five kinds in global seq order.

    Per id: a deletion removes the row (later requests then have nothing to
    act on); status is the last status change; ``starred`` flips once per
    toggle; notes come from the last valid edit; title, company and location
    come from whichever is later, the last valid edit or the last refresh
    that extracted a non-empty value; the six other posting fields take any
    non-empty extracted value. Requests for unknown ids change nothing.
    """
    # One row per requested id, read below by four joins: materialised once so
    # the request log is scanned and reduced once, and broadcast when small so
    # the stored table is not shuffled.
    reduced = checked_broadcast(reduce_requests(log))
    kept = apps.join(reduced.where(F.col("_deleted")).select("id"), "id", "left_anti")
    refresh_ids = reduced.where(F.col("_refresh_seq").isNotNull() & ~F.col("_deleted")).select("id")
    fields = refreshed_fields(kept, refresh_ids, pages)
    joined = kept.join(reduced, "id", "left").join(fields, "id", "left")
    return _ordered(joined.withColumns(_after_requests()))


def changed_rows(apps: DataFrame, log: DataFrame, pages: DataFrame) -> DataFrame:
    """The rows that each ``batch`` of a log changes, as they are after it: ``apply_requests`` for successive batches at once.

    Batches are consecutive in seq order, and each is applied to what the one before left. A row has ``batch``,
    ``id``, ``deleted`` and what requests can change; its description is NULL unless the batch refreshed it.
    """
    so_far = Window.partitionBy("id").orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gone = F.coalesce(F.max("_deleted").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    reduced = reduce_requests(log, "batch").select(
        "id",
        "batch",
        F.last("_status", ignorenulls=True).over(so_far).alias("_status"),
        F.sum("_toggles").over(so_far).alias("_toggles"),
        F.last("_edit", ignorenulls=True).over(so_far).alias("_edit"),
        F.max("_refresh_seq").over(so_far).alias("_refresh_seq"),
        F.col("_refresh_seq").isNotNull().alias("_refreshed"),
        F.col("_deleted").alias("deleted"),
        gone.alias("_gone"),
    )
    fields = refreshed_fields(apps, log.where(F.col("kind") == "refresh").select("id"), pages)
    joined = apps.select("id", *SHORT).join(reduced.where(~F.col("_gone")), "id").join(fields, "id", "left")
    after = joined.withColumn("description", F.lit(None).cast("string")).withColumns(_after_requests())
    return after.select("batch", "id", "deleted", *SHORT, F.when(F.col("_refreshed"), F.col("description")).alias("description"))


def with_changed_rows(apps: DataFrame, changed: DataFrame) -> DataFrame:
    """``apps`` after all batches of its ``changed_rows``."""
    described = F.when(F.col("description").isNotNull(), F.col("batch"))
    latest = changed.groupBy("id").agg(
        F.max_by(F.struct(*SHORT), "batch").alias("_now"),
        F.max_by("description", described).alias("_description"),
        F.max("deleted").alias("_deleted"),
    )
    joined = apps.join(latest, "id", "left").where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    now = {c: F.when(F.col("_now").isNotNull(), F.col(f"_now.{c}")).otherwise(F.col(c)) for c in SHORT}
    return _ordered(joined.withColumns({**now, "description": F.coalesce("_description", "description")}))


def apply_all_requests(
    apps: DataFrame,
    status_changes: DataFrame,
    star_toggles: DataFrame,
    edits: DataFrame,
    refresh_requests: DataFrame,
    deletions: DataFrame,
    pages: DataFrame,
) -> DataFrame:
    """Apply every request of the five tables in one global seq order."""
    log = request_log(status_changes, star_toggles, edits, refresh_requests, deletions)
    return apply_requests(apps, log, pages)
