"""The application listing: filters, search, the four sort orders and date groups.

Sorted outputs carry their position as data. Positions come from a range
shuffle and per-partition offsets (``with_position``), never from a window
over all rows, and ranks inside date groups are computed in bounded chunks so
that one very busy day does not land in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applyflow.functions.dates import days_since, display_status, stale_level
from applyflow.functions.joins import checked_broadcast
from applyflow.functions.ordering import rank_within_groups, with_position
from applyflow.functions.text import matches_term
from applyflow.schema import APPLICATION_COLUMNS

SORTS = ("date", "company", "status", "starred")

# Pipeline stage of interest for the status order; other statuses get no rank
# and sort first.
STATUS_RANK = (("Interviewing", 1), ("Offer", 2), ("Applied", 3), ("Rejected", 4), ("Withdrawn", 5))


def filter_status(apps: DataFrame, status: str) -> DataFrame:
    """Rows whose status equals ``status`` exactly; '' keeps every row."""
    return apps.where(F.col("status") == F.lit(status)) if status else apps


def search_applications(apps: DataFrame, term: str) -> DataFrame:
    """Rows whose company or job title contains ``term`` as a LIKE pattern; '' keeps all."""
    if not term:
        return apps
    return apps.where(matches_term(F.col("company"), term) | matches_term(F.col("job_title"), term))


def with_days_since(apps: DataFrame, as_of: dt.date) -> DataFrame:
    """Add ``days_since``: whole days from ``date_applied`` to ``as_of``."""
    return apps.withColumn("days_since", days_since(as_of).cast("int"))


def stale_applications(apps: DataFrame, as_of: dt.date) -> DataFrame:
    """Per row: id, days_since and the staleness band for rows at Applied."""
    age = days_since(as_of).cast("int")
    return apps.select("id", age.alias("days_since"), stale_level(F.col("status"), age).alias("stale_level"))


def _shown() -> list[Column]:
    return [display_status(F.col("status")).alias("display_status"), F.to_date(F.col("created_at")).alias("date_added")]


def display_fields(apps: DataFrame) -> DataFrame:
    """Per row: the status shown to users and the date the row was added."""
    return apps.select("id", *_shown())


def status_rank() -> Column:
    """1 to 5 for the known statuses in stage-of-interest order, NULL otherwise."""
    rank = None
    for name, r in STATUS_RANK:
        rank = (F.when if rank is None else rank.when)(F.col("status") == F.lit(name), F.lit(r))
    return rank


def sort_keys(sort: str) -> list[Column]:
    """The total order of one of the four sorts; an unknown name means date."""
    newest = F.col("date_applied").desc()
    tie = F.col("id").asc()
    if sort == "company":
        return [F.col("company").asc(), newest, tie]
    if sort == "status":
        return [status_rank().asc_nulls_first(), newest, tie]
    if sort == "starred":
        return [F.col("starred").desc_nulls_last(), newest, tie]
    return [newest, F.col("created_at").desc_nulls_last(), tie]


def sorted_positions(apps: DataFrame, sort: str) -> DataFrame:
    """``(pos, id)`` of every row in the flat order of ``sort``."""
    keyed = apps.select("id", "date_applied", *_key_columns(sort))
    return with_position(keyed, sort_keys(sort)).select("pos", "id")


def sort_by_date(apps: DataFrame) -> DataFrame:
    """Newest date first, then newest creation time."""
    return sorted_positions(apps, "date")


def sort_by_company(apps: DataFrame) -> DataFrame:
    """Company by code point, then newest date."""
    return sorted_positions(apps, "company")


def sort_by_status(apps: DataFrame) -> DataFrame:
    """Unknown statuses first, then Interviewing, Offer, Applied, Rejected, Withdrawn."""
    return sorted_positions(apps, "status")


def sort_by_starred(apps: DataFrame) -> DataFrame:
    """Starred first, then unstarred, then NULL; newest date within each."""
    return sorted_positions(apps, "starred")


def group_by_date(apps: DataFrame, sort: str = "date", keep: tuple[str, ...] = ()) -> DataFrame:
    """Group the flat order of ``sort`` by ``date_applied``.

    Groups are numbered by the flat position of their first row, rows keep
    their flat order inside a group, and each row carries its group's size.
    """
    needed = list(dict.fromkeys(["id", "date_applied", *keep, *_key_columns(sort)]))
    flat = with_position(apps.select(*needed), sort_keys(sort))
    if sort in SORTS and sort != "date":
        ranked = rank_within_groups(flat, ["date_applied"], first_col="group_first_pos")
    else:
        # The date order keeps each date's rows contiguous, so a row's place in
        # its group is its distance from the group's first position: one small
        # aggregate per date instead of a window over the rows.
        per_date = flat.groupBy("date_applied").agg(
            F.min("pos").alias("group_first_pos"), F.count(F.lit(1)).alias("group_size")
        )
        ranked = flat.join(
            checked_broadcast(per_date.withColumnRenamed("date_applied", "_d")),
            F.col("date_applied").eqNullSafe(F.col("_d")),
        ).withColumn("pos_in_group", (F.col("pos") - F.col("group_first_pos") + 1).cast("int")).drop("_d")
    groups = ranked.select("date_applied", "group_first_pos").distinct()
    numbered = with_position(groups, [F.col("group_first_pos").asc()], pos_col="group_pos").select(
        F.col("date_applied").alias("_gdate"), "group_pos"
    )
    joined = ranked.join(checked_broadcast(numbered), F.col("date_applied").eqNullSafe(F.col("_gdate")))
    return joined.select(
        "id",
        "date_applied",
        F.col("group_pos").cast("int").alias("group_pos"),
        "pos_in_group",
        F.col("group_size").cast("long").alias("group_size"),
        *keep,
    )


def _key_columns(sort: str) -> list[str]:
    extra = {"company": ["company"], "status": ["status"], "starred": ["starred"]}
    return extra.get(sort, ["created_at"])


def list_applications(
    apps: DataFrame, as_of: dt.date, status: str = "", search: str = "", sort: str = "date"
) -> DataFrame:
    """The whole listing: filters, one sort, date groups, age and staleness.

    The order shown to users is ``group_pos`` then ``pos_in_group``.
    """
    rows = search_applications(filter_status(apps, status), search)
    grouped = group_by_date(rows, sort, keep=("status",))
    age = days_since(as_of).cast("int")
    return grouped.select(
        "id",
        "date_applied",
        "group_pos",
        "pos_in_group",
        "group_size",
        age.alias("days_since"),
        stale_level(F.col("status"), age).alias("stale_level"),
    )


def listing_with_display(
    apps: DataFrame, as_of: dt.date, status: str = "", search: str = "", sort: str = "date"
) -> DataFrame:
    """The listing as users see it: whole stored rows with place, age, shown status and date added, in order.

    Only the ids and keys are sorted and numbered; the rows' texts then move once, to their places.
    """
    places = list_applications(apps, as_of, status, search, sort).drop("date_applied")
    rows = apps.select(*APPLICATION_COLUMNS).join(places, "id")
    place = ("group_pos", "pos_in_group", "group_size", "days_since", "stale_level")
    return rows.select(*APPLICATION_COLUMNS, *place, *_shown()).orderBy("group_pos", "pos_in_group")


def edit_form_rows(apps: DataFrame, edits: DataFrame) -> DataFrame:
    """The whole stored row for each distinct id that an edit names, as the edit form opens with it."""
    return lookup_by_id(apps, edits, tuple(c for c in APPLICATION_COLUMNS if c != "id"))


def applications_on(apps: DataFrame, day: dt.date) -> DataFrame:
    """One day's rows as ``(pos, id)``, most recently created first."""
    rows = apps.where(F.col("date_applied") == F.lit(day)).select("id", "created_at")
    return with_position(rows, [F.col("created_at").desc_nulls_last(), F.col("id").asc()]).select(
        "pos", "id"
    )


def lookup_by_id(
    apps: DataFrame, ids: DataFrame, columns: tuple[str, ...] = ("date_applied", "linkedin_url")
) -> DataFrame:
    """For each distinct id: whether it is stored, and the chosen columns of its row (NULL if not)."""
    wanted = checked_broadcast(ids.select("id").distinct())
    # The stored table is filtered to the wanted ids as it is scanned.
    stored = apps.join(wanted, "id", "left_semi").select(F.col("id").alias("_sid"), *columns)
    return wanted.join(stored, F.col("id") == F.col("_sid"), "left").select(
        "id", F.col("_sid").isNotNull().alias("found"), *columns
    )


def follow_up_queue(apps: DataFrame, as_of: dt.date) -> DataFrame:
    """Applications waiting at Applied for two weeks or more, longest-waiting first.

    Turns the staleness bands into a work list: ``pos`` from 1 by days since
    applying (descending), then id; with company, title, date, days and band.
    """
    age = days_since(as_of).cast("int")
    rows = apps.select(
        "id", "company", "job_title", "date_applied", age.alias("days_since"),
        stale_level(F.col("status"), age).alias("stale_level"),
    ).where(F.col("stale_level") != "none")
    ordered = with_position(rows, [F.col("days_since").desc(), F.col("id").asc()])
    return ordered.select("pos", "id", "company", "job_title", "date_applied", "days_since", "stale_level")
