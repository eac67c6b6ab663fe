"""Data-quality and history reports: duplicates, orphans, coverage, stage moves.

None of these windows over a whole application's history: an application
can receive a large share of all change requests, so per-id work is done
with partial aggregates or with joins on a unique global position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from applyflow.functions.dates import utc_day
from applyflow.functions.components import connected_components
from applyflow.functions.joins import checked_broadcast
from applyflow.functions.ordering import rank_within_groups, running_in_groups, with_position
from applyflow.operators.changes import request_log, valid_edit
from applyflow.operators.extraction import extract_postings, usable_page
from applyflow.operators.ingest import first_new_submissions, validate_submissions
from applyflow.schema import POSTING_FIELDS

RESPONSE_ANSWERS = ("Interviewing", "Offer", "Rejected")
# Amounts inside salary text: '$', digits and commas, optionally '.' and digits.
AMOUNT_PATTERN = r"(?U)\$[\d,]+(?:\.\d+)?"


def duplicate_url_report(apps: DataFrame) -> DataFrame:
    """URLs held by two or more stored rows, with their row count and ids.

    Rows are counted per URL first (a partial aggregate); ids are gathered
    only for the URLs that repeat.
    """
    counts = apps.groupBy(F.col("linkedin_url").alias("url")).agg(F.count(F.lit(1)).alias("n"))
    repeated = counts.where(F.col("n") >= 2)
    rows = apps.select(F.col("linkedin_url").alias("url"), "id").join(repeated.select("url"), "url", "left_semi")
    ids = rows.groupBy("url").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return repeated.join(ids, "url").select("url", "n", "ids")


def orphan_requests(
    apps: DataFrame,
    status_changes: DataFrame,
    star_toggles: DataFrame,
    edits: DataFrame,
    refresh_requests: DataFrame,
    deletions: DataFrame,
) -> DataFrame:
    """Each distinct request whose id matches no stored row.

    The distinct requested ids (a partial aggregate, so an id named by a large
    share of requests is one row per task) are checked against the table
    first; only requests for the unmatched ids are then kept.
    """
    log = request_log(status_changes, star_toggles, edits, refresh_requests, deletions).select("kind", "seq", "id")
    orphan_ids = checked_broadcast(log.select("id").distinct().join(apps.select("id"), "id", "left_anti"))
    return log.join(orphan_ids, "id", "left_semi").dropDuplicates(["kind", "seq"]).select("kind", "seq", "id")


def page_coverage(apps: DataFrame, pages: DataFrame) -> DataFrame:
    """Per stored row: fetches of its URL, the latest fetch and whether it is usable."""
    # Only a flag of each page is aggregated, never its text.
    fetches = pages.select("url", "page_id", usable_page(pages).alias("ok"))
    per_url = fetches.groupBy("url").agg(
        F.count(F.lit(1)).alias("pages"), F.max("page_id").alias("latest_page_id"), F.max_by("ok", "page_id").alias("latest_ok")
    )
    joined = apps.select("id", "linkedin_url").join(
        per_url, F.col("linkedin_url") == F.col("url"), "left"
    )
    return joined.select(
        "id",
        F.coalesce(F.col("pages"), F.lit(0)).cast("long").alias("pages"),
        "latest_page_id",
        "latest_ok",
    )


def status_transitions(apps: DataFrame, changes: DataFrame) -> DataFrame:
    """Counts of (from, to) status moves, replaying changes from each stored status.

    Changes are numbered by (id, seq) across the whole table; a change's
    predecessor is the change one position earlier when it has the same id.
    That is an equi-join on a unique position, so a very busy application
    does not put its whole history into one task. Only each id's first
    change needs the stored status, one row per id.
    """
    requested = checked_broadcast(changes.select("id").distinct())
    stored = checked_broadcast(apps.join(requested, "id", "left_semi").select("id", F.col("status").alias("_stored")))
    moves = (
        changes.select("seq", "id", "status")
        .dropDuplicates(["seq"])
        .join(stored.select("id"), "id", "left_semi")
    )
    numbered = with_position(moves, [F.col("id").asc(), F.col("seq").asc()])
    previous = numbered.select(
        (F.col("pos") + 1).alias("pos"), F.col("id").alias("_prev_id"), F.col("status").alias("_prev")
    )
    linked = numbered.join(previous, "pos", "left")
    follows = F.col("_prev_id") == F.col("id")
    later = linked.where(follows).select(F.col("_prev").alias("from_status"), F.col("status").alias("to_status"))
    first = (
        linked.where(F.col("_prev_id").isNull() | ~follows)
        .join(stored, "id")
        .select(F.col("_stored").alias("from_status"), F.col("status").alias("to_status"))
    )
    return (
        later.unionByName(first)
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def status_history(apps: DataFrame, changes: DataFrame, part_stays: int = 1_000_000) -> DataFrame:
    """Per stored row: its stays in a status, in order, with the time each began and ended.

    The first stay has the stored status and no known beginning. A change to the
    status already held starts no stay. A request takes effect when it is handled,
    in seq order, so a stay begins at the latest request time seen so far.
    """
    requested = checked_broadcast(changes.select("id").distinct())
    stored = checked_broadcast(apps.join(requested, "id", "left_semi").select("id", F.col("status").alias("_stored")))
    moves = changes.select("id", "seq", "status", "requested_at").join(stored, "id")
    moves = running_in_groups(moves, ["id"], "seq", last=["status", "seq"], highest=["requested_at"])
    copied = F.col("last_seq").eqNullSafe(F.col("seq"))  # copies of a change follow each other
    held = F.coalesce("last_status", "_stored")
    begun = moves.where(~copied & ~held.eqNullSafe(F.col("status"))).select(
        "id", "seq", "status", F.col("highest_requested_at").alias("valid_from")
    )
    ranked = rank_within_groups(begun.checkpoint(), ["id"], "seq")
    later = ranked.select("id", (F.col("pos_in_group") + 1).alias("pos"), "status", "valid_from")
    first = apps.select("id", F.lit(1).alias("pos"), "status", F.lit(None).cast("timestamp").alias("valid_from"))
    # A stay ends when the next one begins. Windows cover a bounded part of an application's stays; the first stay of
    # a part also stands at the end of the part before.
    part = F.floor((F.col("pos") - 1) / F.lit(part_stays))
    parts = F.when((F.col("pos") > 1) & ((F.col("pos") - 1) % part_stays == 0), F.array(part, part - 1)).otherwise(F.array(part))
    following = Window.partitionBy("id", "_part").orderBy("pos").rangeBetween(1, 1)
    stays = first.unionByName(later).withColumn("_part", F.explode(parts))
    return stays.withColumn("valid_to", F.first("valid_from").over(following)).where(F.col("_part") == part).drop("_part")


def posting_changes(pages: DataFrame) -> DataFrame:
    """Each posting field that a later fetch of the same URL shows with another text.

    A field's known value is the last text found for it, so failed fetches and
    pages without the field change nothing. Descriptions are not compared.
    """
    fields = [f for f in POSTING_FIELDS if f != "description"]
    postings = extract_postings(pages, keep=("page_id", "url", "fetched_at"))
    found = postings.select("page_id", "url", "fetched_at", *[F.nullif(F.col(f), F.lit("")).alias(f) for f in fields])
    # Written once: the values are read for each chunk's end and for each page.
    known = running_in_groups(found.checkpoint(), ["url"], "page_id", last=fields)
    pairs = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f"last_{f}").alias("old_value"), F.col(f).alias("new_value")) for f in fields]
    )
    rows = known.select("page_id", "url", "fetched_at", F.inline(pairs))
    # A comparison with NULL is not true, so unknown and missing values give no row.
    return rows.where(F.col("old_value") != F.col("new_value")).select(
        "page_id", "field", "url", "fetched_at", "old_value", "new_value"
    )


def request_outcomes(apps: DataFrame, subs: DataFrame, log: DataFrame) -> DataFrame:
    """What became of each form and change request when all are handled in seq order.

    A form is applied, a duplicate, or rejected for its reason; a change is applied, invalid, or
    finds no row, be it unknown or deleted before. ``log`` has the five kinds of change request.
    """
    forms = validate_submissions(subs).select("seq", "reject_reason")
    added = first_new_submissions(subs, apps, log.where(F.col("kind") == "deletion")).select("seq", F.lit("applied").alias("_added"))
    form_rows = forms.join(added, "seq", "left").select(
        "seq", F.lit("submission").alias("kind"), F.coalesce("reject_reason", "_added", F.lit("duplicate")).alias("outcome")
    )
    requested = log.groupBy("id").agg(F.min(F.when(F.col("kind") == "deletion", F.col("seq"))).alias("_deleted"))
    stored = checked_broadcast(checked_broadcast(requested).join(apps.select("id"), "id", "left_semi").withColumn("_stored", F.lit(True)))
    there = F.col("_stored").isNotNull() & (F.col("_deleted").isNull() | (F.col("seq") <= F.col("_deleted")))
    invalid = (F.col("kind") == "edit") & ~valid_edit(F.col("job_title"), F.col("company"))
    change_rows = log.dropDuplicates(["seq"]).join(stored, "id", "left").select(
        "seq", "kind", F.when(invalid, "invalid").when(there, "applied").otherwise("not_found").alias("outcome")
    )
    return form_rows.unionByName(change_rows)


def days_to_first_response(apps: DataFrame, changes: DataFrame) -> DataFrame:
    """Per application with an answer: the earliest answer and its delay in days."""
    answers = changes.where(
        F.col("status").isin(*RESPONSE_ANSWERS) & F.col("requested_at").isNotNull()
    )
    first = answers.groupBy("id").agg(
        F.min_by(F.struct("status", "requested_at"), F.struct("requested_at", "seq")).alias("_r")
    )
    return apps.select("id", "date_applied").join(first, "id").select(
        "id",
        F.col("_r.status").alias("response_status"),
        F.datediff(utc_day(F.col("_r.requested_at")), F.col("date_applied")).cast("int").alias("days"),
    )


def salary_bounds(apps: DataFrame) -> DataFrame:
    """Per row with salary text: the first two dollar amounts as numbers."""
    rows = apps.where(F.col("salary").isNotNull() & (F.col("salary") != F.lit("")))
    amounts = F.regexp_extract_all(F.col("salary"), F.lit(AMOUNT_PATTERN), 0)

    def amount(i: int):
        text = F.regexp_replace(F.get(amounts, i), r"[$,]", "")
        return F.when(F.size(amounts) >= 2, text.try_cast("double"))

    return rows.select("id", amount(0).alias("low"), amount(1).alias("high"))


def company_links(*tables: DataFrame) -> DataFrame:
    """Edges ``(company, anchor)`` linking companies recorded for the same URL.

    Every non-empty company of a URL is linked to that URL's smallest company
    (a star, not all pairs), which connects exactly the same companies with
    one edge per (URL, company).
    """
    pairs = None
    for t in tables:
        part = t.select(F.col("linkedin_url").alias("url"), "company")
        pairs = part if pairs is None else pairs.unionByName(part)
    pairs = pairs.where(F.col("company").isNotNull() & (F.col("company") != F.lit(""))).distinct()
    anchors = pairs.groupBy("url").agg(F.min("company").alias("anchor"))
    edges = pairs.join(anchors, "url").where(F.col("company") != F.col("anchor"))
    return edges.select("company", "anchor").distinct()


def company_name_groups(apps: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per linked company value: the smallest company value of its group."""
    edges = company_links(apps, legacy)
    groups = connected_components(edges, "company", "anchor")
    return groups.select(F.col("node").alias("company"), F.col("label").alias("group_id"))


def company_response_times(apps: DataFrame, changes: DataFrame, kll_k: int = 800) -> DataFrame:
    """Per company: applications with an answer and the approximate median days to it.

    Builds on ``days_to_first_response``; the median comes from a KLL sketch
    per company (mergeable across tasks), so a company with a large share of
    rows is never gathered into one buffer. The value returned is one of the
    company's own day counts, within about 0.2% of its rank.
    """
    delays = days_to_first_response(apps, changes).join(apps.select("id", "company"), "id")
    sketches = delays.groupBy("company").agg(
        F.count(F.lit(1)).alias("responses"),
        F.kll_sketch_agg_bigint(F.col("days").cast("long"), kll_k).alias("_s"),
    )
    return sketches.select(
        "company",
        "responses",
        F.kll_sketch_get_quantile_bigint("_s", F.lit(0.5)).cast("int").alias("median_days"),
    )
