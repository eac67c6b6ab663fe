"""Requests that arrive after others with higher seqs, and small sides of joins."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from applyflow.functions.components import first_labels, improve_labels
from applyflow.functions.joins import checked_broadcast, table_bytes
from applyflow.operators import approx, changes, extraction, listing, quality
from applyflow.plans import jobs
from applyflow.plans.store import VersionedTable
from applyflow.sources.tables import read_applications, read_table, table_path
from tests.compare import rows_of
from tests.conftest import data_dir

NOW = dt.datetime(2025, 2, 1)
REQUESTS = ("status_changes", "star_toggles", "edits", "refresh_requests", "deletions")


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_change_requests_may_come_in_any_order(spark, root, scratch):
    apps, pages = table_path(root, "applications"), read_table(spark, root, "posting_pages")
    log = changes.request_log(*[read_table(spark, root, n) for n in REQUESTS])
    whole = jobs.apply_requests_job(spark, f"{scratch}/whole", apps, log, pages)
    for part in range(3):
        some = log.where(F.pmod(F.hash("seq"), F.lit(3)) == part)
        split = jobs.apply_requests_job(spark, f"{scratch}/split", apps, some, pages)
    assert rows_of(split.collect()) == rows_of(whole.collect())
    again = jobs.apply_requests_job(spark, f"{scratch}/split", apps, log, pages)
    assert rows_of(again.collect()) == rows_of(whole.collect())
    assert VersionedTable(spark, f"{scratch}/split").latest()[0] == 3


def test_forms_may_come_in_any_order(spark, root, scratch):
    apps, pages = table_path(root, "applications"), read_table(spark, root, "posting_pages")
    subs = read_table(spark, root, "submissions")

    def rejects(path):
        metas = [m for _, m in VersionedTable(spark, path).commits() if "quarantine" in m]
        return sorted({r.seq for m in metas for r in spark.read.parquet(m["quarantine"]).collect()})

    whole, _ = jobs.ingest_job(spark, f"{scratch}/whole", apps, subs, pages, NOW)
    urls = set()
    for part in (2, 0, 1):
        some = subs.where(F.pmod(F.hash("seq"), F.lit(3)) == part)
        added, _ = jobs.ingest_job(spark, f"{scratch}/split", apps, some, pages, NOW)
        urls |= {r.linkedin_url for r in added.collect()}
    assert urls == {r.linkedin_url for r in whole.collect()}
    assert rejects(f"{scratch}/split") == rejects(f"{scratch}/whole")
    assert jobs.ingest_job(spark, f"{scratch}/split", apps, subs, pages, NOW)[0].count() == 0


@pytest.mark.parametrize("companies", [[""], ["", "a"], ["", "a", "b", "b"]])
def test_blank_company_counts_in_the_estimate(spark, companies):
    df = spark.createDataFrame([(c,) for c in companies], "company string")
    assert round(approx.approx_distinct_companies(df).first().cnt) == len(set(companies))


def test_wide_rows_are_not_broadcast(spark):
    wide = spark.createDataFrame([(i, "x" * 10_000, ["y" * 100]) for i in range(20)], "id long, text string, more array<string>")
    assert 200_000 < table_bytes(wide) < 220_000
    other = spark.range(30).select("id")
    joined = other.join(checked_broadcast(wide, max_bytes=100_000, beyond="shuffle_hash"), "id")
    assert "ShuffledHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()
    assert joined.count() == 20
    assert "BroadcastHashJoin" in other.join(checked_broadcast(wide), "id")._jdf.queryExecution().sparkPlan().toString()


def test_pages_are_neither_sorted_nor_aggregated(spark, root):
    latest = extraction.latest_pages(read_table(spark, root, "posting_pages"))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if ("Sort" in x or "Aggregate" in x) and "html" in x]
    coverage = quality.page_coverage(read_applications(spark, root), read_table(spark, root, "posting_pages"))
    assert "SortAggregate" not in coverage._jdf.queryExecution().executedPlan().toString()


def test_long_chains_of_names_need_few_rounds(spark):
    order = [(i * 617) % 1000 for i in range(1000)]  # a shuffled chain
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    labels, rounds = first_labels(links), 0
    while rounds < 15:
        labels, rounds = improve_labels(links, labels).checkpoint(), rounds + 1
        if labels.where("label != was").isEmpty():
            break
    assert rounds < 15 and {r.label for r in labels.collect()} == {0}


def test_edit_form_and_listing_rows(spark, root):
    apps, edits = read_applications(spark, root), read_table(spark, root, "edits")
    stored, named = {r.id: r for r in apps.collect()}, {r.id for r in edits.collect()}
    rows = listing.edit_form_rows(apps, edits).collect()
    assert {r.id for r in rows} == named and len(rows) == len(named)
    assert all(r.found == (r.id in stored) for r in rows)
    assert all(r.notes == stored[r.id].notes and r.created_at == stored[r.id].created_at for r in rows if r.found)
    shown = listing.listing_with_display(apps, dt.date(2024, 3, 15), sort="company").collect()
    places = {r.id: (r.group_pos, r.pos_in_group) for r in listing.list_applications(apps, dt.date(2024, 3, 15), sort="company").collect()}
    assert [(r.group_pos, r.pos_in_group) for r in shown] == sorted(places.values()) and len(shown) == len(stored)
    assert all(places[r.id] == (r.group_pos, r.pos_in_group) and r.status == stored[r.id].status for r in shown)


def test_refresh_report_tells_what_a_refresh_changes(spark, root):
    apps, pages = read_applications(spark, root), read_table(spark, root, "posting_pages")
    requests = read_table(spark, root, "refresh_requests")
    after_all = changes.refresh_postings(apps, requests, pages)
    before, after = ({r.id: r.asDict() for r in df.collect()} for df in (apps, after_all))
    report = changes.refresh_report(apps, requests, pages).collect()
    assert {r.id for r in report} == {r.id for r in requests.collect()} & before.keys()
    for r in report:
        for name, changed in r.asDict().items():
            if name != "id":
                column = name.removesuffix("_changed")
                assert changed == (before[r.id][column] != after[r.id][column])
    assert not any(any(list(r)[1:]) for r in changes.refresh_report(after_all, requests, pages).collect())
