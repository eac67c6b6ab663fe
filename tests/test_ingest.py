"""Validation, duplicate rules and the restartable ingest job (form values are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from applyflow.operators import ingest as I
from applyflow.operators.extraction import latest_postings
from applyflow.plans import jobs
from applyflow.plans.store import VersionedTable
from applyflow.schema import APPLICATION_COLUMNS, POSTING_PAGES_SCHEMA, SUBMISSIONS_SCHEMA
from applyflow.sources.tables import apply_defaults, read_table
from tests.conftest import data_dir

NOW = dt.datetime(2025, 2, 1)


def subs_of(spark, rows):
    full = [(s, u, d, t, c, l, n, None) for s, u, d, t, c, l, n in rows]
    return spark.createDataFrame(full, SUBMISSIONS_SCHEMA)


def stored(spark, urls):
    rows = spark.createDataFrame(
        [(i + 1, u, "T", "C", dt.date(2023, 1, 1), "Applied") for i, u in enumerate(urls)],
        "id BIGINT, linkedin_url STRING, job_title STRING, company STRING, date_applied DATE, status STRING",
    )
    return apply_defaults(rows, NOW)


def test_reject_reasons(spark):
    rows = [
        (1, "u1", "2023-03-05", None, None, None, None),
        (2, None, "2023-03-05", "", "", "", ""),
        (3, "", "2023-03-05", "", "", "", ""),
        (4, "u4", "2023-02-30", "", "", "", ""),
        (5, "u5", "2023/03/05", "", "", "", ""),
        (6, "u6", "2023-3-5", "", "", "", ""),
        (7, "u7", " 2023-03-05", "", "", "", ""),
        (8, "u8", "", "", "", "", ""),
        (9, "u9", None, "", "", "", ""),
        (10, " ", "2024-02-29", " ", "", "", ""),
        (10, " ", "2024-02-29", " ", "", "", ""),
    ]
    got = {r.seq: r for r in I.validate_submissions(subs_of(spark, rows)).collect()}
    assert len(got) == 10
    reasons = {s: r.reject_reason for s, r in got.items()}
    assert reasons == {
        1: None, 2: "missing_url", 3: "missing_url", 4: "bad_date", 5: "bad_date",
        6: "bad_date", 7: "bad_date", 8: "bad_date", 9: "bad_date", 10: None,
    }
    assert got[1].date_applied == dt.date(2023, 3, 5) and got[1].job_title == ""
    assert got[10].date_applied == dt.date(2024, 2, 29) and got[10].job_title == " "
    assert got[4].date_applied is None


def test_first_new_url_per_batch(spark):
    subs = subs_of(
        spark,
        [
            (1, "u1", "2023-01-01", "", "", "", ""),
            (2, "u1/", "2023-01-01", "", "", "", ""),
            (3, "u9", "2023-01-01", "", "", "", ""),
            (4, "u9", "2023-01-01", "", "", "", ""),
        ],
    )
    kept = I.reject_duplicate_submissions(subs, stored(spark, ["u1"]))
    assert sorted(tuple(r) for r in kept.collect()) == [(2, "u1/"), (3, "u9")]


def test_typed_values_override_extracted(spark):
    page = '<title>Role - Firm | Jobs</title><span class="topcard__flavor--bullet">Paris</span>'
    pages = spark.createDataFrame([(1, "u5", None, 200, page), (2, "u6", None, 200, page)], POSTING_PAGES_SCHEMA)
    subs = subs_of(
        spark,
        [(10, "u5", "2023-05-01", " ", "", "Rome", "n"), (11, "u6", "2023-05-01", "", "Own", "", None)],
    )
    rows = {r.linkedin_url: r for r in I.ingest_submissions(stored(spark, ["u1"]), subs, pages, 100, NOW).collect()}
    assert (rows["u5"].job_title, rows["u5"].company, rows["u5"].location, rows["u5"].notes) == (" ", "Firm", "Rome", "n")
    assert (rows["u6"].job_title, rows["u6"].company, rows["u6"].location, rows["u6"].notes) == ("Role", "Own", "Paris", "")
    assert rows["u5"].id == 101 and rows["u6"].id == 102
    assert rows["u5"].status == "Applied" and rows["u5"].starred == 0 and rows["u5"].created_at == NOW


def test_kept_rows_block_a_second_run(spark):
    root = data_dir("odd")
    apps = read_table(spark, root, "applications")
    subs = read_table(spark, root, "submissions")
    pages = read_table(spark, root, "posting_pages")
    added = I.ingest_submissions(apps, subs, pages, 10**9, NOW)
    assert added.count() == added.select("linkedin_url").distinct().count()
    grown = apps.unionByName(added.select(*APPLICATION_COLUMNS))
    assert I.reject_duplicate_submissions(subs, grown).count() == 0


def test_ingest_job_rerun_adds_nothing(spark, scratch):
    root = data_dir("odd")
    apps = read_table(spark, root, "applications")
    subs = read_table(spark, root, "submissions")
    pages = read_table(spark, root, "posting_pages")
    store_root = f"{scratch}/ingest"
    added, hw = jobs.ingest_job(spark, store_root, apps, subs, pages, NOW, high_water=10**9)
    n = added.count()
    assert n > 0 and hw == 10**9 + n
    again, hw2 = jobs.ingest_job(spark, store_root, apps, subs, pages, NOW)
    assert again.count() == 0 and hw2 == hw
    store = VersionedTable(spark, store_root)
    assert store.read().count() == apps.count() + n
    quarantine = spark.read.parquet(store.latest()[1]["quarantine"])
    assert quarantine.where(F.col("reject_reason").isNull()).count() == 0
    assert quarantine.count() == I.validate_submissions(subs).where(F.col("reject_reason").isNotNull()).count()


def test_ingest_matches_a_plain_python_version(spark):
    root = data_dir("odd")
    apps = read_table(spark, root, "applications")
    subs = read_table(spark, root, "submissions")
    pages = read_table(spark, root, "posting_pages")
    stored_urls = {r.linkedin_url for r in apps.select("linkedin_url").collect()}
    latest = {r.url: r.asDict() for r in latest_postings(pages).collect()}
    firsts = {}
    for r in sorted({r.seq: r for r in subs.collect()}.values(), key=lambda r: r.seq):
        url, text = r.linkedin_url, r.date_applied
        if not url:
            continue
        try:
            day = dt.date.fromisoformat(text) if text and len(text) == 10 and text[4] == "-" and text[7] == "-" else None
        except ValueError:
            day = None
        if day is None or url in stored_urls or url in firsts:
            continue
        firsts[url] = (r, day)
    expected = {}
    for url, (r, day) in firsts.items():
        page = latest.get(url, {})
        expected[url] = dict(
            job_title=r.job_title or page.get("title") or "",
            company=r.company or page.get("company") or "",
            location=r.location or page.get("location") or "",
            description=page.get("description") or "",
            date_applied=day,
            notes=r.notes or "",
            salary=page.get("salary") or "",
            status="Applied",
            starred=0,
            seq=r.seq,
        )
    got = I.ingest_rows(apps, subs, pages, 10**9, NOW).collect()
    assert {r.linkedin_url for r in got} == set(expected)
    for r in got:
        e = expected[r.linkedin_url]
        assert {k: r[k] for k in e} == e
    by_seq = sorted(got, key=lambda r: r.seq)
    assert [r.id for r in by_seq] == list(range(10**9 + 1, 10**9 + 1 + len(got)))
