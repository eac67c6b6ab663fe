"""Batched change operators equal applying each request one at a time in seq order."""

import pytest

from applyflow.operators import changes as C
from applyflow.operators.extraction import latest_postings
from applyflow.plans import jobs
from applyflow.plans.store import VersionedTable
from applyflow.schema import APPLICATION_COLUMNS, POSTING_FIELDS, POSTING_TO_COLUMN, TABLE_SCHEMAS
from applyflow.sources.tables import read_table
from tests.conftest import data_dir

REQUEST_TABLES = ("status_changes", "star_toggles", "edits", "refresh_requests", "deletions")


@pytest.fixture(scope="module")
def odd(spark):
    root = data_dir("odd")
    tables = {n: read_table(spark, root, n) for n in ("applications", "posting_pages", *REQUEST_TABLES)}
    return tables


def replay(apps_rows, requests, extracted):
    """Apply requests one at a time in seq order (each seq once) to a dict of rows."""
    table = {r["id"]: dict(r) for r in apps_rows}
    seen = set()
    for kind, r in sorted(requests, key=lambda kr: kr[1]["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        row = table.get(r["id"])
        if row is None:
            continue
        if kind == "status_changes":
            row["status"] = r["status"]
        elif kind == "star_toggles":
            row["starred"] = 0 if row["starred"] == 1 else 1
        elif kind == "edits":
            if r["job_title"] and r["company"]:
                row["job_title"], row["company"] = r["job_title"], r["company"]
                row["location"] = r["location"] or ""
                row["notes"] = r["notes"] or ""
        elif kind == "refresh_requests":
            posting = extracted.get(row["linkedin_url"], {})
            for field in POSTING_FIELDS:
                value = posting.get(field) or ""
                if value:
                    row[POSTING_TO_COLUMN[field]] = value
        elif kind == "deletions":
            del table[r["id"]]
    return table


def as_dict(df):
    return {r["id"]: r.asDict() for r in df.select(*APPLICATION_COLUMNS).collect()}


def requests_of(tables, kinds):
    out = []
    for k in kinds:
        out.extend((k, r.asDict()) for r in tables[k].collect())
    return out


@pytest.fixture(scope="module")
def extracted(odd):
    rows = latest_postings(odd["posting_pages"]).collect()
    return {r.url: r.asDict() for r in rows}


@pytest.mark.parametrize(
    "kind, op",
    [
        ("status_changes", C.apply_status_changes),
        ("star_toggles", C.apply_star_toggles),
        ("edits", C.apply_edits),
        ("deletions", C.delete_applications),
    ],
)
def test_single_kind_equals_one_at_a_time(odd, kind, op):
    apps_rows = [r.asDict() for r in odd["applications"].collect()]
    expected = replay(apps_rows, requests_of(odd, [kind]), {})
    assert as_dict(op(odd["applications"], odd[kind])) == expected


def test_refresh_equals_one_at_a_time(odd, extracted):
    apps_rows = [r.asDict() for r in odd["applications"].collect()]
    expected = replay(apps_rows, requests_of(odd, ["refresh_requests"]), extracted)
    got = C.refresh_postings(odd["applications"], odd["refresh_requests"], odd["posting_pages"])
    assert as_dict(got) == expected


def test_all_kinds_equal_one_at_a_time(odd, extracted):
    apps_rows = [r.asDict() for r in odd["applications"].collect()]
    expected = replay(apps_rows, requests_of(odd, REQUEST_TABLES), extracted)
    got = C.apply_all_requests(odd["applications"], *[odd[k] for k in REQUEST_TABLES], odd["posting_pages"])
    assert as_dict(got) == expected


def test_status_and_edit_batches_are_idempotent(odd):
    once = C.apply_status_changes(odd["applications"], odd["status_changes"])
    twice = C.apply_status_changes(once, odd["status_changes"])
    assert as_dict(once) == as_dict(twice)
    edited = C.apply_edits(odd["applications"], odd["edits"])
    assert as_dict(C.apply_edits(edited, odd["edits"])) == as_dict(edited)


def test_toggles_cancel_across_two_batches(odd):
    twice = C.apply_star_toggles(C.apply_star_toggles(odd["applications"], odd["star_toggles"]), odd["star_toggles"])
    before = as_dict(odd["applications"])
    after = as_dict(twice)
    toggled = {r.id for r in odd["star_toggles"].collect()}
    for i, row in after.items():
        if i in toggled and before[i]["starred"] is None:
            assert row["starred"] == 0
        else:
            assert row == before[i]


def test_replay_in_batches_equals_whole_log(spark, odd, scratch):
    log = C.request_log(*[odd[k] for k in REQUEST_TABLES])
    whole = as_dict(C.apply_requests(odd["applications"], log, odd["posting_pages"]))
    batched = jobs.replay_job(spark, f"{scratch}/replay", odd["applications"], log, odd["posting_pages"], 1500)
    assert as_dict(batched) == whole
    store = VersionedTable(spark, f"{scratch}/replay")
    commits = store.commits()
    assert [m["batch"] for _, m in commits[1:]] == list(range(len(commits) - 1))
    # A rerun resumes after the last committed batch and applies nothing again.
    again = jobs.replay_job(spark, f"{scratch}/replay", odd["applications"], log, odd["posting_pages"], 1500)
    assert len(VersionedTable(spark, f"{scratch}/replay").commits()) == len(commits)
    assert as_dict(again) == whole


def test_each_replayed_version_is_written_as_the_rows_it_changes(spark, scratch):
    """40 rows and batches of 3 requests: all versions together hold no more rows than there are requests."""
    page = "<title>Acme hiring Welder in Rome | Jobs</title><section class='description'>${}0 - $90</section>"
    apps = spark.createDataFrame(
        [(i, f"u{i}", "Old", "Firm", "Here", "Text", None, "Applied", "note", *[None] * 5, i % 3 or None, None) for i in range(40)],
        TABLE_SCHEMAS["applications"],
    )
    pages = spark.createDataFrame([(i, f"u{i}", None, 200, page.format(i)) for i in range(1, 9)], "page_id long, url string, fetched_at timestamp, http_status int, html string")
    kinds = ("edit", "refresh", "star_toggle", "status_change", "refresh", "star_toggle", "edit", "deletion", "status_change")
    rows = [(k, seq, seq * 5 % 7 + 1, f"S{seq}", f"Job {seq}", "Edited" if seq % 4 else "", None, f"n{seq}") for seq, k in enumerate(kinds * 4) if k != "deletion" or seq > 20]
    log = spark.createDataFrame(rows, "kind string, seq long, id long, status string, job_title string, company string, location string, notes string")
    jobs.replay_job(spark, f"{scratch}/replay", apps, log.unionByName(log), pages, 3)
    store = VersionedTable(spark, f"{scratch}/replay")
    versions = store.commits()[1:]
    assert [m["last_seq"] for _, m in versions] == [r[1] for r in rows][2::3] + [rows[-1][1]] * bool(len(rows) % 3)
    for version, meta in versions:
        assert as_dict(store.read(version)) == as_dict(C.apply_requests(apps, log.where(log.seq <= meta["last_seq"]), pages))
    assert sum(spark.read.parquet(path).count() for path in {m["path"] for _, m in versions}) <= len(rows)


def test_replay_resumes_after_the_last_recorded_batch(spark, odd, scratch, monkeypatch):
    log = C.request_log(*[odd[k] for k in REQUEST_TABLES])
    given = (spark, f"{scratch}/replay", odd["applications"], log, odd["posting_pages"], 500)
    write, written = VersionedTable.commit_changes, []

    def stop_at_the_second(store, changed, metas):
        if written:
            raise KeyboardInterrupt
        written.append(metas[-1]["batch"])
        return write(store, changed, metas)

    monkeypatch.setattr(VersionedTable, "commit_changes", stop_at_the_second)
    with pytest.raises(KeyboardInterrupt):
        jobs.replay_job(*given)
    monkeypatch.setattr(VersionedTable, "commit_changes", write)
    assert VersionedTable(spark, given[1]).latest()[1]["batch"] == written[0]
    assert as_dict(jobs.replay_job(*given)) == as_dict(C.apply_requests(odd["applications"], log, odd["posting_pages"]))
    batches = [m["batch"] for _, m in VersionedTable(spark, given[1]).commits()[1:]]
    assert batches == list(range(len(batches))) and len(batches) > written[0] + 1


def test_apply_job_resumes_without_reapplying(spark, odd, scratch):
    log = C.request_log(*[odd[k] for k in REQUEST_TABLES])
    root = f"{scratch}/apply"
    first = as_dict(jobs.apply_requests_job(spark, root, odd["applications"], log, odd["posting_pages"]))
    second = as_dict(jobs.apply_requests_job(spark, root, odd["applications"], log, odd["posting_pages"]))
    assert first == second
    store = VersionedTable(spark, root)
    assert len(store.commits()) == 2
    assert store.latest()[1]["applied_seq"] == max(r.seq for r in log.collect())


def test_stores_adopt_an_existing_table(spark, odd, scratch):
    path = f"{data_dir('odd')}/applications.parquet"
    log = C.request_log(*[odd[k] for k in REQUEST_TABLES])
    root = f"{scratch}/adopted"
    out = as_dict(jobs.apply_requests_job(spark, root, path, log, odd["posting_pages"]))
    store = VersionedTable(spark, root)
    assert store.commits()[0][1]["path"] == path and store.commits()[0][1]["adopted"]
    assert as_dict(store.read(0)) == as_dict(odd["applications"])
    assert out == as_dict(C.apply_requests(odd["applications"], log, odd["posting_pages"]))


def test_refresh_is_idempotent(odd):
    once = C.refresh_postings(odd["applications"], odd["refresh_requests"], odd["posting_pages"])
    twice = C.refresh_postings(once, odd["refresh_requests"], odd["posting_pages"])
    assert as_dict(twice) == as_dict(once)
