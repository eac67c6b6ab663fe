"""Forms and change requests handled in one seq order, against a plain replay one at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from applyflow.functions.ordering import running_in_groups
from applyflow.operators import changes, quality
from applyflow.operators.extraction import extract_postings
from applyflow.operators.ingest import validate_submissions
from applyflow.plans import jobs
from applyflow.schema import POSTING_FIELDS
from applyflow.sources.tables import read_applications, read_table
from tests.compare import rows_of
from tests.conftest import data_dir

NOW = dt.datetime(2025, 2, 1)
REQUESTS = ("status_changes", "star_toggles", "edits", "refresh_requests", "deletions")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, spark):
    root = data_dir(request.param)
    out = {n: read_table(spark, root, n) for n in ("submissions", "posting_pages", *REQUESTS)}
    apps = read_applications(spark, root)
    # Free some URLs, so that later forms for them count: made up for the test.
    taken = apps.join(out["submissions"].where("seq % 2 = 0").select("linkedin_url").distinct(), "linkedin_url", "left_semi")
    more = taken.select((F.col("id") + 10**7).alias("seq"), "id")
    late = out["submissions"].withColumn("seq", F.col("seq") + 10**8)
    out["deletions"] = out["deletions"].unionByName(more, allowMissingColumns=True)
    out["submissions"] = out["submissions"].unionByName(late)
    return out | {"applications": apps, "log": changes.request_log(*[out[n] for n in REQUESTS])}


def replay(t):
    """seq -> outcome, and the (id, url) of the rows left, by handling one request at a time."""
    forms = {r.seq: ("form", r) for r in validate_submissions(t["submissions"]).collect()}
    asked = {r.seq: ("change", r) for r in t["log"].collect()}
    rows = {r.id: r.linkedin_url for r in t["applications"].select("id", "linkedin_url").collect()}
    urls, outcomes, added = list(rows.values()), {}, []
    for seq, (what, r) in sorted((forms | asked).items()):
        if what == "form":
            outcomes[seq] = r.reject_reason or ("duplicate" if r.linkedin_url in urls else "applied")
            if outcomes[seq] == "applied":
                urls.append(r.linkedin_url)
                added.append(r.linkedin_url)
        elif r.kind == "edit" and not (r.job_title and r.company):
            outcomes[seq] = "invalid"
        else:
            outcomes[seq] = "applied" if r.id in rows else "not_found"
            if r.kind == "deletion" and r.id in rows:
                urls.remove(rows.pop(r.id))
    return outcomes, rows, added


def test_outcomes_and_full_update(spark, tables, scratch):
    outcomes, left, added = replay(tables)
    got = quality.request_outcomes(tables["applications"], tables["submissions"], tables["log"]).collect()
    assert len(got) == len(outcomes) and {r.seq: r.outcome for r in got} == outcomes
    given = (tables["applications"], tables["submissions"], tables["log"], tables["posting_pages"], NOW, 10**9)
    whole, high_water = jobs.update_job(spark, f"{scratch}/whole", *given)
    assert {r.id: r.linkedin_url for r in whole.collect()} == left | {10**9 + k: url for k, url in enumerate(added, 1)}
    assert high_water == 10**9 + len(added)
    stored = changes.apply_requests(tables["applications"], tables["log"], tables["posting_pages"])
    assert rows_of(whole.where(F.col("id") <= 10**9).collect()) == rows_of(stored.select(*whole.columns).collect())
    tables = []
    for part in (1, 0):  # half of the forms and requests come late
        some = [given[0], *[df.where(F.pmod(F.hash("seq"), F.lit(2)) == part) for df in given[1:3]], *given[3:]]
        table, top = jobs.update_job(spark, f"{scratch}/split", *some)
        tables.append((table, top))
    again, _ = jobs.update_job(spark, f"{scratch}/split", *given)
    (first, issued), (split, last) = tables
    others = [c for c in whole.columns if c != "id"]
    assert rows_of(split.select(*others).collect()) == rows_of(whole.select(*others).collect())
    assert rows_of(split.where(F.col("id") <= 10**9).collect()) == rows_of(stored.select(*whole.columns).collect())
    assert rows_of(split.collect()) == rows_of(again.collect())
    # An id given out once stays with its form, and the others are above all of these.
    before, after = ({r.id: r.linkedin_url for r in df.where(F.col("id") > 10**9).collect()} for df in (first, split))
    kept = before.keys() & after.keys()
    assert kept and all(before[i] == after[i] for i in kept) and min(after.keys() - before.keys()) > issued
    assert split.select("id").distinct().count() == split.count() and max(after) <= last


def test_status_history(tables):
    stays = {r.id: [[r.status, None, None]] for r in tables["applications"].collect()}
    latest = {}
    for seq, r in sorted({r.seq: r for r in tables["status_changes"].collect()}.items()):
        if r.id in stays:
            latest[r.id] = max((x for x in (latest.get(r.id), r.requested_at) if x), default=None)
            if stays[r.id][-1][0] != r.status:
                stays[r.id][-1][2] = latest[r.id]
                stays[r.id].append([r.status, latest[r.id], None])
    expected = {(i, pos): tuple(s) for i, some in stays.items() for pos, s in enumerate(some, 1)}
    got = quality.status_history(tables["applications"], tables["status_changes"]).collect()
    assert len(got) == len(expected)
    assert {(r.id, r.pos): (r.status, r.valid_from, r.valid_to) for r in got} == expected


def test_status_history_of_odd_rows(spark):
    """Copies, nulls and parts of a long history; rows are made up for the test."""
    apps = spark.createDataFrame([(1, "Applied"), (2, None), (3, "Offer"), (None, "Applied")], "id long, status string")
    at = lambda day: dt.datetime(2024, 1, day)
    long = [(k, 1, f"s{k}", at(k)) for k in range(1, 8)]
    odd = [(20, 2, "Applied", None), (21, 2, None, at(3)), (22, 2, "Offer", at(2)), (23, 9, "Offer", at(1)), (24, None, "Offer", at(1)), (None, 3, "Applied", at(1))]
    log = spark.createDataFrame([*long, *odd, *long, *odd], "seq long, id long, status string, requested_at timestamp")
    expected = {(1, 1, "Applied", None, at(1)), (None, 1, "Applied", None, None), (3, 1, "Offer", None, None)}
    expected |= {(1, k + 1, f"s{k}", at(k), at(k + 1) if k < 7 else None) for k in range(1, 8)}
    expected |= {(2, 1, None, None, None), (2, 2, "Applied", None, at(3)), (2, 3, None, at(3), at(3)), (2, 4, "Offer", at(3), None)}
    for part_stays in (1, 3, 1_000_000):
        got = [tuple(r) for r in quality.status_history(apps, log, part_stays).select("id", "pos", "status", "valid_from", "valid_to").collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_ends_of_stays_cost_nothing_where_they_are_not_read(spark, tables):
    stays = quality.status_history(tables["applications"], tables["status_changes"])
    plan = stays.drop("valid_to")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "valid_to" not in plan  # the join that numbers the stays


def test_posting_changes(tables):
    known, expected = {}, set()
    for r in sorted(extract_postings(tables["posting_pages"]).collect(), key=lambda r: r.page_id):
        for field in POSTING_FIELDS:
            if field != "description" and r[field]:
                old = known.get((r.url, field))
                if old not in (None, r[field]):
                    expected.add((r.page_id, field, r.url, old, r[field]))
                known[r.url, field] = r[field]
    got = quality.posting_changes(tables["posting_pages"]).collect()
    assert expected and len(got) == len(expected)
    assert {(r.page_id, r.field, r.url, r.old_value, r.new_value) for r in got} == expected


def test_values_carried_over_chunks(spark):
    rows = [("a", i, None if i % 3 else f"v{i}", -i % 7) for i in range(40)] + [("b", 100, "x", None)]
    df = spark.createDataFrame(rows, "g string, n long, v string, m long")
    got = {r.n: r for r in running_in_groups(df, ["g"], "n", last=["v"], highest=["m"], chunk=5).collect()}
    assert len(got) == 41 and got[100].last_v is None and got[100].highest_m is None
    assert all(got[i].last_v == (f"v{(i - 1) // 3 * 3}" if i else None) for i in range(40))
    assert all(got[i].highest_m == max(-k % 7 for k in range(i + 1)) for i in range(40))
