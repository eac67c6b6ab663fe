"""The whole store brought up to date in one run, and the dashboard kept up to date from arriving rows."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from applyflow.operators import changes, trends
from applyflow.plans import jobs
from applyflow.plans.store import PATH_KEY, VersionedTable
from applyflow.sources.export import export_rows, read_csv
from applyflow.sources.tables import migrate_legacy_applications, read_applications, read_table
from applyflow.streaming import dashboard
from tests.compare import rows_of
from tests.conftest import data_dir

NOW, DAY = dt.datetime(2025, 2, 1), dt.date(2024, 3, 15)
REQUESTS = ("status_changes", "star_toggles", "edits", "refresh_requests", "deletions")


@pytest.fixture(scope="module")
def tables(spark):
    root = data_dir("odd")
    names = ("legacy_applications", "submissions", "posting_pages", *REQUESTS)
    return {n: read_table(spark, root, n) for n in names} | {"applications": read_applications(spark, root)}


def test_nightly_job(spark, tables, scratch):
    log = changes.request_log(*[tables[n] for n in REQUESTS])
    # Made up for the test: requests that name rows of the older generation.
    old = tables["legacy_applications"].select("id").orderBy("id").limit(3)
    ids = [r.id for r in old.collect()]
    more = spark.createDataFrame([(10**15 + k, i, "Offer") for k, i in enumerate(ids)], "seq long, id long, status string")
    log = log.unionByName(changes.request_log(status_changes=more)).checkpoint()
    whole = migrate_legacy_applications(tables["applications"], tables["legacy_applications"])
    given = (whole, tables["submissions"], log, tables["posting_pages"], NOW)
    expected, top = jobs.update_job(spark, f"{scratch}/update", *given, 10**9)
    for _ in range(2):  # the second run finds nothing to do
        got, high_water = jobs.nightly_job(spark, f"{scratch}/night", *given, DAY, 10**9)
        assert high_water == top and rows_of(got.collect()) == rows_of(expected.collect())
    deleted = {r.id for r in tables["deletions"].collect()}
    assert {r.status for r in got.where(F.col("id").isin(ids)).collect()} == {"Offer"} and not deleted & set(ids)

    (version, record), = VersionedTable(spark, f"{scratch}/night/report").commits()
    assert version == 0 and record["applications_version"] == 1
    assert rows_of(spark.read.parquet(record[PATH_KEY]).collect()) == rows_of(trends.analytics_report(got, DAY).collect())
    assert read_csv(spark, record["csv"]).count() == export_rows(got).count() == got.count()


class Kept:
    """A state that a test can look at."""

    exists = False

    def get(self):
        return self.value

    get = property(get)

    def update(self, value):
        self.value, self.exists = value, True


def test_one_call_follows_all_rows_of_a_group():
    """So the number of Python calls is bounded by the number of groups, not by that of stored rows."""
    event = lambda i, kind, seq, status=None: (i, kind, seq, f"u{i}", "Acme", status, False)
    columns = ["id", "kind", "seq", "url", "company", "status", "recent"]
    state = Kept()
    stored = pd.DataFrame([event(i, "stored", 0, "Applied") for i in range(500)], columns=columns)
    first = pd.concat(dashboard._follow_rows((0,), iter([stored]), state))
    assert first[first.url.isna()].n.sum() == 500 and set(first.url.dropna()) == {f"u{i}" for i in range(500)}
    later = pd.DataFrame([event(3, "status_change", 9, "Offer"), event(3, "status_change", 5, "Rejected"), event(4, "deletion", 7)], columns=columns)
    changed = pd.concat(dashboard._follow_rows((0,), iter([later]), state))
    counted = changed[changed.url.isna()]
    assert sorted(zip(counted.status, counted.n)) == [("Applied", -1), ("Applied", -1), ("Offer", 1)]
    assert sorted(zip(changed.url.dropna(), changed[changed.url.notna()].seq)) == [("u4", -1), ("u4", 7)]
