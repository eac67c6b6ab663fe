"""Reports, trends and listing orders on a small hand-made table."""

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from applyflow.functions.ordering import rank_within_groups, with_position
from applyflow.operators import ingest as I
from applyflow.operators import listing as L
from applyflow.operators import quality as Q
from applyflow.operators import reports as R
from applyflow.operators import trends as T
from applyflow.sources.tables import apply_defaults, read_applications
from tests.conftest import data_dir

AS_OF = dt.date(2023, 3, 15)
D = dt.date.fromisoformat


def ts(s):
    return dt.datetime.fromisoformat(s)


HAND = [
    (1, "Data Engineer", "Acme", "Austin, TX", D("2023-03-15"), "Applied", "Entry level", 0, ts("2023-03-15 09:00:00")),
    (2, "Analyst", "Zinc", "Remote", D("2023-03-15"), "Interviewing", "Associate", 1, ts("2023-03-15 10:00:00")),
    (3, "ML Engineer", "acme", "Remote", D("2023-03-08"), "Rejected", "Entry level", 0, ts("2023-03-08 09:00:00")),
    (4, "QA_Lead", "Birch", "", D("2023-03-02"), "Applied", "", 0, ts("2023-03-02 09:00:00")),
    (5, "100% Remote Dev", "Birch", "Remote", D("2023-03-01"), "Applied", "Associate", 1, ts("2023-03-01 09:00:00")),
    (6, "Designer", "École", "Paris", D("2023-02-23"), "Applied", "Director", 0, ts("2023-02-23 09:00:00")),
    (7, "", "", None, D("2023-02-22"), "Applied", None, None, ts("2023-02-22 09:00:00")),
    (8, "Manager", "Acme", "Austin, TX", D("2023-03-20"), "Ghosted", "Entry level", 0, ts("2023-03-15 11:00:00")),
]


@pytest.fixture(scope="module")
def apps(spark):
    ddl = (
        "id BIGINT, job_title STRING, company STRING, location STRING, date_applied DATE, status STRING, "
        "seniority_level STRING, starred INT, created_at TIMESTAMP_NTZ"
    )
    rows = spark.createDataFrame(HAND, ddl).withColumn("linkedin_url", F.concat(F.lit("u"), F.col("id")))
    return apply_defaults(rows).cache()


@pytest.fixture(scope="module")
def empty(apps):
    return apps.limit(0)


def test_dashboard(apps):
    row = R.dashboard_stats(apps, AS_OF).first().asDict()
    assert row == dict(
        total=8, this_week=4, companies=6, applied=5, interviewing=1, offer=0, rejected=1, withdrawn=0, response_rate=12
    )


def test_empty_table(empty):
    assert R.dashboard_stats(empty, AS_OF).first().asDict() == dict(
        total=0, this_week=0, companies=0, applied=0, interviewing=0, offer=0, rejected=0, withdrawn=0, response_rate=0
    )
    assert tuple(R.activity_rate(empty, AS_OF).first()) == (0, 1, 0.0)
    assert [r.cnt for r in R.status_stage_counts(empty).orderBy("pos").collect()] == [0] * 5
    assert [r.cnt for r in T.weekly_activity(empty, AS_OF).collect()] == [0] * 12
    assert [r.share for r in T.weekly_share_of_peak(empty, AS_OF).collect()] == [4.0] * 12
    report = T.analytics_report(empty, AS_OF).collect()
    sections = [r.section for r in report]
    assert sections.count("weekly") == 12 and sections.count("monthly") == 6
    assert [(r.label, r.value) for r in report if r.section == "activity"] == [
        ("total", 0.0),
        ("days_active", 1.0),
        ("apps_per_week", 0.0),
    ]


def test_activity_and_rounding(apps):
    assert tuple(R.activity_rate(apps, AS_OF).first()) == (8, 22, 2.5)
    rr = R.response_rate(apps).first()
    assert (rr.rate, rr.band) == (12, "medium")


def test_weekly(apps):
    rows = T.weekly_activity(apps, AS_OF).collect()
    assert rows[0].label == "Dec 22"
    assert [r.cnt for r in rows] == [0] * 8 + [1, 2, 2, 2]
    assert rows[-1].end_date == AS_OF


def test_monthly_modes(apps):
    cal = T.monthly_trend(apps, AS_OF).collect()
    assert [(r.label, r.cnt) for r in cal] == [
        ("Oct 2022", 0), ("Nov 2022", 0), ("Dec 2022", 0), ("Jan 2023", 0), ("Feb 2023", 2), ("Mar 2023", 6)
    ]
    stride = T.monthly_trend(apps, AS_OF, mode="stride30").collect()
    assert [(r.label, r.cnt) for r in stride] == [
        ("Oct 2022", 0), ("Nov 2022", 0), ("Dec 2022", 0), ("Dec 2022", 0), ("Jan 2023", 0), ("Mar 2023", 6)
    ]


def test_calendar(apps):
    cells = T.calendar_grid(apps, AS_OF).collect()
    assert len(cells) == 35
    padding = [c for c in cells if c.day is None]
    assert len(padding) == 4 and all(c.cnt is None and c.heat is None for c in padding)
    counts = {c.day: c.cnt for c in cells if c.day is not None and c.cnt}
    assert counts == {15: 2, 1: 1, 2: 1, 8: 1, 20: 1}
    today = [c.day for c in cells if c.is_today]
    assert today == [15]
    assert (cells[0].month_name, cells[0].prev_month, cells[0].next_month) == ("March", 2, 4)


def test_top_k_and_breakdowns(apps):
    assert [(r.label, r.cnt) for r in R.seniority_breakdown(apps).orderBy("pos").collect()] == [
        ("Entry level", 3), ("Associate", 2), ("Director", 1)
    ]
    assert [(r.label, r.cnt) for r in R.top_companies(apps).orderBy("pos").collect()] == [
        ("Acme", 2), ("Birch", 2), ("", 1), ("Zinc", 1), ("acme", 1), ("École", 1)
    ]
    assert [(r.label, r.cnt) for r in R.top_locations(apps).orderBy("pos").collect()] == [
        ("Remote", 3), ("Austin, TX", 2), ("Paris", 1)
    ]


def order_of(df):
    return [r.id for r in df.orderBy("pos").collect()]


def test_sort_orders(apps):
    assert order_of(L.sort_by_date(apps)) == [8, 2, 1, 3, 4, 5, 6, 7]
    assert order_of(L.sort_by_company(apps)) == [7, 8, 1, 4, 5, 2, 3, 6]
    assert order_of(L.sort_by_status(apps)) == [8, 2, 1, 4, 5, 6, 7, 3]
    assert order_of(L.sort_by_starred(apps)) == [2, 5, 8, 1, 3, 4, 6, 7]


def test_grouping_moves_rows_up(apps):
    rows = L.group_by_date(apps, "company").orderBy("group_pos", "pos_in_group").collect()
    assert [r.id for r in rows] == [7, 8, 1, 2, 4, 5, 3, 6]
    by_id = {r.id: r for r in rows}
    assert (by_id[2].group_pos, by_id[2].pos_in_group, by_id[2].group_size) == (3, 2, 2)


def test_group_ranks_in_small_chunks(apps):
    """Chunking a group across many pieces gives the same ranks."""
    flat = with_position(apps.select("id", "date_applied", "company"), L.sort_keys("company"))
    small = rank_within_groups(flat, ["date_applied"], chunk_rows=1).select("id", "pos_in_group", "group_size")
    large = rank_within_groups(flat, ["date_applied"]).select("id", "pos_in_group", "group_size")
    assert sorted(small.collect()) == sorted(large.collect())


@pytest.mark.parametrize(
    "term, ids",
    [("ACME", [1, 3, 8]), ("école", []), ("a_a", [1, 2, 8]), ("%", [1, 2, 3, 4, 5, 6, 7, 8]), ("", list(range(1, 9)))],
)
def test_search(apps, term, ids):
    assert sorted(r.id for r in L.search_applications(apps, term).collect()) == ids


def test_search_backslash_is_literal(spark):
    rows = spark.createDataFrame([(1, "C:\\dev", "x"), (2, "Cdev", "x")], "id BIGINT, company STRING, job_title STRING")
    assert [r.id for r in L.search_applications(rows, "c:\\").collect()] == [1]


def test_staleness(apps):
    levels = {r.id: r.stale_level for r in L.stale_applications(apps, AS_OF).collect()}
    assert levels == {1: "none", 2: "none", 3: "none", 4: "none", 5: "warning", 6: "warning", 7: "critical", 8: "none"}


def test_display_fields(apps):
    shown = {r.id: r.display_status for r in L.display_fields(apps).collect()}
    assert shown[8] == "Withdrawn" and shown[2] == "Interviewing"


def test_report_sections_equal_their_own_queries_with_null_labels(spark, apps):
    # A NULL status and a NULL company are labels in their own queries, so they are in the report too.
    extra = apps.limit(1).withColumn("id", F.lit(99).cast("long")).withColumn("status", F.lit(None).cast("string"))
    extra = extra.withColumn("company", F.lit(None).cast("string"))
    table = apps.unionByName(extra)
    report = T.analytics_report(table, AS_OF)
    for section, own in (("status", R.status_counts(table)), ("companies", R.top_companies(table))):
        got = sorted((r.pos, r.label, r.value) for r in report.where(F.col("section") == section).collect())
        want = sorted((r.pos, r.label, float(r.cnt)) for r in own.collect())
        assert got == want


@pytest.mark.parametrize("year, month", [(2021, 2), (2024, 2), (2023, 1), (2023, 12), (2022, 5), (2025, 6)])
def test_calendar_shape_matches_python_calendar(apps, year, month):
    cells = T.calendar_grid(apps, AS_OF, year, month).orderBy("week_row", "weekday").collect()
    expected = [d or None for week in calendar.monthcalendar(year, month) for d in week]
    assert [c.day for c in cells] == expected
    first = dt.date(year, month, 1)
    prev = first - dt.timedelta(days=1)
    nxt = first.replace(day=calendar.monthrange(year, month)[1]) + dt.timedelta(days=1)
    assert (cells[0].prev_year, cells[0].prev_month, cells[0].next_year, cells[0].next_month) == (
        prev.year, prev.month, nxt.year, nxt.month
    )
    assert cells[0].month_name == calendar.month_name[month]


@pytest.mark.parametrize("as_of", [dt.date(2023, 3, 15), dt.date(2024, 2, 29), dt.date(2025, 1, 5), dt.date(2022, 12, 31)])
def test_series_match_plain_python(spark, as_of):
    odd = read_applications(spark, data_dir("odd"))
    dates = [r.date_applied for r in odd.select("date_applied").collect() if r.date_applied is not None]
    weeks = T.weekly_activity(odd, as_of).collect()
    for w in weeks:
        end = as_of - dt.timedelta(days=7 * (12 - w.pos))
        start = end - dt.timedelta(days=6)
        assert (w.start_date, w.end_date, w.label) == (start, end, start.strftime("%b %d"))
        assert w.cnt == sum(1 for d in dates if start <= d <= end)
    first = as_of.replace(day=1)
    for mode in ("calendar", "stride30"):
        months = T.monthly_trend(odd, as_of, mode=mode).collect()
        for m in months:
            back = 6 - m.pos
            if mode == "calendar":
                y, mo = divmod(first.year * 12 + first.month - 1 - back, 12)
                start = dt.date(y, mo + 1, 1)
            else:
                start = (first - dt.timedelta(days=30 * back)).replace(day=1)
            end = start.replace(day=calendar.monthrange(start.year, start.month)[1])
            assert (m.start_date, m.end_date, m.label) == (start, end, start.strftime("%b %Y"))
            assert m.cnt == sum(1 for d in dates if start <= d <= end)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_company_reports(apps):
    assert rows_of(R.company_funnel(apps)) == sorted(
        [
            # company, total, applied, interviewing, offer, rejected, withdrawn, other, response rate
            ("Acme", 2, 1, 0, 0, 0, 0, 1, 0),
            ("Zinc", 1, 0, 1, 0, 0, 0, 0, 100),
            ("acme", 1, 0, 0, 0, 1, 0, 0, 0),
            ("Birch", 2, 2, 0, 0, 0, 0, 0, 0),
            ("École", 1, 1, 0, 0, 0, 0, 0, 0),
            ("", 1, 1, 0, 0, 0, 0, 0, 0),
        ],
        key=repr,
    )
    stale = R.stale_by_company(apps, AS_OF)
    assert rows_of(stale, "company", "warning", "critical") == [("", 0, 1), ("Birch", 1, 0), ("École", 1, 0)]


def test_criteria_breakdown(apps):
    contract = F.when(F.col("id") <= 2, "Contract").when(F.col("id") == 3, "Full-time").otherwise("")
    table = apps.withColumn("employment_type", contract)
    for c in ("job_function", "industries"):
        table = table.withColumn(c, F.lit(None).cast("string"))
    assert rows_of(R.criteria_breakdown(table), "field", "pos", "value", "cnt") == [
        ("employment_type", 1, "Contract", 2),
        ("employment_type", 2, "Full-time", 1),
        ("seniority_level", 1, "Entry level", 3),
        ("seniority_level", 2, "Associate", 2),
        ("seniority_level", 3, "Director", 1),
    ]


def test_weekly_status_mix_and_cohorts(apps):
    mix = T.weekly_status_mix(apps, AS_OF).where("cnt > 0")
    assert rows_of(mix, "pos", "status", "cnt") == [
        (10, "Applied", 2), (11, "Applied", 1), (11, "Rejected", 1), (12, "Applied", 1), (12, "Interviewing", 1), (9, "Applied", 1)
    ]
    cohorts = R.cohort_response_rates(apps)
    assert rows_of(cohorts, "month", "total", "responded", "rejected", "response_rate") == [(D("2023-02-01"), 2, 0, 0, 0), (D("2023-03-01"), 6, 1, 1, 17)]


def test_follow_ups_days_and_lookups(spark, apps):
    queue = L.follow_up_queue(apps, AS_OF)
    assert rows_of(queue, "pos", "id", "days_since", "stale_level") == [(1, 7, 21, "critical"), (2, 6, 20, "warning"), (3, 5, 14, "warning")]
    assert rows_of(L.applications_on(apps, AS_OF), "pos", "id") == [(1, 2), (2, 1)]
    ids = spark.createDataFrame([(2,), (2,), (99,)], "id BIGINT")
    assert rows_of(L.lookup_by_id(apps, ids)) == [(2, True, AS_OF, "u2"), (99, False, None, None)]


def test_duplicates_show_the_first_stored_row(spark, apps):
    table = apps.withColumn("linkedin_url", F.when(F.col("id").isin(3, 8), "u3").otherwise(F.col("linkedin_url")))
    subs = spark.createDataFrame([("u3",), ("u3",), ("",), (None,), ("new",)], "linkedin_url STRING")
    assert rows_of(I.find_duplicates(subs, table)) == [("u3", 3, "ML Engineer", "acme", "Rejected", D("2023-03-08"))]
    assert rows_of(Q.duplicate_url_report(table)) == [("u3", 2, [3, 8])]


def test_first_answers(spark, apps):
    changes = spark.createDataFrame(
        [
            (1, 1, "Withdrawn", "2023-03-16 08:00:00"),  # no answer from the employer
            (5, 1, "Rejected", "2023-03-18 10:00:00"),
            (3, 1, "Interviewing", "2023-03-18 10:00:00"),  # the same time, but an earlier request
            (2, 3, "Offer", None),
            (4, 2, "Offer", "2023-03-14 23:59:59"),
            (6, 99, "Offer", "2023-03-14 23:59:59"),
        ],
        "seq BIGINT, id BIGINT, status STRING, requested_at STRING",
    ).withColumn("requested_at", F.col("requested_at").cast("timestamp"))
    assert rows_of(Q.days_to_first_response(apps, changes)) == [(1, "Interviewing", 3), (2, "Offer", -1)]


def test_orphans_pages_and_pay(spark, apps):
    deletions = spark.createDataFrame([(1, 3), (2, 50), (2, 50), (3, 50), (4, None)], "seq BIGINT, id BIGINT")
    assert rows_of(Q.orphan_requests(apps, None, None, None, None, deletions.where("id IS NOT NULL"))) == [("deletion", 2, 50), ("deletion", 3, 50)]
    pages = spark.createDataFrame(
        [(1, "u1", "<p>", 200), (5, "u1", "<p>", 500), (2, "u2", None, 200), (3, "u2", "<p>", 204)], "page_id BIGINT, url STRING, html STRING, http_status INT"
    )
    assert rows_of(Q.page_coverage(apps.where("id <= 3"), pages)) == [(1, 2, 5, False), (2, 2, 3, True), (3, 0, None, None)]
    pay = [(1, "$50,000.00/yr - $70,000.50/yr"), (2, "$20/hr"), (3, ""), (4, None), (5, "$, to $1")]
    assert rows_of(Q.salary_bounds(spark.createDataFrame(pay, "id BIGINT, salary STRING"))) == [(1, 50000.0, 70000.5), (2, None, None), (5, None, 1.0)]
