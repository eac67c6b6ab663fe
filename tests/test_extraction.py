"""Extraction rules on hand-made pages (all page content here is made up for the tests)."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from applyflow.functions import html_parts
from applyflow.operators import extraction as X
from applyflow.schema import POSTING_PAGES_SCHEMA
from tests.conftest import data_dir


def pages_of(spark, htmls, status=200):
    rows = [(i + 1, f"u{i + 1}", None, status, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, POSTING_PAGES_SCHEMA)


def by_id(df, *cols):
    return {r.page_id: tuple(r[c] for c in cols) for r in df.collect()}


def test_title_element_splits(spark):
    titles = [
        "Acme hiring Analyst in Austin, TX | Jobs",
        "Acme hiring Engineer in Test in Austin",
        "Analyst - Risk - Acme | Jobs",
        "Sign in | Jobs",
        "  Spaced Out  ",
    ]
    pages = pages_of(spark, [f"<html><head><title>{t}</title></head></html>" for t in titles])
    got = by_id(X.extract_title_fields(pages), "title", "company", "location")
    assert got == {
        1: ("Analyst", "Acme", "Austin, TX"),
        2: ("Engineer", "Acme", "Test in Austin"),
        3: ("Analyst", "Risk - Acme", ""),
        4: ("Sign in", "", ""),
        5: ("Spaced Out", "", ""),
    }


def test_no_or_empty_title_gives_blanks(spark):
    pages = pages_of(spark, ["<p>no title</p>", "<title></title>", "<title>a<b>x</b></title>"])
    got = by_id(X.extract_title_fields(pages), "title", "company", "location")
    assert got == {1: ("", "", ""), 2: ("", "", ""), 3: ("", "", "")}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Pay $120,000 - $150,000 a year", "$120,000 - $150,000"),
        ("$45.50 to $60.25", "$45.50 to $60.25"),
        ("$90,000–$110,000, plus bonus", "$90,000–$110,000,"),
        ("$50 - $60K", "$50 - $60"),
        ("$120K - $150K", ""),
        ("$50/hr - $60/hr", ""),
        ("$95,000", ""),
    ],
)
def test_salary(spark, text, expected):
    pages = pages_of(spark, [f'<div class="description__text"><p>{text}</p></div>'])
    assert by_id(X.extract_salary(pages), "salary") == {1: (expected,)}


def test_noise_flags(spark):
    texts = ["Over 200 applicants", "Be among the first 25 Applicants", "3views", "Over Wallop", "Overland Park, KS"]
    html = "".join(f'<span class="topcard__flavor--bullet">{t}</span>' for t in texts)
    rows = X.location_candidates(pages_of(spark, [html])).orderBy("ord").collect()
    assert [(r.source, r.ord, r.text, r.is_noise) for r in rows] == [
        ("bullet", 1, "Over 200 applicants", True),
        ("bullet", 2, "Be among the first 25 Applicants", True),
        ("bullet", 3, "3views", True),
        ("bullet", 4, "Over Wallop", True),
        ("bullet", 5, "Overland Park, KS", False),
    ]


@pytest.mark.parametrize(
    "inner, expected",
    [
        ('<p id="a">Hi <a href="x">there</a></p>', "<p>Hi there</p>"),
        ("a<br>b", "a<br/>b"),
        ("a<br><br><br><br>b", "a<br><br>b"),
        ("<ul><li><span></span></li></ul>", "<ul><li></li></ul>"),
        ("<script>x()</script>ok", "x()ok"),
        ("a<!-- c -->b", "ab"),
        ("<p>a &amp; b &lt;c&gt;</p>", "<p>a &amp; b &lt;c&gt;</p>"),
        ("<p> </p><p>kept</p>", "<p>kept</p>"),
    ],
)
def test_description_cleaning(spark, inner, expected):
    pages = pages_of(spark, [f'<div class="description__text">{inner}</div>'])
    assert by_id(X.extract_description(pages), "description") == {1: (expected,)}


def test_description_is_cut_but_salary_reads_whole_text(spark):
    long_text = "x" * 3500 + " $100,000 - $120,000"
    pages = pages_of(spark, [f'<section class="description">{long_text}</section>'])
    row = X.extract_postings(pages).collect()[0]
    assert len(row.description) == 3000
    assert row.salary == "$100,000 - $120,000"


def test_headline_and_company_elements(spark):
    pages = pages_of(
        spark,
        [
            '<title>Role - Firm | Jobs</title><h1>Menu</h1><h2 class="topcard__title">Analyst</h2>',
            "<title>Role - Firm | Jobs</title><h1>Data <b>Engineer</b></h1>",
            "<title>Role - Firm | Jobs</title><h1> </h1>",
            '<title>Role - Firm | Jobs</title><a class="topcard__org-name-link"> Acme&nbsp;</a>',
        ],
    )
    got = by_id(X.extract_title_company(pages), "title", "company")
    assert got == {
        1: ("Menu", "Firm"),
        2: ("DataEngineer", "Firm"),
        3: ("Role", "Firm"),
        4: ("Role", "Acme"),
    }


def test_location_skips_noise_and_company(spark):
    html = (
        '<a class="topcard__org-name-link">Acme</a>'
        '<span class="topcard__flavor--bullet">ACME</span>'
        '<span class="topcard__flavor--bullet">12 clicks</span>'
        '<span class="topcard__flavor--bullet">Paris</span>'
    )
    flavor_only = '<span class="topcard__flavor">Over 5 views</span><span class="topcard__flavor"> Lyon </span>'
    got = by_id(X.extract_location(pages_of(spark, [html, flavor_only])), "location")
    assert got == {1: ("Paris",), 2: ("Lyon",)}


def test_criteria_last_item_wins(spark):
    def item(h, v):
        return (
            '<li class="description__job-criteria-item">'
            f'<h3 class="description__job-criteria-subheader">{h}</h3>'
            f'<span class="description__job-criteria-text">{v}</span></li>'
        )

    html = "<ul>" + item("Industries", "Retail") + item(" INDUSTRIES ", "Energy") + item("Seniority level", "Director")
    html += item("Benefits", "Gym") + '<li class="description__job-criteria-item"><h3 class="description__job-criteria-subheader">Job function</h3></li></ul>'
    got = by_id(
        X.extract_criteria(pages_of(spark, [html])), "seniority_level", "employment_type", "job_function", "industries"
    )
    assert got == {1: ("Director", "", "", "Energy")}


def test_unusable_pages_give_blanks(spark):
    rows = [
        (1, "u1", None, 200, None),
        (2, "u2", None, 200, ""),
        (3, "u3", None, 404, "<title>A - B | Jobs</title>"),
        (4, "u4", None, None, "<title>A - B | Jobs</title>"),
        (5, "u5", None, 200, "<title>A - B | Jobs</title><div class='description__text'><p>cut off"),
    ]
    pages = spark.createDataFrame(rows, POSTING_PAGES_SCHEMA)
    got = {r.page_id: r for r in X.extract_postings(pages).collect()}
    for pid in (1, 2, 3, 4):
        assert all(got[pid][f] == "" for f in X.POSTING_FIELDS)
    assert got[5].title == "A" and got[5].company == "B"
    assert got[5].description == "<p>cut off</p>"


def test_equal_html_gives_equal_fields_and_never_null(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/posting_pages.parquet")
    out = X.extract_postings(pages)
    nulls = out.select([F.count_if(F.col(f).isNull()).alias(f) for f in X.POSTING_FIELDS]).first()
    assert all(v == 0 for v in nulls)
    assert out.where(F.length("description") > 3000).count() == 0
    per_html = (
        pages.join(out, "page_id")
        .groupBy("html")
        .agg(*[F.count_distinct(f).alias(f) for f in X.POSTING_FIELDS])
    )
    assert per_html.where(" OR ".join(f"{f} > 1" for f in X.POSTING_FIELDS)).count() == 0


def test_generic_pages_do_not_fail(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
    assert X.extract_postings(pages).count() == pages.count()


def test_generated_layouts(spark):
    """Postings built from known values in four layouts come back as those values."""
    apps = spark.read.parquet(f"{data_dir('sf0.001')}/applications.parquet").select("id")
    pages = apps.selectExpr(
        "id AS page_id",
        "concat('u', id) AS url",
        "id % 4 AS k",
        "concat('Role ', id % 13) AS t",
        "concat('Firm ', id % 17) AS c",
        "concat('City ', id % 19) AS l",
        "concat('$', 50 + id % 50, ',000 - $', 100 + id % 90, ',000') AS pay",
    ).selectExpr(
        "page_id",
        "url",
        "CAST(200 AS INT) AS http_status",
        """CASE k
          WHEN 0 THEN concat('<title>', c, ' hiring ', t, ' in ', l, ' | Jobs</title>',
            '<div class=\"description__text\"><p id=\"a\">Pay <a href=\"#\">', pay, '</a></p><!-- x --><p> </p></div>')
          WHEN 1 THEN concat('<title>', t, ' - ', c, ' | Jobs</title>',
            '<span class=\"topcard__flavor--bullet\">Over 200 applicants</span>',
            '<span class=\"topcard__flavor--bullet\"> ', l, ' </span>')
          WHEN 2 THEN concat('<title>Sign in</title><h1>', t, '</h1>',
            '<span class=\"topcard__flavor\"><a class=\"topcard__org-name-link\">', c, '</a></span>',
            '<span class=\"topcard__flavor\">', l, '</span>')
          ELSE '<p>blocked</p>' END AS html""",
        "CASE WHEN k < 3 THEN t ELSE '' END AS exp_title",
        "CASE WHEN k < 3 THEN c ELSE '' END AS exp_company",
        "CASE WHEN k < 3 THEN l ELSE '' END AS exp_location",
        "CASE WHEN k = 0 THEN concat('<p>Pay ', pay, '</p>') ELSE '' END AS exp_description",
        "CASE WHEN k = 0 THEN pay ELSE '' END AS exp_salary",
    )
    out = X.extract_postings(pages.select("page_id", "url", "http_status", "html")).join(pages, ["page_id", "url"])
    for field in ("title", "company", "location", "description", "salary"):
        wrong = out.where(F.col(field) != F.col(f"exp_{field}")).count()
        assert wrong == 0, field


def test_multiline_blank_comment_survives_cleaning_once(spark):
    pages = pages_of(spark, ['<div class="description__text">a<!--\n\n\n-->b<ruby>x<rt>y</rt></ruby></div>'])
    row = X.extract_postings(pages).first()
    assert row.description == "a<!--\n-->bxy"


def test_coverage_counts_filled_fields(spark):
    pages = spark.read.parquet(f"{data_dir('odd')}/posting_pages.parquet")
    rows = X.extract_postings(pages).collect()
    got = {r.field: r for r in X.extraction_coverage(pages).collect()}
    assert set(got) == {f for f in X.POSTING_FIELDS if f != "description"}
    for field, r in got.items():
        filled = sum(1 for p in rows if p[field] != "")
        assert (r.pages, r.filled) == (len(rows), filled)
        assert r.share == pytest.approx(filled / len(rows))


def test_attach_pages_takes_the_latest_fetch(spark):
    pages = spark.createDataFrame(
        [(1, "u1", None, 200, "<title>Old - A | x</title>"), (2, "u1", None, 404, None), (3, "u2", None, 200, "<p>x</p>")],
        POSTING_PAGES_SCHEMA,
    )
    rows = spark.createDataFrame([(10, "u1"), (11, "u3")], "id BIGINT, linkedin_url STRING")
    got = {r.id: (r.page_id, r.http_status) for r in X.attach_pages(rows, pages).collect()}
    assert got == {10: (2, 404), 11: (None, None)}


def test_deeply_nested_page_still_parses(spark):
    deep = "<div>" * 5000 + "<p>deep $1 - $2</p>" + "</div>" * 5000
    pages = pages_of(spark, [f'<title>T - C | x</title><div class="description__text">{deep}</div>'])
    row = X.extract_postings(pages).first()
    assert (row.title, row.description, row.salary) == ("T", "<p>deep $1 - $2</p>", "$1 - $2")


def test_pages_are_parsed_a_few_at_a_time():
    """A batch of many pages gives all rows in order, in small pieces, so that a worker never holds the parts of all."""
    html = [None if i % 50 == 0 else f"<title>Acme hiring Welder in Town {i}</title>" for i in range(1001)]
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(1001)), "html": html})
    pieces = list(html_parts.parts_batches(iter([batch, batch.slice(0, 0)])))
    assert max(p.num_rows for p in pieces) <= html_parts.PAGES_AT_ONCE
    rows = [r for p in pieces for r in p.to_pylist()]
    assert [r["page_id"] for r in rows] == list(range(1001))
    assert [r["title_text"] for r in rows] == [h and h[7:-8] for h in html]
