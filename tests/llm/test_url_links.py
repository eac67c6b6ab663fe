"""Link targets of pages, and URL verdicts of odd tables, on addresses made up for these tests."""

import pytest

from applyflow.llm.url_filters import page_links, url_verdicts

LINKS = "url string, target string"
FORMS = {
    "http://b.com/de/1": "http://b.com/de/1",
    "//b.com/de/1": "https://b.com/de/1",
    "/x": "https://a.com/x",
    "b.html": "https://a.com/k/l/b.html",
    "./b.html?q=1": "https://a.com/k/l/b.html?q=1",
    "../b": "https://a.com/k/b",
    "../../../b/../c/..": "https://a.com/",
    "?id=2&amp;p=3": "https://a.com/k/l/m?id=2&p=3",
    "#top": "https://a.com/k/l/m?old=1",
}


def test_targets_are_resolved_against_the_page(spark):
    pages = [("https://a.com/k/l/m?old=1", f'<link rel="canonical" href="{x}">') for x in FORMS]
    found = page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r.target for r in found) == sorted(FORMS.values())
    site = page_links(spark.createDataFrame([("http://a.com", '<link rel=canonical href="x">'), (None, "<link rel=canonical href=x>")], "url string, html string"))
    assert [r.target for r in site.collect()] == ["http://a.com/x"]


@pytest.mark.parametrize("target", ["//b.com/de/1", "http://B.com/de/1/"])
def test_a_page_whose_canonical_address_is_blocked_is_blocked(spark, target):
    rows = [(1, "http://a.net/1", f'<link rel="canonical" href="{target}">', "x", "y", "z")]
    pages = spark.createDataFrame(rows * 2, "page_id long, url string, html string, host string, verdict string, label string")
    found = url_verdicts(pages, page_links(pages)).collect()
    assert [(r.page_id, r.host, r.rule, r.verdict) for r in found] == [(1, "a.net", None, "block")] * 2


def test_an_empty_table_gives_no_verdicts(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_verdicts(pages, page_links(pages)).collect() == []
