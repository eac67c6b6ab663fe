"""Posting extraction over a table of fetched pages.

One Arrow stage (``mapInArrow``) turns each page into parts: the title
element's string, headline and company texts, bullet and flavor texts,
criteria pairs and the description as cleaned-up HTML and as plain text.
Everything after that is a native column expression, so Catalyst can prune
and fuse it. Select and filter pages before the stage: Catalyst cannot see
into it, and it is the costly step.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applyflow.functions import html_parts
from applyflow.functions.joins import checked_broadcast
from applyflow.functions.text import strip
from applyflow.schema import POSTING_FIELDS

# Ship the parts stage to executors by value, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[html_parts.__name__])

# Patterns of the title and posting text, in Java regex syntax. (?U) makes
# \s, \d and case folding Unicode-aware; (?d) lets '.' stop only at '\n'.
TITLE_SUFFIX = " | "
HIRING_PATTERN = r"(?dU)^(.+?)\s+hiring\s+(.+?)\s+in\s+(.+)$"
DASH = " - "
NOISE_PATTERN = r"(?iU)\d+\s*(applicants?|views?|clicks?)"
NOISE_PREFIX = "over "
SALARY_PATTERN = r"(?U)\$[\d,]+(?:\.\d+)?\s*(?:[-–—]|to)\s*\$[\d,]+(?:\.\d+)?"
# Description clean-up, applied in order after tags are unwrapped.
CLEAN_STEPS = (
    (r"(?d)<!--.*?-->", ""),
    (r"(?U)(<br\s*/?>\s*){3,}", "<br><br>"),
    (r"(?U)<(p|li|span)>\s*</(p|li|span)>", ""),
    (r"\n{3,}", "\n\n"),
)
DESCRIPTION_LIMIT = 3000
# Criteria headers (lower-cased) and the column each fills.
CRITERIA_HEADERS = {
    "seniority level": "seniority_level",
    "employment type": "employment_type",
    "job function": "job_function",
    "industries": "industries",
}


def usable_page(pages: DataFrame) -> Column:
    """A page is read only if it has HTML and a 2xx status (pages without a status column count as 2xx)."""
    html = F.col("html")
    ok = html.isNotNull() & (html != F.lit(""))
    if "http_status" in pages.columns:
        status = F.col("http_status")
        ok = ok & status.isNotNull() & status.between(200, 299)
    return ok


def page_parts(
    pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), spread: bool = True
) -> DataFrame:
    """The parts of every page, with ``keep`` columns passed through.

    Unusable pages reach the stage without HTML and come back blank, so the
    job never fails on a page. Parsing is CPU-bound Python: with ``spread``, a
    table scan that arrives in fewer splits than the cluster has cores (one
    large file) is spread out first; large tables already have enough splits.
    Pass ``spread=False`` for input that comes out of a shuffle, which is
    already split into shuffle partitions.
    """
    staged = pages.select(*keep, F.when(usable_page(pages), F.col("html")).alias("html"))
    if spread:
        cores = pages.sparkSession.sparkContext.defaultParallelism
        if staged.rdd.getNumPartitions() < cores:
            staged = staged.repartition(cores)
    passthrough = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in staged.schema.fields if f.name != "html")
    schema = f"{passthrough}, {html_parts.PARTS_DDL}" if passthrough else html_parts.PARTS_DDL
    return staged.mapInArrow(html_parts.parts_batches, schema)


def is_noise(text: Column) -> Column:
    """True for texts like 'Over 200 applicants', '25 views' or '3clicks'."""
    return text.rlike(NOISE_PATTERN) | F.lower(text).startswith(F.lit(NOISE_PREFIX))


def title_fields(parts: DataFrame) -> dict[str, Column]:
    """Title, company and location from the title element's string."""
    raw = strip(F.substring_index(F.coalesce(F.col("title_text"), F.lit("")), TITLE_SUFFIX, 1))
    hiring = raw.rlike(HIRING_PATTERN)
    dash_at = F.instr(raw, DASH)
    has_dash = dash_at > 0

    def group(i: int) -> Column:
        return strip(F.regexp_extract(raw, HIRING_PATTERN, i))

    title = (
        F.when(hiring, group(2))
        .when(has_dash, strip(F.substring_index(raw, DASH, 1)))
        .otherwise(raw)
    )
    company = (
        F.when(hiring, group(1))
        .when(has_dash, strip(raw.substr(dash_at + F.lit(len(DASH)), F.length(raw))))
        .otherwise(F.lit(""))
    )
    location = F.when(hiring, group(3)).otherwise(F.lit(""))
    return {"title": title, "company": company, "location": location}


def headline_fields(parts: DataFrame) -> dict[str, Column]:
    """Title and company, preferring the headline and company elements when non-empty."""
    base = title_fields(parts)
    return {
        "title": F.coalesce(F.nullif(F.col("headline"), F.lit("")), base["title"]),
        "company": F.coalesce(F.nullif(F.col("company_text"), F.lit("")), base["company"]),
    }


def location_field(parts: DataFrame) -> Column:
    """The title's location, else the first usable bullet, else the first usable flavor."""
    company = F.lower(headline_fields(parts)["company"])

    def first_usable(candidates: str) -> Column:
        usable = F.filter(
            F.col(candidates),
            lambda t: (t != F.lit("")) & ~is_noise(t) & (F.lower(t) != company),
        )
        return F.get(usable, 0)

    return F.coalesce(
        F.nullif(title_fields(parts)["location"], F.lit("")),
        first_usable("bullets"),
        first_usable("flavors"),
        F.lit(""),
    )


def description_field(html: Column) -> Column:
    """The cleaned description HTML, stripped and cut to 3,000 characters."""
    for pattern, replacement in CLEAN_STEPS:
        html = F.regexp_replace(html, pattern, replacement)
    return F.substring(strip(html), 1, DESCRIPTION_LIMIT)


def criteria_fields() -> dict[str, Column]:
    """The four criteria columns; the last item with a header wins, even if empty."""

    def with_header(header: str):
        return lambda item: F.lower(item.getField("key")) == F.lit(header)

    out = {}
    for header, column in CRITERIA_HEADERS.items():
        matching = F.filter(F.col("criteria"), with_header(header))
        out[column] = F.coalesce(F.try_element_at(matching, F.lit(-1)).getField("value"), F.lit(""))
    return out


def salary_field(text: Column) -> Column:
    """The first dollar range in the description's plain text, verbatim, else ''."""
    return F.regexp_extract(F.coalesce(text, F.lit("")), SALARY_PATTERN, 0)


def posting_fields(parts: DataFrame) -> dict[str, Column]:
    """All nine posting fields from parts, never NULL."""
    heads = headline_fields(parts)
    fields = {
        "title": heads["title"],
        "company": heads["company"],
        "location": location_field(parts),
        "description": description_field(F.col("desc_html")),
        **criteria_fields(),
        "salary": salary_field(F.col("desc_text")),
    }
    return {name: F.coalesce(fields[name], F.lit("")) for name in POSTING_FIELDS}


def extract_title_fields(pages: DataFrame) -> DataFrame:
    """Per page: title, company and location split from the title element."""
    parts = page_parts(pages, keep=("page_id",))
    return parts.select("page_id", *[c.alias(n) for n, c in title_fields(parts).items()])


def extract_title_company(pages: DataFrame) -> DataFrame:
    """Per page: title and company from headline and company elements, else the title."""
    parts = page_parts(pages, keep=("page_id",))
    return parts.select("page_id", *[c.alias(n) for n, c in headline_fields(parts).items()])


def location_candidates(pages: DataFrame) -> DataFrame:
    """Per page and bullet or flavor element: its text and whether it is noise."""
    parts = page_parts(pages, keep=("page_id",))
    tagged = parts.select(
        "page_id",
        F.concat(
            F.transform("bullets", lambda t, i: F.struct(F.lit("bullet").alias("source"), (i + 1).alias("ord"), t.alias("text"))),
            F.transform("flavors", lambda t, i: F.struct(F.lit("flavor").alias("source"), (i + 1).alias("ord"), t.alias("text"))),
        ).alias("candidates"),
    )
    rows = tagged.select("page_id", F.inline("candidates"))
    return rows.select(
        "page_id", "source", F.col("ord").cast("int").alias("ord"), "text", is_noise(F.col("text")).alias("is_noise")
    )


def extract_location(pages: DataFrame) -> DataFrame:
    """Per page: the chosen location."""
    parts = page_parts(pages, keep=("page_id",))
    return parts.select("page_id", location_field(parts).alias("location"))


def extract_description(pages: DataFrame) -> DataFrame:
    """Per page: the cleaned description HTML."""
    parts = page_parts(pages, keep=("page_id",))
    return parts.select("page_id", F.coalesce(description_field(F.col("desc_html")), F.lit("")).alias("description"))


def extract_criteria(pages: DataFrame) -> DataFrame:
    """Per page: the four criteria columns."""
    parts = page_parts(pages, keep=("page_id",))
    return parts.select("page_id", *[c.alias(n) for n, c in criteria_fields().items()])


def extract_salary(pages: DataFrame) -> DataFrame:
    """Per page: the first dollar range in the description text."""
    parts = page_parts(pages, keep=("page_id",))
    return parts.select("page_id", salary_field(F.col("desc_text")).alias("salary"))


def extract_postings(
    pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), spread: bool = True
) -> DataFrame:
    """Per page: ``keep`` columns and the nine posting fields."""
    parts = page_parts(pages, keep=keep, spread=spread)
    return parts.select(*keep, *[c.alias(n) for n, c in posting_fields(parts).items()])


def latest_pages(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """The fetch with the highest ``page_id`` per URL, optionally only for ``urls``.

    ``urls`` is broadcast when its checked size allows, so the page table is
    filtered as it is scanned instead of being shuffled. The newest ``page_id`` of
    each URL is found first, without the pages' text; the whole rows are then
    taken by that unique id. So no page is sorted or aggregated, and a URL
    fetched very often costs one small row per task.
    """
    if urls is not None:
        pages = pages.join(checked_broadcast(urls.select(F.col("url")).distinct()), "url", "left_semi")
    cols = [c for c in ("page_id", "http_status", "html") if c in pages.columns]
    newest = pages.groupBy("url").agg(F.max("page_id").alias("page_id")).select("page_id")
    return pages.join(checked_broadcast(newest, beyond="shuffle_hash"), "page_id", "left_semi").select("url", *cols)


def attach_pages(rows: DataFrame, pages: DataFrame, url_col: str = "linkedin_url") -> DataFrame:
    """``rows`` with the latest fetch of their URL: ``page_id``, ``http_status`` and ``html``.

    A URL never fetched gets NULLs, which extraction treats as a failed fetch.
    """
    latest = latest_pages(pages, rows.select(F.col(url_col).alias("url")))
    return rows.join(latest, rows[url_col] == latest["url"], "left").drop("url")


def latest_postings(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """The nine posting fields of each URL's latest fetch."""
    return extract_postings(latest_pages(pages, urls), keep=("url", "page_id"), spread=False)


def extraction_coverage(pages: DataFrame) -> DataFrame:
    """Per field: pages, pages where the field is filled, and the share filled."""
    fields = [f for f in POSTING_FIELDS if f != "description"]
    postings = extract_postings(pages, keep=("page_id",))
    agg = postings.agg(
        F.count(F.lit(1)).alias("pages"),
        *[F.count_if(F.col(f) != F.lit("")).alias(f) for f in fields],
    )
    long = agg.unpivot(["pages"], fields, "field", "filled")
    share = F.coalesce(F.try_divide(F.col("filled").cast("double"), F.col("pages").cast("double")), F.lit(0.0))
    return long.select("field", "pages", F.col("filled").cast("long").alias("filled"), share.alias("share"))
