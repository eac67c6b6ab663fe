"""Property tests on small generated tables (all values are generated for the tests)."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from applyflow.functions.dates import parse_iso_date
from applyflow.functions.ordering import rank_within_groups, with_position
from applyflow.functions.text import percent_rounded, round_one_decimal, strip
from applyflow.operators import changes as C
from applyflow.operators import extraction as X
from applyflow.operators.listing import search_applications
from applyflow.schema import APPLICATION_COLUMNS, APPLICATIONS_SCHEMA, EDITS_SCHEMA, POSTING_PAGES_SCHEMA

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
STATUSES = st.sampled_from(["Applied", "Interviewing", "Offer", "Rejected", "Withdrawn", "applied", ""])
TEXT = st.sampled_from(["", " ", "A", "b", None])


def stored_rows(ids, starred):
    rows = []
    for i, s in zip(ids, starred):
        row = {c: None for c in APPLICATION_COLUMNS}
        row.update(
            id=i, linkedin_url=f"u{i}", job_title="t", company="c", location="l", status="Applied",
            date_applied=dt.date(2023, 1, 1), starred=s, notes="n",
        )
        rows.append(row)
    return rows


requests = st.lists(
    st.tuples(
        st.sampled_from(["status_change", "star_toggle", "edit", "refresh", "deletion"]),
        st.integers(0, 6),
        STATUSES,
        TEXT,
        TEXT,
        TEXT,
        TEXT,
    ),
    max_size=25,
)


@SETTINGS
@given(
    starred=st.lists(st.sampled_from([0, 1, None]), min_size=5, max_size=5),
    reqs=requests,
    repeat=st.integers(0, 3),
)
def test_batch_equals_one_at_a_time(spark, starred, reqs, repeat):
    ids = [1, 2, 3, 4, 5]
    rows = stored_rows(ids, starred)
    apps = spark.createDataFrame(rows, APPLICATIONS_SCHEMA)
    log_rows = [(k, seq + 1, i, s, t, c, loc, n) for seq, (k, i, s, t, c, loc, n) in enumerate(reqs)]
    log_rows += log_rows[:repeat]
    log = spark.createDataFrame(
        log_rows,
        "kind STRING, seq BIGINT, id BIGINT, status STRING, job_title STRING, company STRING, location STRING, notes STRING",
    )
    # One page per URL: title 'P - Q' and a salary, so a refresh changes title, company and salary.
    pages = spark.createDataFrame(
        [(100 + i, f"u{i}", None, 200, "<title>P - Q | x</title><div class='description__text'>$1 - $2</div>") for i in ids],
        POSTING_PAGES_SCHEMA,
    )
    got = {r.id: r.asDict() for r in C.apply_requests(apps, log, pages).collect()}

    table = {r["id"]: dict(r) for r in rows}
    seen = set()
    for kind, seq, i, status, title, company, location, notes in sorted(log_rows, key=lambda r: r[1]):
        if seq in seen or i not in table:
            seen.add(seq)
            continue
        seen.add(seq)
        row = table[i]
        if kind == "status_change":
            row["status"] = status
        elif kind == "star_toggle":
            row["starred"] = 0 if row["starred"] == 1 else 1
        elif kind == "edit" and title and company:
            row.update(job_title=title, company=company, location=location or "", notes=notes or "")
        elif kind == "refresh":
            row.update(job_title="P", company="Q", salary="$1 - $2", description="$1 - $2")
        elif kind == "deletion":
            del table[i]
    assert got == table


@SETTINGS
@given(
    keys=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50)), min_size=1, max_size=60),
    partitions=st.integers(1, 7),
    chunk=st.integers(1, 5),
)
def test_positions_do_not_depend_on_partitioning(spark, keys, partitions, chunk):
    rows = [(i, g, v) for i, (g, v) in enumerate(keys)]
    df = spark.createDataFrame(rows, "id BIGINT, g INT, v INT").repartition(partitions)
    order = [F.col("v").desc(), F.col("id").asc()]
    numbered = with_position(df, order, num_partitions=partitions if partitions % 2 else None)
    expected = sorted(rows, key=lambda r: (-r[2], r[0]))
    assert [r.id for r in numbered.orderBy("pos").collect()] == [r[0] for r in expected]
    assert sorted(r.pos for r in numbered.collect()) == list(range(1, len(rows) + 1))
    ranked = rank_within_groups(numbered, ["g"], chunk_rows=chunk).collect()
    for r in ranked:
        same = [e for e in expected if e[1] == r.g]
        assert r.group_size == len(same)
        assert [e[0] for e in same][r.pos_in_group - 1] == r.id


def test_edit_schema_matches_request_log(spark):
    edits = spark.createDataFrame([(1, 1, "t", "c", None, None, None)], EDITS_SCHEMA)
    log = C.request_log(edits=edits)
    assert log.columns == ["kind", "seq", "id", "status", "job_title", "company", "location", "notes"]


def like_python(text, term):
    """'%term%' with % any run, _ one character, ASCII-only case folding, everything else literal."""
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term.translate(fold))
    return text is not None and re.search(pattern, text.translate(fold), re.S) is not None


ALPHABET = st.sampled_from(["a", "A", "b", "%", "_", "\\", "é", "É", " ", "z"])


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    texts=st.lists(st.tuples(st.text(ALPHABET, max_size=6), st.text(ALPHABET, max_size=6)), min_size=1, max_size=12),
    term=st.text(ALPHABET, max_size=4),
)
def test_search_matches_like_semantics(spark, texts, term):
    rows = [(i, c, t) for i, (c, t) in enumerate(texts)]
    df = spark.createDataFrame(rows, "id BIGINT, company STRING, job_title STRING")
    got = sorted(r.id for r in search_applications(df, term).collect())
    expected = sorted(i for i, c, t in rows if not term or like_python(c, term) or like_python(t, term))
    assert got == expected


DATE_CHARS = st.sampled_from(list("0123456789-/ "))


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    texts=st.lists(
        st.one_of(
            st.builds(
                lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}",
                st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32),
            ),
            st.text(DATE_CHARS, max_size=11),
        ),
        min_size=1,
        max_size=15,
    )
)
def test_date_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.d for r in df.select(parse_iso_date(F.col("t")).alias("d")).collect()]

    def expected(t):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return None
        try:
            return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
        except ValueError:
            return None

    assert got == [expected(t) for t in texts]


SALARY_CHARS = st.sampled_from(list("$0123456789,.-–— tokK/ "))
NOISE_CHARS = st.sampled_from(list("0123456789 OoVvAaCcLlIiKkSsPpNnTtEeWwR "))


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    salaries=st.lists(st.text(SALARY_CHARS, max_size=24), min_size=1, max_size=20),
    noises=st.lists(st.text(NOISE_CHARS, max_size=16), min_size=1, max_size=20),
)
def test_patterns_behave_like_python_regex(spark, salaries, noises):
    # The Java patterns without their inline flags are the Python patterns.
    salary_py = re.compile(X.SALARY_PATTERN.replace("(?U)", ""))
    noise_py = re.compile(X.NOISE_PATTERN.replace("(?iU)", ""), re.IGNORECASE)
    df = spark.createDataFrame([(t,) for t in salaries], "t STRING")
    got = [r.s for r in df.select(X.salary_field(F.col("t")).alias("s")).collect()]
    assert got == [(m.group(0) if (m := salary_py.search(t)) else "") for t in salaries]
    df = spark.createDataFrame([(t,) for t in noises], "t STRING")
    got = [r.n for r in df.select(X.is_noise(F.col("t")).alias("n")).collect()]
    assert got == [bool(noise_py.search(t)) or t.lower().startswith("over ") for t in noises]


TITLE_TOKENS = st.sampled_from(["Acme", "hiring", "in", "Test", "x", " ", "  ", "\t", "\xa0", " - ", " | ", "-", "|"])


def split_title(text):
    """The title rules in Python: cut at ' | ', strip, then 'C hiring T in L', else 'T - C', else all title."""
    raw = text.split(" | ")[0].strip()
    found = re.match(X.HIRING_PATTERN.replace("(?dU)", ""), raw)
    if found:
        return found.group(2).strip(), found.group(1).strip(), found.group(3).strip()
    if " - " in raw:
        title, company = raw.split(" - ", 1)
        return title.strip(), company.strip(), ""
    return raw, "", ""


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(titles=st.lists(st.lists(TITLE_TOKENS, max_size=9).map("".join), min_size=1, max_size=20))
def test_title_rules_behave_like_python(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "title_text STRING")
    cols = X.title_fields(df)
    got = [tuple(r) for r in df.select(cols["title"], cols["company"], cols["location"]).collect()]
    assert got == [split_title(t) for t in titles]


HTML_TOKENS = st.sampled_from(
    ["<!--", "-->", "<br>", "<br/>", "<br />", "<p>", "</p>", "<li>", "</li>", "<span>", "</span>", " ", "\n", "a", "\xa0", "\t"]
)


def clean_python(html):
    for pattern, replacement in X.CLEAN_STEPS:
        html = re.sub(pattern.replace("(?d)", "").replace("(?U)", ""), replacement, html)
    return html.strip()[: X.DESCRIPTION_LIMIT]


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(htmls=st.lists(st.lists(HTML_TOKENS, max_size=14).map("".join), min_size=1, max_size=20))
def test_description_cleanup_behaves_like_python(spark, htmls):
    df = spark.createDataFrame([(h,) for h in htmls], "h STRING")
    got = [r.d for r in df.select(X.description_field(F.col("h")).alias("d")).collect()]
    assert got == [clean_python(h) for h in htmls]


SPACE_CHARS = st.sampled_from(["a", " ", "\t", "\n", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", " ", "​", "　", " "])


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.text(SPACE_CHARS, max_size=8), min_size=1, max_size=20))
def test_strip_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    assert [r.s for r in df.select(strip(F.col("t")).alias("s")).collect()] == [t.strip() for t in texts]


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs=st.lists(st.tuples(st.integers(0, 5000), st.integers(-50, 3000)), min_size=1, max_size=40))
def test_rounding_matches_python(spark, pairs):
    rows = [(n, d) for n, d in pairs]
    df = spark.createDataFrame(rows, "n BIGINT, d INT")
    per_week = F.col("n").cast("double") / F.greatest(F.col("d") / F.lit(7.0), F.lit(1.0))
    got = df.select(
        round_one_decimal(per_week).alias("w"),
        percent_rounded(F.least(F.col("n"), F.abs(F.col("d"))), F.col("n")).alias("r"),
    ).collect()
    for (n, d), r in zip(rows, got):
        assert r.w == round(n / max(d / 7, 1), 1)
        assert r.r == (0 if n == 0 else round(min(n, abs(d)) / n * 100))
