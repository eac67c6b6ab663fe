"""The listing against a plain Python version over the odd tables, for every sort."""

import datetime as dt
import re

import pytest

from applyflow.operators import listing as L
from applyflow.sources.tables import read_applications
from tests.conftest import data_dir

AS_OF = dt.date(2024, 3, 15)
RANK = {"Interviewing": 1, "Offer": 2, "Applied": 3, "Rejected": 4, "Withdrawn": 5}


def like(text, term):
    """Stored-table LIKE '%term%': ASCII-only case folding, % and _ as wildcards."""
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term.translate(fold))
    return text is not None and re.search(pattern, text.translate(fold), re.S) is not None


def flat_key(sort):
    def desc_date(r):
        return -r.date_applied.toordinal()

    if sort == "company":
        return lambda r: (r.company.encode("utf-8"), desc_date(r), r.id)
    if sort == "status":
        return lambda r: (RANK.get(r.status, 0), desc_date(r), r.id)
    if sort == "starred":
        return lambda r: ({1: 0, 0: 1}.get(r.starred, 2) if r.starred in (0, 1) else 2, desc_date(r), r.id)
    return lambda r: (desc_date(r), r.created_at is None, -(r.created_at.timestamp() if r.created_at else 0), r.id)


@pytest.fixture(scope="module")
def apps(spark):
    return read_applications(spark, data_dir("odd")).cache()


@pytest.mark.parametrize("sort", ["date", "company", "status", "starred", "unknown"])
@pytest.mark.parametrize("status, search", [("", ""), ("Applied", ""), ("", "data"), ("Interviewing ", "_a%")])
def test_listing_matches_plain_python(apps, sort, status, search):
    rows = [r for r in apps.collect() if (not status or r.status == status) and (not search or like(r.company, search) or like(r.job_title, search))]
    flat = sorted(rows, key=flat_key(sort))
    order, groups = [], {}
    for r in flat:
        if r.date_applied not in groups:
            groups[r.date_applied] = []
            order.append(r.date_applied)
        groups[r.date_applied].append(r)
    expected = {}
    for g, day in enumerate(order, start=1):
        for p, r in enumerate(groups[day], start=1):
            age = (AS_OF - r.date_applied).days
            level = "none"
            if r.status == "Applied" and age >= 21:
                level = "critical"
            elif r.status == "Applied" and age >= 14:
                level = "warning"
            expected[r.id] = (g, p, len(groups[day]), age, level)
    got = {
        r.id: (r.group_pos, r.pos_in_group, r.group_size, r.days_since, r.stale_level)
        for r in L.list_applications(apps, AS_OF, status, search, sort).collect()
    }
    assert got == expected
