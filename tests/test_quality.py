"""History and data-quality reports against brute-force versions on the odd tables."""

from collections import Counter

import pytest

from applyflow.operators import quality as Q
from applyflow.plans import reference_sql, runs
from applyflow.sources.tables import read_table
from tests.compare import diff, duck
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    root = data_dir("odd")
    return {n: read_table(spark, root, n) for n in ("applications", "legacy_applications", "status_changes")}


def test_company_groups_match_union_find(odd):
    pairs = set()
    for t in ("applications", "legacy_applications"):
        for r in odd[t].select("linkedin_url", "company").collect():
            if r.company:
                pairs.add((r.linkedin_url, r.company))
    by_url = {}
    for url, company in pairs:
        by_url.setdefault(url, set()).add(company)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    linked = set()
    for companies in by_url.values():
        if len(companies) > 1:
            first, *rest = sorted(companies)
            linked.update(companies)
            for c in rest:
                parent[find(c)] = find(first)
    members = {}
    for c in linked:
        members.setdefault(find(c), []).append(c)
    expected = {c: min(group) for group in members.values() for c in group}
    got = {r.company: r.group_id for r in Q.company_name_groups(odd["applications"], odd["legacy_applications"]).collect()}
    assert got == expected


def test_transitions_match_replay(odd):
    stored = {r.id: r.status for r in odd["applications"].collect()}
    changes = {r.seq: r for r in odd["status_changes"].collect() if r.id in stored}
    current = dict(stored)
    moves = Counter()
    for seq in sorted(changes):
        r = changes[seq]
        moves[(current[r.id], r.status)] += 1
        current[r.id] = r.status
    got = {(r.from_status, r.to_status): r.cnt for r in Q.status_transitions(odd["applications"], odd["status_changes"]).collect()}
    assert got == dict(moves)
    assert sum(got.values()) == len(changes)


NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(reference_sql) if n.endswith("_SQL"))


@pytest.fixture(scope="module")
def odd_con():
    return duck(data_dir("odd"))


@pytest.mark.parametrize("name", NAMES)
def test_reference_sql_on_odd_tables(spark, odd_con, name):
    result = getattr(runs, f"run_{name}")(spark, data_dir("odd"))
    assert diff(result, odd_con, getattr(reference_sql, f"{name.upper()}_SQL")) == ""


def test_company_response_times_within_rank_error(spark):
    root = data_dir("sf0.1")
    apps = read_table(spark, root, "applications")
    changes = read_table(spark, root, "status_changes")
    exact = {}
    for r in Q.days_to_first_response(apps, changes).join(apps.select("id", "company"), "id").collect():
        exact.setdefault(r.company, []).append(r.days)
    got = {r.company: r for r in Q.company_response_times(apps, changes).collect()}
    assert set(got) == set(exact)
    for company, days in exact.items():
        days.sort()
        n = len(days)
        row = got[company]
        assert row.responses == n and row.median_days in days
        lo = sum(1 for d in days if d < row.median_days)
        hi = sum(1 for d in days if d <= row.median_days)
        assert lo - 0.01 * n - 1 <= 0.5 * n <= hi + 0.01 * n + 1
