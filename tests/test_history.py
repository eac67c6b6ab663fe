"""Forecasts, pace, spellings, restoring and searching against plain Python, on rows made up for these tests."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from applyflow.operators import company_names, history, pace, search
from applyflow.plans import runs
from applyflow.sources.export import export_rows
from applyflow.sources.tables import apply_defaults, read_applications
from tests.conftest import data_dir

NOW = dt.datetime(2024, 1, 1)


def stored(spark, rows, columns="id long, linkedin_url string, company string, status string, date_applied date"):
    return apply_defaults(spark.createDataFrame(rows, columns), NOW)


def changes(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], "seq long, id long, status string, requested_at timestamp")


def test_chances_of_a_chain_with_a_loop_and_a_dead_end(spark):
    # Applied -> Interviewing (2), Rejected (1), Lost (1); Interviewing -> Offer (1), Applied (1). Lost is never left.
    paths = [["Interviewing", "Offer", "Applied"], ["Interviewing", "Applied", "Rejected"], ["Lost"]]
    apps = stored(spark, [(i, f"u{i}", "c", "Applied", NOW.date()) for i in range(3)])
    moves = [(10 * i + k, i, s) for i, path in enumerate(paths) for k, s in enumerate(path)]
    found = {r.status: r for r in history.stage_forecast(apps, changes(spark, moves)).collect()}
    # a = i/2 with i = 1/2 + a/2 for offers; a = 1/4 + i/2 with i = a/2 for rejections.
    assert set(found) == {"Applied", "Interviewing"} and found["Applied"].moves == 4
    assert found["Applied"].offer_chance == pytest.approx(1 / 3) and found["Interviewing"].offer_chance == pytest.approx(2 / 3)
    assert found["Applied"].rejected_chance == pytest.approx(1 / 3) and found["Interviewing"].rejected_chance == pytest.approx(1 / 6)
    assert found["Applied"].withdrawn_chance == 0


def cost(counts, cuts):
    roots, edges = np.sqrt(counts), [0, *cuts, len(counts)]
    return sum(np.log(len(counts)) + ((roots[a:b] - roots[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))


def test_periods_cost_least_of_all_cuts():
    rng = np.random.default_rng(1)
    for _ in range(30):
        counts = rng.poisson(np.repeat(rng.integers(0, 60, 3), 3))
        options = [c for k in range(len(counts)) for c in combinations(range(1, len(counts)), k)]
        best = min(options, key=lambda c: (round(cost(counts, c), 9), len(c), c))
        assert pace.steady_periods(counts) == [0, *best]
    assert pace.steady_periods(np.full(200, 9)) == [0] and pace.steady_periods(np.zeros(0)) == []


def test_a_planted_change_of_pace_is_found(spark):
    days = [dt.date(2023, 1, 2) + dt.timedelta(w * 7 + d) for w in range(30) for d in range(2 if w < 12 else 7) for _ in range(4)]
    apps = stored(spark, [(i, f"u{i}", "c", "Applied", d) for i, d in enumerate(days)])
    found = pace.activity_shifts(apps, dt.date(2023, 1, 1) + dt.timedelta(210)).orderBy("start_date").collect()
    assert [(r.start_date, r.weeks, r.per_week) for r in found] == [(dt.date(2023, 1, 2), 12, 8.0), (dt.date(2023, 3, 27), 18, 28.0)]
    assert pace.activity_shifts(apps, dt.date(2020, 1, 1)).collect() == []


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_spellings_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    names = {"a", "B", "b", "", "ab", "É", "é", "Acme", "ACME", "Acme ", "Amce"}
    for base in ("Nordwind", "Müller & Söhne", "International Business Consulting", "Gesellschaft für angewandte Datenverarbeitung"):
        for _ in range(25):
            text = list(base)
            for _ in range(rng.integers(0, 4)):
                at = rng.integers(0, len(text))
                text[at : at + 1] = [[], ["x"], [text[at], "É"]][rng.integers(0, 3)]
            names.add("".join(text))
    names = sorted(names)
    apps = stored(spark, [(i, f"u{i}", n, "Applied", NOW.date()) for i, n in enumerate([*names, "Acme"])])
    fold = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    wanted = {(a, b, d) for a, b in combinations(names, 2) if a and (d := distance(a.translate(fold), b.translate(fold))) <= 2}
    found = company_names.company_spellings(apps).collect()
    assert len(found) == len(wanted) and {tuple(r)[:3] for r in found} == wanted
    assert {r.rows_a for r in found if r.company_a == "Acme"} == {2}


def test_a_restored_table_exports_the_same_records(spark):
    root = data_dir("sf0.001")
    restored = runs.run_restore_csv_backup(spark, root)
    assert [r.id for r in restored.orderBy("id").collect()] == list(range(1, restored.count() + 1))
    assert sorted(map(tuple, export_rows(restored).collect())) == sorted(map(tuple, export_rows(read_applications(spark, root)).collect()))


def test_a_search_opens_only_the_folders_of_its_words(spark, scratch):
    apps = stored(spark, [(i, f"u{i}", f"Firm{i} Énergie", "Applied", NOW.date()) for i in range(300)])
    search.write_word_index(apps, scratch + "/index")
    found = search.search_index(spark, scratch + "/index", "FIRM7  firm7, énergie?", 3)
    assert [r.id for r in found.collect()] == [7, 0, 1]
    assert search.search_index(spark, scratch + "/index", "?!", 3).collect() == []
    plan = spark.read.parquet(scratch + "/index/postings").where("shard in (3) and word in ('firm7')")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan and "EqualTo(word,firm7)" in plan
