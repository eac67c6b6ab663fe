"""The filter audit against filters applied one after another, on small rows made up for these tests."""

import re
from itertools import permutations

import numpy as np

from applyflow.llm.filter_audit import audit_orders, failure_counts, lattice_edges

DOCS = "doc_id long, text string, lang string, part string, n int"
LABELS = "doc_id long, quality int, toxic int"


def texts():
    rng = np.random.default_rng(3)
    prose = lambda n, kinds: " ".join(f"w{x}" for x in rng.integers(0, kinds, n))
    some = [prose(rng.integers(150, 260), rng.choice([40, 900])) + rng.choice([" end", " #1", " ABCDEFGHIJKLMNOPQRSTUVWXYZABCDEFGH"]) for _ in range(60)]
    return [None, "", " \n", "a" * 50_000, *some, *some[:20], *some[:5], "é\x0bÉ " * 300]


def failing(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": text in earlier,
    }


def expected(rows, labels):
    marks = {}
    for i, quality, toxic in labels:
        good, bad = marks.get(i, (False, False))
        marks[i] = (good or quality == 1, bad or toxic == 1)
    docs = []
    for i, text, lang, *_ in rows:
        earlier = {(t or "") for j, t, *_ in rows if j < i}
        docs.append((lang or "", failing(text or "", earlier), *marks.get(i, (False, False))))
    out, total = {}, {}
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[1][f]]
                left = [d for d in left if not d[1][f]]
                fail = [d for d in docs if d[0] == part and d[1][f]]
                only = sum(sum(d[1].values()) == 1 for d in fail)
                out[part, "".join(order), step] = [len(left), len(gone), len(fail) - len(gone), only, sum(d[2] for d in gone), sum(d[3] for d in gone)]
                total[part, f] = total.get((part, f), 0) + len(gone)
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_equals_filters_applied_one_by_one(spark):
    rows = [(i, x, ["en", None, "fr"][i % 3], "own", 1) for i, x in enumerate(texts())]
    rows += [rows[7], rows[8]]  # delivered twice
    labels = [(i, int(i % 4 == 0), int(i % 5 == 0)) for i in range(0, len(rows), 2)] + [(8, None, 1), (8, 0, 1)]
    counts = failure_counts(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS))
    result = audit_orders(counts, "ABCDE").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in result} == expected(rows, labels)
    assert len(result) == 3 * 600


def test_rows_without_an_id_are_kept_and_an_empty_table_gives_none(spark):
    rows = [(None, "x", "en", "", 0), (None, "x", "en", "", 0), (3, "x", "en", "", 0), (4, "x", "en", "", 0)]
    labels = spark.createDataFrame([], LABELS)
    counts = failure_counts(spark.createDataFrame(rows, DOCS), labels)
    last = audit_orders(counts, "ABCDE").where("filter_order = 'EABCD' and step = 1").first()
    assert (last.kept, last.removed) == (3, 1)
    assert audit_orders(failure_counts(spark.createDataFrame([], DOCS), labels), "ABCDE").collect() == []


def test_each_filter_is_on_every_order_once():
    orders = {}
    for _, f, _, n in lattice_edges(4):
        orders[f] = orders.get(f, 0) + n
    assert orders == dict.fromkeys(range(4), 24)
