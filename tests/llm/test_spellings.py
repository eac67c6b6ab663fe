"""Spelling variants against a comparison of all pairs, on words made up for these tests."""

import re
from collections import Counter

import numpy as np

from applyflow.llm.spellings import near_words, spelling_variants

DOCS = "doc_id long, text string, word string, n int"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = [r.translate(fold) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(runs).items() if n >= 2 and len(w) >= 7}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * counts[w]:
            form[w] = best
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return out


def corpus():
    rng = np.random.default_rng(5)
    letters = list("aabeéßÀ")
    bases = ["".join(rng.choice(letters, n)) for n in (7, 8, 8, 9, 12, 17)] + ["aaaaaaaa"]
    words = []
    for base in bases:
        words += [base] * 300
        for _ in range(60):
            w = list(base)
            for _ in range(rng.integers(1, 3)):
                i = rng.integers(0, len(w))
                w[i : i + 1] = [[], [rng.choice(letters)], [w[i], rng.choice(letters)]][rng.integers(0, 3)]
            words += ["".join(w)] * int(rng.integers(1, 5))
    rng.shuffle(words)
    return [None, "", "12 -", "Short", "x" * 30_000, "x" * 30_001 + " " + "x" * 30_001, "x" * 30_000, *(", ".join(words[i::40]) for i in range(40))]


def test_variants_equal_all_pairs(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, x, "own", 1) for i, x in enumerate(texts)], DOCS)
    found = [tuple(r) for r in spelling_variants(docs).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(texts)
    assert any(r[1] and r[2] != r[1] for r in found)  # a form that has a form itself


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([(1, None, "", 0), (2, "a b", "", 0)], DOCS)).collect() == []


def test_words_that_share_most_letters(spark):
    words = [f"shared{chr(97 + i)}{chr(97 + j)}common{chr(97 + j)}" for i in range(26) for j in range(26)]
    found = near_words(spark.createDataFrame([(w, 2) for w in words], "word string, n long")).collect()
    assert {tuple(r)[:2] for r in found} == {(a, b) for a in words for b in words if one_edit(a, b)}
