"""The Jaccard join against a comparison of all pairs, on texts made up for these tests."""

import re

import numpy as np

from applyflow.llm.jaccard_join import JoinRules, jaccard_components, measured

DOCS = "doc_id long, text string, id long, component_id string, n int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return {(rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if label[j] == label[i])) for i in range(len(rows))}


def found(spark, rows, rules=JoinRules()):
    docs = spark.createDataFrame([(i, t, 0, "own", 1) for i, t in rows], DOCS)
    return [tuple(r) for r in jaccard_components(docs, rules).collect()]


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        i = rng.integers(0, len(words))
        words[i : i + 1] = [[], [f"e{rng.integers(1e9)}"], [words[i], f"e{rng.integers(1e9)}"]][rng.integers(0, 3)]
    return words


def test_components_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    prose = lambda n: [f"w{x}" for x in rng.integers(0, 5000, n)]
    texts = [None, "", " \n", "One", "one", "a b c", "A b  c", "a b c d e", " ".join(prose(30_000))]
    for size in (12, 60, 200):
        base = prose(size)
        texts += [" ".join(edited(rng, base, rng.integers(0, max(size // 12, 2)))) for _ in range(40)]
    chain = prose(300)
    for _ in range(12):  # each link is near the last, the ends are far apart
        chain = edited(rng, chain, 5)
        texts.append(" ".join(chain))
    order = rng.permutation(len(texts))
    rows = [(int(i) + 5, t) for i, t in zip(order, texts)] + [(900, texts[20]), (901, texts[20].upper())]
    result = found(spark, rows)
    assert len(result) == len(rows)
    assert set(result) == expected(rows)
    assert found(spark, rows[:0]) == []


def test_texts_of_one_template_link_only_where_they_are_near(spark):
    """Hundreds of texts about 0.75 similar to each other, with near pairs among them: new pivots are needed again and again."""
    rng = np.random.default_rng(9)
    prose = lambda n: [f"w{x}" for x in rng.integers(0, 10**6, n)]
    template, rows = prose(180), []
    for k in range(120):
        own = [*prose(rng.integers(5, 30)), *template]
        rows.append((2 * k, " ".join(own)))
        if k % 4 == 0:
            rows.append((2 * k + 1, " ".join(own[:-2])))
    for pivots, few_share in ((32, 1), (2, 0.1)):
        assert set(found(spark, rows, JoinRules(pivots=pivots, few_share=few_share))) == expected(rows)


def test_rows_without_an_id_stay_alone(spark):
    rows = [(None, "a b"), (None, "a b"), (3, "a b"), (9, "a b")]
    for few_share in (0, 1):
        assert sorted(found(spark, rows, JoinRules(few_share=few_share)), key=str) == [(3, 1, 3), (9, 1, 3), (None, 1, None), (None, 1, None)]


def test_rows_that_share_an_id_link_as_one(spark):
    words = [f"w{i}" for i in range(60)]
    near, other = " ".join(words[:-1]), " ".join(f"v{i}" for i in range(8))
    rows = [(1, other), (1, " ".join(words)), (2, near), (3, other + " more")]
    for few_share in (0, 1):
        assert {(i, c) for i, _, c in found(spark, rows, JoinRules(few_share=few_share))} == {(1, 1), (2, 1), (3, 1)}


def test_texts_in_no_pair_are_not_shuffled(spark):
    docs = spark.createDataFrame([(i, f"a b c d e f{i // 2}") for i in range(50)], "doc_id long, text string")
    pairs = spark.createDataFrame([(3, 2), (9, 4)], "a long, b long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the pairs' table were large
    try:
        result = measured(pairs, docs)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert {(r.a, r.b, r.linked) for r in result.collect()} == {(3, 2, True), (9, 4, False)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    kinds = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert kinds and all("BroadcastHashJoin" in line for line in kinds)
