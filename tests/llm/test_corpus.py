"""Corpus operators against plain Python versions, on small rows made up for these tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from applyflow.llm import decontaminate, main_text, near_duplicates, pieces, privacy, quality, substrings, token_counts, toxicity, url_filters

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
RNG = np.random.default_rng(4)
WORDS = [f"w{i}" for i in range(4000)]


def prose(n, words=WORDS):
    return " ".join(RNG.choice(words, n))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark, texts, **more):
    """Documents 0, 1, ... with extra columns whose names the operators use themselves."""
    rows = [(i, x, "en", "s", 7, "kept", "found") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, kept string, _found string")


ODD = [None, "", " \n\t ", "a", "é ü\r\n\x0b日本 x", "x" * 70_000, "a b c d e f g h i j k l m n", "a b c d e f g h i j k l m n", "\n\n a\n a\n a\n\n"]


@pytest.fixture(scope="module")
def texts():
    base, shared = prose(300), prose(20)
    edited = base.split()
    edited[5] = edited[200] = "changed"
    return [*ODD, base, base, " ".join(edited), f"{prose(40)} {shared} {prose(9)}", f"{shared}\n{prose(30)}", prose(60_000), f"{prose(12)} {shared}"]


OPERATORS = {
    "quality": quality.quality_report,
    "near": near_duplicates.near_duplicate_classes,
    "counts": lambda d: token_counts.token_counts(d, pieces.model_path()),
    "tokens": lambda d: pieces.tokenization_report(d, pieces.model_path()),
    "privacy": privacy.privacy_report,
    "substrings": substrings.substring_report,
    "contamination": lambda d: decontaminate.contamination_report(d, d.select(F.col("doc_id").alias("item_id"), "text").where("doc_id = 6")),
    "toxicity": lambda d: toxicity.toxicity_scores(d, d.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result_and_empty_tables_none(spark, name, texts):
    docs = table(spark, texts)
    assert sorted(r.doc_id for r in OPERATORS[name](docs).collect()) == list(range(len(texts)))
    empty = OPERATORS[name](docs.limit(0))
    assert empty.collect() == []


def test_quality_counts(spark, texts):
    for r in quality.quality_report(table(spark, [*texts, "#a |b\n#a |b\nc <", "p q r s t p q r s t " * 3])).collect():
        text = ([*texts, "#a |b\n#a |b\nc <", "p q r s t p q r s t " * 3][r.doc_id]) or ""
        words = SPACED.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {j for k, w in enumerate(windows) if len(texts) and windows.count(w) > 1 for j in range(k, k + 5)} if len(words) < 1000 else None
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>") and r.n_dup_lines == len(lines) - len(set(lines))
        if repeated is not None:
            assert r.n_repeat_words == len(repeated)
            assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_quality_keeps_prose_and_rejects_other_text(spark):
    common = quality.COMMON_WORDS["en"]
    good = [" ".join(w for pair in zip(RNG.choice(common, 150), RNG.choice(["house", "river", "morning", "paper"], 150)) for w in pair) for _ in range(40)]
    symbols, lists = "#$% {}[] *** &&& 123 " * 60, prose(300, [f"item{i}x" for i in range(900)])
    kept = {r.doc_id for r in quality.keep_good(table(spark, [*good, symbols, lists])).collect()}
    assert kept == set(range(40))


def test_near_duplicates_by_brute_force(spark):
    base = prose(400).split()
    texts = [" ".join(base)] * 3
    for edits in (1, 3, 6, 12, 30, 60):  # from near copies to texts that only share passages
        words = list(base)
        for k in RNG.choice(400, edits, replace=False):
            words[k] = f"new{edits}x{k}"
        texts.append(" ".join(words))
    texts += ["one two", "one two", "two one", None, "", prose(200)]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    bags = [{tuple((x or "").split()[k : k + 5]) for k in range(max(1, len((x or "").split()) - 4))} for x in texts]
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            similarity = len(a & b) / len(a | b)
            if texts[i] and texts[j] and similarity > 0.85:
                assert found[i] == found[j]
            if similarity < 0.6:
                assert found[i] != found[j]
    assert found[12] == 12 and found[13] == 13
    assert near_duplicates.keep_one_of_each(table(spark, texts)).columns == table(spark, []).columns


def test_buckets_in_several_classes_get_a_second_centre(spark):
    members = [(0, 7, 1, 3.0), (0, 7, 2, 2.0), (0, 7, 3, 1.0), (0, 7, 4, 1.0), (1, 9, 1, 3.0), (1, 9, 2, 2.0)]
    members = spark.createDataFrame(members, "band int, bucket long, text_id long, centrality double")
    pairs = lambda *classes: {tuple(r) for r in near_duplicates.candidate_pairs(members, *classes).collect()}
    assert pairs() == {(2, 1), (3, 1), (4, 1)}
    assert pairs(spark.createDataFrame([(1, 1), (2, 1)], "node long, label long")) == {(1, 3), (2, 3), (4, 3)}


def test_close_pairs_within_a_family_of_similar_texts(spark):
    def edited(words, n):
        words = list(words)
        for k in RNG.choice(len(words), n, replace=False):
            words[k] = f"e{RNG.integers(10**12)}"
        return words

    template = prose(400).split()
    texts = [" ".join(edited(base, 3)) for base in (edited(template, 3) for _ in range(200)) for _ in range(2)]
    texts += [prose(12) for _ in range(600)]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    bags = [{tuple(x.split()[k : k + 5]) for k in range(len(x.split()) - 4)} for x in texts]
    times = Counter(s for bag in bags for s in bag)
    weight = lambda bag: sum(1 / (1 + times[s] / len(texts)) for s in bag)
    similar = lambda a, b: weight(bags[a] & bags[b]) / weight(bags[a] | bags[b])
    close = [(i, i + 1) for i in range(0, 400, 2) if similar(i, i + 1) > 0.801]
    assert len(close) > 100 and similar(0, 2) < 0.78
    assert [(a, b) for a, b in close if found[a] != found[b]] == []
    assert len({found[i] for i in range(400)}) > 100


def test_weighted_samples_agree_as_often_as_bags_are_similar():
    shingles = RNG.integers(0, 2**63, 300).astype(np.uint64)
    u, v = RNG.uniform(0.5, 3, 200), RNG.uniform(0.5, 3, 200)
    sampler = near_duplicates.Sampler(3000)
    _, a = sampler.sample(np.zeros(200, int), shingles[:200], u)
    _, b = sampler.sample(np.zeros(200, int), shingles[50:250], v)
    both = np.minimum(u[50:], v[:150]).sum()
    assert abs((a == b).mean() - both / (u.sum() + v.sum() - both)) < 0.04


def test_substrings_by_brute_force(spark, texts):
    words = [SPACED.findall(x or "") for x in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for r in substrings.substring_report(table(spark, texts), part_bytes=1000).collect():
        w = words[r.doc_id]
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < r.doc_id for j in range(k, k + 13)}
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone)))


def test_substrings_where_ids_repeat(spark):
    shared = [prose(20) for _ in range(3)]
    rows = [(1, shared[0]), (1, f"{prose(5)} {shared[1]}"), (2, f"{shared[1]} {prose(30)} {shared[2]}"), (2, f"{prose(3)} {shared[0]}"), (2, f"{prose(3)} {shared[2]}")]
    rows = [(i, x, len(x.split())) for i, x in rows for _ in range(3)]  # each row three times
    removed = {rows[6][1]: 20, rows[9][1]: 20}
    for partitions in (1, 7):
        docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(partitions)
        for window in (13, 4):
            found = sorted((r.doc_id, r.n_words, r.n_removed) for r in substrings.cut_repeated_passages(docs, window, part_bytes=100).collect())
            assert found == sorted((i, n, removed.get(x, 0)) for i, x, n in rows)


@pytest.mark.parametrize("pass_bytes", [64 << 20, 150])
def test_contamination_by_brute_force(spark, texts, pass_bytes):
    items = [("b", texts[12][60:400]), ("a", "É, ü"), ("a", "E f! G"), ("c", None), ("d", ""), (None, "k L m"), ("e", prose(30)), ("é", "日本")]
    docs = [*texts, "x É--ü E", "e F g h k l", "d e f"]
    find = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    windows = {}
    for item, x in items:
        w = find(x)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.contamination_report(table(spark, docs), bench, pass_bytes=pass_bytes).collect()
    for r in found:
        w, hit, named = find(docs[r.doc_id]), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    named |= own - {None}
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(w), len(hit), len(named), sha(",".join(sorted(named))), bool(hit))
    assert any(r.contaminated for r in found)
    clean = decontaminate.cut_test_passages(table(spark, docs), bench, pass_bytes=pass_bytes)
    assert clean.columns == table(spark, []).columns and clean.count() == len(docs)
    kept = {r.doc_id: r.text for r in clean.collect()}
    assert kept[0] is None and all(kept[r.doc_id] == docs[r.doc_id] for r in found if not r.contaminated)


def test_encoding_equals_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    model = pieces.PieceModel(pieces.model_path())
    parts = ["a", "the", " ", "  ", "\n", "▁", "23", "é", "😀", "\t", "ing", "\x00", "日本", "<s>", " " * 20]
    some = ["", " ", "\n", "a" * 3000, " " * 2000 + "b", "ab" * 1000, *("".join(RNG.choice(parts, RNG.integers(1, 40))) for _ in range(3000))]
    for text, found in zip(some, model.encode(some)):
        ids = np.frombuffer(found, np.int32)
        assert ids.tolist() == library.encode(text) and model.decode(ids) == library.decode(ids.tolist())
    docs = table(spark, [*some[-1200:], None])
    for r in pieces.tokenization_report(docs, pieces.model_path()).collect():
        ids = library.encode([*some[-1200:], ""][r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))


def test_token_counts_equal_a_unigram_tokenizer():
    from tokenizers import Tokenizer, models

    counter = token_counts.TokenCounter.read(pieces.model_path())
    low = counter.unknown + token_counts.UNKNOWN_COST
    vocabulary = [("<unk>", 0.0), *((f"<0x{b:02X}>", low) for b in range(256)), *((p.replace(" ", "▁"), x) for p, x in counter.pieces.items())]
    library = Tokenizer(models.Unigram(vocabulary, 0, True))
    for _ in range(1000):
        text = "".join(RNG.choice(["a", "b", "the", " ", "  ", "\n", "23", "é", "😀", "\t", "ing", "日本"], 20))
        assert counter.count(text)[0] == len(library.encode("▁" + text.replace(" ", "▁")).ids)


def test_personal_data_by_their_patterns():
    # All addresses and numbers here are made up.
    text = "a@b@c.de x.y+z@mail-1.example.com. 1.2.3.4 256.1.1.1 1.2.3.4.5; 4111 1111 1111 1111; 4111111111111112; +1 (555) 010-9999 +12 @x.y é@é.com q@r.s@t.u"
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    found = privacy.personal_data(text)
    assert [x[1:] for x in found if x[0] == "email"] == [m.span() for m in email.finditer(text)]
    assert [text[a:b] for kind, a, b in found if kind != "email"] == ["1.2.3.4", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert privacy.personal_data(privacy.sanitise(text, [], privacy.DisclosureRules())) == []


def test_terms_that_stand_with_one_entity_only_disclose_it(spark):
    # Made-up people: "Zarquon" stands near one address only, "contact" near all of them.
    texts = [f"{prose(3)} contact Zarquon {prose(2)} z@example.com {prose(4)}" for _ in range(6)]
    texts += [f"{prose(3)} contact {prose(3)} p{i}@example.com {prose(4)}" for i in range(30)]
    rows = privacy.privacy_report(table(spark, texts)).collect()
    terms = {texts[r.doc_id][int(a) : int(b)] for r in rows for kind, a, b in (x.split(":") for x in r.spans.split(",")) if kind == "term"}
    assert terms == {"Zarquon"}
    clean = {r.doc_id: r.text for r in privacy.remove_personal_data(table(spark, [*texts, None, "plain"])).collect()}
    assert clean[36] is None and clean[37] == "plain" and "Zarquon" not in "".join(clean[i] for i in range(36)) and "@" not in clean[0]


def test_disclosing_terms_are_masked_in_the_whole_document(spark):
    # Made-up letters: the name stands in the heading and in the text, far from the address at the end.
    texts = [f"Zarquon {prose(16)} Zarquon {prose(16)} z@example.com" for _ in range(6)]
    texts += [f"{prose(34)} p{i}@example.com" for i in range(30)]
    rows = {r.doc_id: r.spans for r in privacy.privacy_report(table(spark, texts)).collect()}
    for i in range(6):
        places = {tuple(map(int, x.split(":")[1:])) for x in rows[i].split(",") if x.startswith("term:")}
        assert {m.span() for m in re.finditer("Zarquon", texts[i])} <= places
    assert not any("Zarquon" in r.text for r in privacy.remove_personal_data(table(spark, texts)).collect())


def test_terms_are_judged_by_all_documents(spark):
    # Made-up people: of two words that stand with one address, "harvest" is common in documents without personal data.
    texts = [f"{prose(3)} harvest Zarquon {prose(2)} z@example.com" for _ in range(6)]
    texts += [f"{prose(5)} p{i}@example.com" for i in range(30)]
    texts += [f"{prose(5)} harvest {prose(5)}" for _ in range(200)] + ["Zarquon"] * 200  # copies count once
    rows = privacy.privacy_report(table(spark, texts)).collect()
    terms = {texts[r.doc_id][int(a) : int(b)] for r in rows if r.spans for kind, a, b in (x.split(":") for x in r.spans.split(",")) if kind == "term"}
    assert terms == {"Zarquon"}
    clean = {r.doc_id: r.text for r in privacy.remove_personal_data(table(spark, texts)).collect()}
    assert all("harvest" in clean[i] and "Zarquon" not in clean[i] for i in range(6)) and clean[300] == texts[300]


def test_only_terms_that_are_judged_are_counted_elsewhere(spark):
    docs = table(spark, [None, "", *(f"harvest {prose(300)}" for _ in range(20)), "harvest z@example.com"])
    judged = spark.createDataFrame([(privacy._hash(b"harvest"),), (privacy._hash(b"missing"),)], "term long")
    rows = {r.term: r.n for r in privacy.terms_elsewhere(docs, judged).collect()}
    assert rows.pop(None) == 20 and rows.pop(privacy._hash(b"harvest")) == 20 and len(rows) < 5


def test_disclosing_terms_of_documents_that_come_twice(spark):
    # Made-up letters, each with its id twice, beside null and empty texts.
    docs = table(spark, [f"Zarquon {prose(9)} z@example.com" for _ in range(6)] + [f"{prose(9)} p{i}@example.com" for i in range(30)] + [None, ""])
    once, twice = (Counter((r.doc_id, r.spans) for r in privacy.privacy_report(x).collect()) for x in (docs, docs.unionByName(docs)))
    assert all("term:0:7" in spans for i, spans in once if i < 6) and {spans for i, spans in once if i > 35} == {""}
    assert set(twice) == set(once) and set(once.values()) == {1} and set(twice.values()) == {2}


def test_toxicity_on_held_out_texts():
    # "gromlik" and its forms stand for an insult.
    make = lambda bad: f"{prose(30)} {'gromlik' + str(RNG.choice(['', 's', 'ing', 'er'])) if bad else prose(1)} {prose(30)}"
    labels = RNG.integers(0, 2, 400)
    model = toxicity.train([make(x) for x in labels], labels.tolist())
    scores = model.score(pa.array([*(make(i % 2) for i in range(200)), f"{prose(3000)} gromliks", "a gromlikk b", "", None]))
    assert ((scores[:200] >= 0.3) == (np.arange(200) % 2 == 1)).mean() > 0.97
    assert scores[200] > 0.3 and scores[201] > 0.3 and (scores[202:] == 0).all()


def test_main_text_of_explicit_and_plain_pages(spark):
    bodies = [prose(30) for _ in range(60)]

    def page(i, plain):
        own, menu = ('<div class="post body">', '<div class="menu">') if plain else ("<article>", "<nav>")
        ends = ("</div>", "</div>") if plain else ("</article>", "</nav>")
        return (
            f"<html><head><title>t</title><style>p{{}}</style></head><body>{menu}<ul><li><a href='/a>b'>{prose(1)}</a><li><a>{prose(1)}</a></ul>{ends[1]}"
            f"{own}<h1>Title {i} &amp;lt;</h1><p>First <b>bo</b>ld<br>line &eacute;\n x<p>{bodies[i]}</p><script>if (a<b) '</p>'</script>{ends[0]}"
            f"<div class='comments'><p>{prose(12)}</p></div><footer>&copy; {prose(5)}</footer>"
        )

    model = main_text.train([page(i, False) for i in range(60)])
    html = [page(i, i % 2 == 1) for i in range(40)]
    rows = spark.createDataFrame([*((i, "u", x, 1) for i, x in enumerate(html)), (40, None, None, 1), (41, "u", "", 1)], "page_id long, url string, html string, text int")
    for r in main_text.main_texts(rows, model).collect():
        assert r.n_chars == len(r.text)
        assert r.text == ("" if r.page_id >= 40 else f"Title {r.page_id} &lt;\n\nFirst bold line é x\n\n{bodies[r.page_id]}")


def test_url_rules_and_aliases(spark):
    urls = {
        "http://A.Example.ORG/es/1?x": ("example.org/es/", "block"),
        "x://example.org/en/12": ("example.org/en/1", "block"),
        "https://org/": ("org/", "allow"),
        "http://notorg/": (None, "allow"),
        "http://b.com/de/": ("com/de/", "block"),
        "http://www.b.com/de?utm_source=a#f": (None, "block"),  # another spelling of the address before
        "http://moved.net/1": (None, "block"),  # leads there over two links
        "http://moved.net/2": (None, "block"),
        "http://both.net/": (None, "allow"),  # linked to a blocked and to an allowed address
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    links = [("http://moved.net/1", "http://moved.net/2"), ("http://moved.net/2", "http://b.com/de/"), ("http://both.net/", "http://c.com/de/1"), ("http://both.net/", "http://c.com/fr/1"), (None, "x")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filters.url_verdicts(pages, spark.createDataFrame(links, "url string, target string")).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == dict(enumerate(urls.values()))
    assert {r.page_id: (r.host, r.path) for r in found}[0] == ("a.example.org", "/es/1")
    html = [("http://a.net/x", '<link href="/y" rel="canonical">'), ("http://a.net/z", "<META http-equiv=refresh content='0; url=http://b.net/'>"), ("http://a.net/q", None)]
    found = url_filters.page_links(spark.createDataFrame(html, "url string, html string")).collect()
    assert {tuple(r) for r in found} == {("http://a.net/x", "http://a.net/y"), ("http://a.net/z", "http://b.net/")}


def test_pipeline_stages_keep_the_documents_columns(spark):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ids = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        rows = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {r.doc_id for r in rows} <= ids
        assert all(r.n_chars == len(r.text) for r in rows)
        ids = {r.doc_id for r in rows}
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == ids
