"""Personal data: find it, and find the words that give it away.

Four kinds of data are found by their form: email and IP addresses, card numbers (with a
right check digit) and phone numbers. Each distinct value is a protected entity. Words that
share documents with it again and again can reveal it even where it is masked. How strongly a
term reveals an entity is estimated from the whole corpus: the pointwise mutual information of
the two over all documents, as a share of the entity's own information.
A term that says half of it is generalised to its kind, one that says nearly all is removed,
wherever it stands in a document that holds the entity.

Copies of a text count once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applyflow.functions.joins import checked_broadcast
from applyflow.llm.flat import slices
from applyflow.llm.tables import table, written

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Every text with personal data has one of these: an at sign, a plus or full stop before a digit, or 16 digits.
_SIGNS = r"@|[+.][0-9]|[0-9](?:[\x20-]?[0-9]){15}"
_SIGN = re.compile(_SIGNS)
_WORD = re.compile(r"[^\W_]{3,}")
#: ASCII letters as small ones and digits; all else is a space.
_FOLDED = bytes(ord(chr(i).lower()) if i < 128 and chr(i).isalnum() else 32 for i in range(256))
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
#: A task passes its counts on when it holds more different terms.
_MOST_TERMS = 100_000
#: The bits of a hash by which rows are chosen before a shuffle: 20, so a million values at most.
_CHOSEN_BITS = (1 << 20) - 1


@dataclass(frozen=True)
class DisclosureRules:
    """A term is judged if it shares at least min_documents different documents with an entity."""

    min_documents: int = 3
    generalise_at: float = 0.5
    remove_at: float = 0.9


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in a text, by kind and place; places count code points."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _hash(value: bytes) -> int:
    return int.from_bytes(blake2b(value, digest_size=8).digest(), "little", signed=True)


def _key(*parts: str) -> int:
    return _hash("\0".join(parts).encode("utf-8", "replace"))


def _terms(text: str) -> set[bytes]:
    """The distinct terms of a text in UTF-8."""
    if text.isascii():  # most texts: the same terms, found faster
        return {x for x in set(text.encode().translate(_FOLDED).split()) if len(x) > 2}
    return {x.lower().encode("utf-8", "replace") for x in set(_WORD.findall(text))}


def _entities(text: str, spans: list[tuple[str, int, int]]) -> list[int]:
    """The distinct entities of a text. Values and terms are hashed, so that no table holds them."""
    value = lambda kind, x: x.lower() if kind == "email" else x if kind == "ip" else _NOT_DIGIT.sub("", x)
    return sorted({_key(kind, value(kind, text[a:b])) for kind, a, b in spans})


def _words(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """All terms of a text outside its personal data, and where they stand."""
    keys: dict[str, int] = {}
    out, at = [], 0
    for a, b in [*sorted((a, b) for _, a, b in spans), (len(text), len(text))]:
        for m in _WORD.finditer(text, at, max(at, a)):
            word = m[0].lower()
            if word not in keys:
                keys[word] = _key(word)
            out.append({"term": keys[word], "begin": m.start(), "end": m.end()})
        at = max(at, b)
    return out


_FOUND = "spans array<struct<kind:string,begin:int,end:int>>, entities array<bigint>, words array<struct<term:bigint,begin:int,end:int>>, content bigint"


def find_personal_data(docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """For every document: doc_id, the spans of personal data and, if it has any, its entities, its words and a hash of both."""
    span = pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())])
    word = pa.struct([("term", pa.int64()), ("begin", pa.int32()), ("end", pa.int32())])
    types = [pa.list_(span), pa.list_(pa.int64()), pa.list_(word), pa.int64()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                found = personal_data(text)
                entities, words = (_entities(text, found), _words(text, found)) if found else ([], [])
                content = _key(*map(str, entities), "", *(str(x["term"]) for x in words)) if found else None
                rows.append(([{"kind": k, "begin": a, "end": b} for k, a, b in found], entities, words, content))
            columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "spans", "entities", "words", "content"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_FOUND}")


def _different_texts(docs: DataFrame) -> DataFrame:
    """``text`` of the first of each group of equal texts; null and empty ones are left out."""
    rows = docs.where(F.length("text") > 0).select("doc_id", "text", F.xxhash64("text").alias("same"))
    copied = rows.groupBy("same").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return rows.join(checked_broadcast(copied), "same", "left").where("first is null or doc_id = first").select("text")


def _likely(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose hash ``key`` may be one of those in ``wanted``, or is null; of all others only a few.

    This keeps most rows that a later join would drop out of the shuffle before it. Only some bits of
    the hashes are compared, so the side that is broadcast stays small however many are wanted.
    """
    bits = F.col(key).bitwiseAND(F.lit(_CHOSEN_BITS))
    some = wanted.select(bits.alias("_bits")).distinct().withColumn("_wanted", F.lit(True))
    found = rows.join(F.broadcast(some), bits == F.col("_bits"), "left")
    return found.where(F.col("_wanted") | F.col(key).isNull()).drop("_bits", "_wanted")


def terms_elsewhere(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """(term, n): how many different texts without personal data have the term; all of these texts for a null term.

    It has every ``term`` of ``judged`` that these texts have, and few others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes | None] = Counter()

        def counted() -> pa.RecordBatch:
            terms = pa.array([None if x is None else _hash(x) for x in held], pa.int64())
            return pa.RecordBatch.from_arrays([terms, pa.array(held.values(), pa.int64())], ["term", "n"])

        for batch in slices(batches):
            for text in batch["text"]:
                text = text.as_py()
                if not (_SIGN.search(text) and personal_data(text)):
                    held.update(_terms(text))
                    held[None] += 1
            if len(held) > _MOST_TERMS:
                yield counted()
                held.clear()
        yield counted()

    counts = _different_texts(docs).mapInArrow(count, "term bigint, n bigint")
    return _likely(counts, judged, "term").groupBy("term").agg(F.sum("n").alias("n"))


def revealing_terms(found: DataFrame, docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """(entity, term, disclosed): the share of the entity's information that the term gives away.

    ``found`` is the personal data of ``docs``; terms are counted in all of these, with personal data or without.
    """
    texts = found.where("content is not null").select("content", "entities", F.array_distinct("words.term").alias("terms"))
    texts = written(texts.dropDuplicates(["content"]), "privacy")
    holders = texts.select("content", F.explode("entities").alias("entity"))
    entities = holders.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")).where(F.col("n_entity") >= rules.min_documents)
    entities = written(entities, "privacy")
    # A pair is in no more texts than its entity, so the pairs of other entities that pass are too rare to count.
    pairs = _likely(texts.select(F.explode("entities").alias("entity"), "terms"), entities, "entity").select("entity", F.explode("terms").alias("term"))
    both = written(pairs.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= rules.min_documents), "privacy")
    if both.isEmpty():  # nothing to judge
        return both.select("entity", "term", F.lit(0.0).alias("disclosed"))
    elsewhere = written(terms_elsewhere(docs, both), "privacy")
    total = texts.count() + (elsewhere.where("term is null").agg(F.sum("n")).first()[0] or 0)
    entities = entities.where(F.col("n_entity") < total)
    words = _likely(texts.select(F.explode("terms").alias("term")), both, "term")
    terms = words.withColumn("n", F.lit(1)).unionByName(elsewhere).groupBy("term").agg(F.sum("n").alias("n_term"))
    information = F.log(F.lit(float(total)) * F.col("n_both") / (F.col("n_entity") * F.col("n_term")))
    rows = both.join(entities, "entity").join(terms, "term")
    rows = rows.select("entity", "term", (information / F.log(F.lit(float(total)) / F.col("n_entity"))).alias("disclosed"))
    return rows.where(F.col("disclosed") >= rules.generalise_at)


def disclosing_spans(found: DataFrame, docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """(doc_id, terms): everywhere that terms stand which disclose an entity of their document, for documents that have any."""
    revealing = written(revealing_terms(found, docs, rules), "privacy")
    holders = found.select("doc_id", F.explode("entities").alias("entity")).join(revealing.select("entity").distinct(), "entity")
    words = _likely(found.select("doc_id", F.explode("words").alias("w")).select("doc_id", "w.*"), revealing, "term")
    rows = holders.join(words, "doc_id").join(revealing, ["entity", "term"]).groupBy("doc_id", "begin", "end").agg(F.max("disclosed").alias("disclosed"))
    return rows.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end", "disclosed"))).alias("terms"))


def _joined(spans, kind=None):
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.lit(kind) if kind else x["kind"], x["begin"].cast("string"), x["end"].cast("string"))), ",")


def privacy_report(docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """Per document: how much personal data of each kind it has, a digest of where, and all spans with the disclosing terms.

    ``docs`` has doc_id and text; other columns are ignored. A null text has none.
    """
    found = written(find_personal_data(docs, rules), "privacy")
    rows = found.select("doc_id", "spans").join(disclosing_spans(found, docs, rules), "doc_id", "left")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = _joined(F.col("spans"))
    terms = F.when(F.col("terms").isNotNull(), _joined(F.col("terms"), TERM))
    parts = F.array_compact(F.array(F.when(F.size("spans") > 0, base), terms))
    return rows.select("doc_id", *map(count, KINDS), F.sha2(base, 256).alias("base_sha256"), F.array_join(parts, ",").alias("spans"))


def _general(word: str) -> str:
    return "[NUMBER]" if word.isdigit() else "[NAME]" if word[0].isupper() else "[WORD]"


def sanitise(text: str, terms: list[tuple[int, int, float]], rules: DisclosureRules) -> str:
    """The text with personal data masked by its kind, and disclosing terms generalised or removed."""
    changes = [(a, b, f"[{kind.upper()}]") for kind, a, b in personal_data(text)]
    changes += [(a, b, "" if x >= rules.remove_at else _general(text[a:b])) for a, b, x in terms]
    out, at = [], 0
    for a, b, new in sorted(changes, key=lambda c: (c[0], -c[1])):
        if a >= at:
            out += [text[at:a], new]
        at = max(at, b)
    clean = "".join([*out, text[at:]])
    return sanitise(clean, [], rules) if changes else clean  # what is left of a longer run of digits may be a number too


def remove_personal_data(docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """``docs`` with sanitised texts; all rows and other columns stay as they are, and null texts stay null."""
    held = F.coalesce(F.col("text").rlike(_SIGNS), F.lit(False))
    corpus, others, docs = docs, docs.where(~held), docs.where(held)  # most texts have no such data and pass as they are
    found = written(find_personal_data(docs, rules).where(F.size("spans") > 0), "privacy")
    terms = written(disclosing_spans(found, corpus, rules), "privacy")
    columns, name = docs.columns, "terms"
    while name in columns:
        name += "_"

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for text, some in zip(batch["text"], batch[name]):
                some = [(x["begin"], x["end"], x["disclosed"]) for x in some.as_py() or ()]
                texts.append(text.as_py() and sanitise(text.as_py(), some, rules))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch[c] for c in columns], columns)

    both = docs.join(terms.withColumnRenamed("terms", name), "doc_id", "left").select(*columns, name)
    return both.mapInArrow(clean, docs.schema).unionByName(others)


def run_privacy_report(spark: SparkSession, folder: str) -> DataFrame:
    return privacy_report(table(spark, folder, "documents"))
