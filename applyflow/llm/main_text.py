"""Main text of web pages by a recurrent labeller of blocks.

A page is read as the sequence of its text blocks. A bidirectional LSTM in numpy sees each
block's tag path (names, classes and ids of the elements around it) and its words, both
hashed, and the whole page before and after it, and tells article text from menus, adverts,
notices, comments and the like.

It learns from pages whose markup is explicit: text within ``article`` or ``main``, and text
within ``nav``, ``footer``, ``aside`` and so on. In training the telling elements are often
replaced by plain ``div`` elements with usual class names, and usual page parts are added,
so that the labeller also reads pages that are built from ``div`` elements alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applyflow.llm.flat import ALNUM, blocks, slices
from applyflow.llm.tables import table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|title|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_MAIN = frozenset(("article", "main"))
_ASIDE = frozenset("nav footer aside form header ad ads advert sidebar comments comment notice cookie menu button select".split())
_PATH_SIZE, _WORD_SIZE = 96, 32


@dataclass
class Leaf:
    """A text block: the elements around it, each a name with its classes and ids, and how much of it is linked."""

    path: tuple[str, ...]
    text: str
    linked: float


def page_blocks(html: str) -> list[Leaf]:
    """The text blocks of a page in order, white space as single spaces; unclosed and unmatched tags are forgiven."""
    leaves: list[Leaf] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    links = linked = at = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                leaves.append(Leaf(tuple(x for _, x in stack), text, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at : token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            links = max(0, links + (-1 if token[2] else 1)) if name == "a" else links
            if name == "br":
                parts.append(" ")
            continue
        end_block()
        names = [n for n, _ in stack]
        if token[2]:
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name) :]
        elif name not in _EMPTY:
            if stack and names[-1] in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or stack and name == names[-1] in ("li", "dt", "dd", "td", "th", "tr", "option"):
                stack.pop()  # its end tag was left out
            marks = " ".join(a or b or c for a, b, c in _NAMED.findall(token[4])) if "=" in token[4] else ""
            stack.append((name, f"{name} {marks.lower()}" if marks else name))
    if at < len(html):
        parts.append(html[at:])
    end_block()
    return leaves


@lru_cache(100_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(_PATH_SIZE, np.float32)
    for element in path:
        for word in re.split(r"[^a-z0-9]+", element):
            if word:
                out[crc32(word.encode()) % _PATH_SIZE] = 1
    return out


def features(leaves: list[Leaf]) -> np.ndarray:
    """A row for each block: its path's words, its own words, length and share of links."""
    out = np.zeros((len(leaves), _PATH_SIZE + _WORD_SIZE + 2), np.float32)
    if leaves:
        out[:, :_PATH_SIZE] = [_path_vector(x.path) for x in leaves]
        for at, block in blocks(pa.array([x.text for x in leaves], pa.large_string())):
            words = block.spans(ALNUM)
            bins = (block.hashes(words, block.sums(folded=True)) % np.uint64(_WORD_SIZE)).astype(np.int64)
            counts = np.bincount(words.text * _WORD_SIZE + bins, minlength=block.n * _WORD_SIZE).reshape(block.n, -1)
            out[at : at + block.n, _PATH_SIZE:-2] = counts / np.maximum(counts.sum(1), 1)[:, None]
        out[:, -2] = [np.log1p(len(x.text)) / 8 for x in leaves]
        out[:, -1] = [x.linked for x in leaves]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with a logistic output for each step."""

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 0) -> None:
        rng = np.random.Generator(np.random.PCG64(seed))
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.hidden = hidden
        self.w = {"out": draw(2 * hidden, 1)[:, 0], "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.w |= {f"x{side}": draw(inputs, 4 * hidden) * 2, f"h{side}": draw(hidden, 4 * hidden), f"b{side}": np.repeat([0, 1, 0, 0], hidden).astype(np.float32)}

    def _run(self, side: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States over time (pages, steps, hidden); a masked step leaves the state as it is."""
        n, steps, _ = x.shape
        h = c = np.zeros((n, self.hidden), np.float32)
        fed, out, past = x @ self.w[f"x{side}"] + self.w[f"b{side}"], np.zeros((n, steps, self.hidden), np.float32), []
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            i, f, o, g = np.split(fed[:, t] + h @ self.w[f"h{side}"], 4, 1)
            i, f, o, g, m = _sigmoid(i), _sigmoid(f), _sigmoid(o), np.tanh(g), mask[:, t, None]
            new = f * c + i * g
            past.append((t, h, c, i, f, o, g, new))
            h, c = m * o * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
            out[:, t] = h
        return out, past

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run("f", x, mask)[0], self._run("b", x, mask)[0]], 2)
        return _sigmoid(both @ self.w["out"] + self.w["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss over all steps that are not masked."""
        runs = {side: self._run(side, x, mask) for side in "fb"}
        both = np.concatenate([runs["f"][0], runs["b"][0]], 2)
        error = (_sigmoid(both @ self.w["out"] + self.w["bias"]) - y) * mask / mask.sum()
        grads = {"out": np.einsum("nt,nth->h", error, both), "bias": np.array([error.sum()])}
        for k, side in enumerate("fb"):
            below = error[:, :, None] * self.w["out"][k * self.hidden : (k + 1) * self.hidden]
            fed = np.zeros((*error.shape, 4 * self.hidden), np.float32)
            dh, dc, recurrent = np.zeros_like(below[:, 0]), np.zeros_like(below[:, 0]), np.zeros_like(self.w[f"h{side}"])
            for t, h, c, i, f, o, g, new in reversed(runs[side][1]):
                m, dh = mask[:, t, None], dh + below[:, t]
                squashed = np.tanh(new)
                dnew = m * (dc + dh * o * (1 - squashed**2))
                z = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), m * dh * squashed * o * (1 - o), dnew * i * (1 - g**2)], 1)
                fed[:, t], recurrent = z, recurrent + h.T @ z
                dh, dc = (1 - m) * dh + z @ self.w[f"h{side}"].T, (1 - m) * dc + dnew * f
            grads |= {f"h{side}": recurrent, f"b{side}": fed.sum((0, 1)), f"x{side}": np.einsum("nti,ntj->ij", x, fed, optimize=True)}
        return grads

    def label(self, pages: list[list[Leaf]], most: int = 20_000) -> list[np.ndarray]:
        """For each page, whether each block is main text. Pages of like length run together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        while order:
            size = len(pages[order[-1]])
            some, order = order[-max(1, most // size) :], order[: -max(1, most // size)]
            x, mask = _padded([features(pages[i]) for i in some])
            for i, scores in zip(some, self.scores(x, mask)):
                out[i] = scores[: len(pages[i])] >= 0.5
        return out


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(rows), max(map(len, rows)), rows[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for i, row in enumerate(rows):
        x[i, : len(row)], mask[i, : len(row)] = row, 1
    return x, mask


#: Usual names of page parts, for training: the article's own, and those of parts beside it.
_MAIN_NAMES = "content|main content|post body|entry content|article text|story|post|page content|text".split("|")
_OTHER_NAMES = {
    "nav": "menu|navigation|navbar|breadcrumb|top links".split("|"),
    "footer": "footer|bottom|copyright|site footer".split("|"),
    "header": "header|site header|banner|masthead".split("|"),
    "aside": "sidebar|related|side column|widget|popular posts".split("|"),
    "ad": "ad|advert|sponsored|promo|ads banner".split("|"),
    "comments": "comments|comment list|reader comments|discussion|replies".split("|"),
    "notice": "cookie notice|notice|alert|newsletter|subscribe popup|consent".split("|"),
    "form": "search form|login|signup form".split("|"),
}


def explicit_labels(leaves: list[Leaf]) -> list[int]:
    """1 for blocks in an article or main element and in no part beside the text, else 0."""
    words = [{w for element in x.path for w in element.split()} for x in leaves]
    return [int(bool(w & _MAIN) and not w & _ASIDE) for w in words]


def varied(leaves: list[Leaf], rng: np.random.Generator) -> tuple[list[Leaf], list[int]]:
    """A page as another site might build it: telling elements renamed, parts beside the text added."""
    labels, out, marks = explicit_labels(leaves), [], []
    plain = rng.random() < 0.6
    own = f"div {rng.choice(_MAIN_NAMES)}"
    names = {k: f"div {rng.choice(v)}" for k, v in _OTHER_NAMES.items()}
    shown = lambda path: tuple((own if e.split()[0] in _MAIN else names.get(e.split()[-1], e)) if plain else e for e in path)
    texts = [x.text for x in leaves] or [""]

    def part(kind: str, inside: tuple[str, ...], n: int) -> None:
        element = names[kind] if plain or kind in ("ad", "comments", "notice") else kind
        for _ in range(n):
            words = texts[rng.integers(len(texts))].split()
            begin = rng.integers(max(1, len(words)))
            text = " ".join(words[begin : begin + int(rng.integers(2, 60))]) or "more"
            out.append(Leaf((*inside, element, str(rng.choice(["p", "div", "li"]))), text, float(rng.random() < 0.2)))
            marks.append(0)

    outside = ("html", "body")
    for kind in ("notice", "header", "form"):
        if rng.random() < 0.3:
            part(kind, outside, int(rng.integers(1, 3)))
    for k, (leaf, label) in enumerate(zip(leaves, labels)):
        if label and rng.random() < 0.04:
            part(str(rng.choice(["ad", "aside", "notice", "form"])), shown(leaf.path[:3]), 1)
        out.append(Leaf(shown(leaf.path), leaf.text, leaf.linked))
        marks.append(label)
        if label and (k + 1 == len(labels) or not labels[k + 1]):
            for kind in ("comments", "aside"):
                if rng.random() < 0.4:
                    part(kind, shown(leaf.path[:3]) if rng.random() < 0.5 else outside, int(rng.integers(1, 5)))
    return out, marks


def train(pages: list[str], rounds: int = 400, at_once: int = 32, seed: int = 0) -> Labeller:
    """Fit a labeller to pages with explicit markup by Adam, half of them varied; long pages are cut for training only."""
    rng = np.random.Generator(np.random.PCG64(seed))
    read = [x for x in map(page_blocks, pages) if x and any(explicit_labels(x))]
    model = Labeller(_PATH_SIZE + _WORD_SIZE + 2, seed=seed)
    mean, square = ({k: np.zeros_like(v) for k, v in model.w.items()} for _ in range(2))
    for step in range(1, rounds + 1 if read else 0):
        chosen = [read[i] for i in rng.integers(len(read), size=at_once)]
        chosen = [varied(x, rng) if rng.random() < 0.7 else (x, explicit_labels(x)) for x in chosen]
        x, mask = _padded([features(leaves[:80]) for leaves, _ in chosen])
        y = np.zeros(mask.shape, np.float32)
        for i, (_, labels) in enumerate(chosen):
            y[i, : len(labels[:80])] = labels[:80]
        for k, g in model.gradients(x, mask, y).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            rate = 0.02 * min(1, 2 - 2 * step / (rounds + 1))
            model.w[k] = (model.w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def train_on(pages: DataFrame, most: int = 500, max_chars: int = 50_000) -> Labeller:
    """Train on a bounded sample: at most so many pages with explicit markup, none longer than max_chars; the same in every run."""
    explicit = pages.where((F.length("html") <= max_chars) & F.col("html").rlike("(?i)<(article|main)[ >]"))
    picked = explicit.select("page_id", F.xxhash64("page_id").alias("h")).orderBy("h", "page_id").limit(most)
    # Only ids are sorted; the few that are picked then fetch their pages.
    sample = pages.select("page_id", "html").join(F.broadcast(picked), "page_id").collect()
    return train([r.html for r in sorted(sample, key=lambda r: (r.h, r.html or ""))])


def main_texts(pages: DataFrame, model: Labeller | None = None) -> DataFrame:
    """Per page: page_id, url, its main text (blocks joined by two line feeds) and the number of its characters.

    ``pages`` has page_id, url and html. A null or empty page, or one without main text, gives an empty text.
    """
    known = pages.sparkSession.sparkContext.broadcast(model or train_on(pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            read = [page_blocks(x.as_py() or "") for x in batch["html"]]
            texts = ["\n\n".join(x.text for x, main in zip(leaves, some) if main) for leaves, some in zip(read, known.value.label(read))]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return rows.mapInArrow(extract, schema).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def run_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    return main_texts(table(spark, folder, "pages"))
