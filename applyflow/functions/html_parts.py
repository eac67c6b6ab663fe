"""Parse one posting page into the raw parts that the extraction rules read.

This is the only Python that runs inside Spark tasks for extraction. It uses
the standard library's ``html.parser`` tokenizer and builds a small tree with
the nesting rules of a forgiving tree builder:

- void elements (``br``, ``img``, ...) never hold children;
- an end tag closes back to the nearest open element of that name, and an
  end tag with no such open element is ignored;
- nothing is closed implicitly (a ``<p>`` inside a ``<p>`` nests);
- text, comments and declarations that are only ASCII white space shrink to
  one newline (if they hold one) or one space, except inside ``pre`` and
  ``textarea``;
- comments, declarations, and the text of ``script``, ``style``,
  ``template``, ``rt`` and ``rp`` are kept in the tree but are not element
  text.

From the tree it returns, per page, the parts the rules need; every rule
that decides a field (title splitting, noise, location choice, criteria
pivot, salary, description cleaning) is a Spark column expression applied
afterwards. The module imports only the standard library and pyarrow, so it
can be shipped to executors by value.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa

# Elements that never hold children.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose text is not element text (scripts, styles, templates, ruby annotations).
HIDDEN_TEXT_TAGS = frozenset({"script", "style", "template", "rt", "rp"})
# Elements that keep white-space-only text as it is.
PRESERVE_WS_TAGS = frozenset({"pre", "textarea"})
# Tags the description keeps; every other tag is unwrapped (its children stay).
KEEP_TAGS = frozenset(
    {"p", "br", "ul", "ol", "li", "strong", "b", "em", "i", "h1", "h2", "h3", "h4", "h5", "h6", "span"}
)
ASCII_SPACES = " \n\t\x0c\r"

# Class names and selectors of the posting layout.
HEADLINE_CLASSES = frozenset({"top-card-layout__title", "topcard__title"})
COMPANY_CLASSES = frozenset({"topcard__org-name-link", "top-card-layout__company"})
BULLET_CLASSES = frozenset({"topcard__flavor--bullet", "top-card-layout__bullet"})
FLAVOR_CLASS = "topcard__flavor"
DESCRIPTION_CLASSES = frozenset({"show-more-less-html__markup", "description__text"})
DESCRIPTION_SECTION_CLASS = "description"
CRITERIA_ITEM_CLASS = "description__job-criteria-item"
CRITERIA_HEADER_CLASS = "description__job-criteria-subheader"
CRITERIA_VALUE_CLASS = "description__job-criteria-text"

# Leaf kinds.
TEXT, CDATA, HIDDEN, COMMENT, DECLARATION, DOCTYPE, INSTRUCTION = range(7)
_ELEMENT_TEXT_KINDS = (TEXT, CDATA)


class Element:
    __slots__ = ("name", "classes", "children")

    def __init__(self, name: str, classes: frozenset[str]):
        self.name = name
        self.classes = classes
        self.children: list = []


class Leaf:
    __slots__ = ("kind", "text")

    def __init__(self, kind: int, text: str):
        self.kind = kind
        self.text = text


class TreeBuilder(HTMLParser):
    """Builds ``Element``/``Leaf`` trees from the tokenizer's events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", frozenset())
        self.stack: list[Element] = [self.root]
        self.pending: list[str] = []
        self.hidden_depth = 0
        self.preserve_depth = 0

    def _collapse(self, text: str) -> str:
        if not self.preserve_depth and not text.strip(ASCII_SPACES):
            return "\n" if "\n" in text else " "
        return text

    def _flush(self) -> None:
        if not self.pending:
            return
        text = self._collapse("".join(self.pending))
        self.pending = []
        kind = HIDDEN if self.hidden_depth else TEXT
        self.stack[-1].children.append(Leaf(kind, text))

    def _leaf(self, kind: int, text: str) -> None:
        self._flush()
        self.stack[-1].children.append(Leaf(kind, self._collapse(text)))

    def _open(self, tag: str, attrs: list[tuple[str, str | None]], push: bool) -> None:
        self._flush()
        values = {}
        for key, value in attrs:
            values[key] = value or ""
        element = Element(tag, frozenset(values.get("class", "").split()))
        self.stack[-1].children.append(element)
        if push:
            self.stack.append(element)
            if tag in HIDDEN_TEXT_TAGS:
                self.hidden_depth += 1
            if tag in PRESERVE_WS_TAGS:
                self.preserve_depth += 1

    def _pop(self) -> None:
        element = self.stack.pop()
        if element.name in HIDDEN_TEXT_TAGS:
            self.hidden_depth -= 1
        if element.name in PRESERVE_WS_TAGS:
            self.preserve_depth -= 1

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, push=tag not in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, push=False)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].name == tag:
                while len(self.stack) > i:
                    self._pop()
                return

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._leaf(COMMENT, data)

    def handle_decl(self, decl):
        # Every declaration is kept as a doctype, without a leading "DOCTYPE ".
        self._leaf(DOCTYPE, decl[8:] if decl.startswith("DOCTYPE ") else decl)

    def unknown_decl(self, data):
        if data.upper().startswith("CDATA["):
            self._leaf(CDATA, data[6:])
        else:
            self._leaf(DECLARATION, data)

    def handle_pi(self, data):
        self._leaf(INSTRUCTION, data)

    def close(self):
        super().close()
        self._flush()


def parse(html: str) -> Element:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def elements(node: Element) -> Iterator[Element]:
    """Descendant elements of ``node`` in document order, ``node`` excluded."""
    todo = list(reversed([c for c in node.children if isinstance(c, Element)]))
    while todo:
        element = todo.pop()
        yield element
        todo.extend(reversed([c for c in element.children if isinstance(c, Element)]))


def leaves(node: Element) -> Iterator[Leaf]:
    """Descendant leaves of ``node`` in document order."""
    todo = list(reversed(node.children))
    while todo:
        child = todo.pop()
        if isinstance(child, Leaf):
            yield child
        else:
            todo.extend(reversed(child.children))


def stripped_text(node: Element) -> str:
    """Element text: each text node stripped, empty ones dropped, joined with nothing."""
    parts = []
    for leaf in leaves(node):
        if leaf.kind in _ELEMENT_TEXT_KINDS:
            piece = leaf.text.strip()
            if piece:
                parts.append(piece)
    return "".join(parts)


def plain_text(node: Element) -> str:
    """All element text as it is, joined with nothing."""
    return "".join(leaf.text for leaf in leaves(node) if leaf.kind in _ELEMENT_TEXT_KINDS)


def single_string(node: Element) -> str | None:
    """The one string an element holds, through single-child elements, else None."""
    while len(node.children) == 1:
        child = node.children[0]
        if isinstance(child, Leaf):
            return child.text
        node = child
    return None


def _escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _serialize_leaf(leaf: Leaf) -> str:
    if leaf.kind in (TEXT, HIDDEN):
        return _escape(leaf.text)
    if leaf.kind == COMMENT:
        return "<!--" + leaf.text + "-->"
    if leaf.kind == CDATA:
        return "<![CDATA[" + leaf.text + "]]>"
    if leaf.kind == DOCTYPE:
        return "<!DOCTYPE " + leaf.text + ">"
    if leaf.kind == INSTRUCTION:
        return "<?" + leaf.text + ">"
    return "<!" + leaf.text + ">"


def sanitized_html(node: Element) -> str:
    """``node`` and its content with attributes dropped and tags outside KEEP_TAGS unwrapped.

    Iterative, so deeply nested pages do not exhaust the call stack.
    """
    out: list[str] = []
    todo: list = [node]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            out.append(item)
        elif isinstance(item, Leaf):
            out.append(_serialize_leaf(item))
        elif item.name in KEEP_TAGS and item.name in VOID_TAGS and not item.children:
            out.append("<" + item.name + "/>")
        else:
            keep = item.name in KEEP_TAGS
            if keep:
                out.append("<" + item.name + ">")
                todo.append("</" + item.name + ">")
            todo.extend(reversed(item.children))
    return "".join(out)


def _first(root: Element, test) -> Element | None:
    for element in elements(root):
        if test(element):
            return element
    return None


def _is_headline(e: Element) -> bool:
    return e.name == "h1" or not HEADLINE_CLASSES.isdisjoint(e.classes)


def _is_company(e: Element) -> bool:
    return not COMPANY_CLASSES.isdisjoint(e.classes)


def _is_bullet(e: Element) -> bool:
    return not BULLET_CLASSES.isdisjoint(e.classes)


def _is_flavor(e: Element) -> bool:
    return e.name == "span" and FLAVOR_CLASS in e.classes


def _is_description(e: Element) -> bool:
    return not DESCRIPTION_CLASSES.isdisjoint(e.classes) or (
        e.name == "section" and DESCRIPTION_SECTION_CLASS in e.classes
    )


def page_parts(html: str) -> dict:
    """The parts of one page; raises on input the tokenizer cannot read."""
    root = parse(html)
    title = _first(root, lambda e: e.name == "title")
    headline = _first(root, _is_headline)
    company = _first(root, _is_company)
    description = _first(root, _is_description)
    bullets, flavors, criteria = [], [], []
    for element in elements(root):
        if _is_bullet(element):
            bullets.append(stripped_text(element))
        if _is_flavor(element):
            flavors.append(stripped_text(element))
        if CRITERIA_ITEM_CLASS in element.classes:
            header = _first(element, lambda e: CRITERIA_HEADER_CLASS in e.classes)
            value = _first(element, lambda e: CRITERIA_VALUE_CLASS in e.classes)
            if header is not None and value is not None:
                criteria.append({"key": stripped_text(header), "value": stripped_text(value)})
    return {
        "title_text": single_string(title) if title is not None else None,
        "headline": stripped_text(headline) if headline is not None else "",
        "company_text": stripped_text(company) if company is not None else "",
        "bullets": bullets,
        "flavors": flavors,
        "criteria": criteria,
        "desc_html": sanitized_html(description) if description is not None else "",
        "desc_text": plain_text(description) if description is not None else "",
    }


PARTS_FIELDS = [
    pa.field("title_text", pa.string()),
    pa.field("headline", pa.string()),
    pa.field("company_text", pa.string()),
    pa.field("bullets", pa.list_(pa.string())),
    pa.field("flavors", pa.list_(pa.string())),
    pa.field(
        "criteria",
        pa.list_(pa.struct([pa.field("key", pa.string()), pa.field("value", pa.string())])),
    ),
    pa.field("desc_html", pa.string()),
    pa.field("desc_text", pa.string()),
    pa.field("parsed", pa.bool_()),
]
PARTS_DDL = (
    "title_text STRING, headline STRING, company_text STRING, bullets ARRAY<STRING>, "
    "flavors ARRAY<STRING>, criteria ARRAY<STRUCT<key: STRING, value: STRING>>, "
    "desc_html STRING, desc_text STRING, parsed BOOLEAN"
)
_BLANK = {
    "title_text": None,
    "headline": "",
    "company_text": "",
    "bullets": [],
    "flavors": [],
    "criteria": [],
    "desc_html": "",
    "desc_text": "",
}


def parts_or_blank(html: str | None) -> dict:
    """``page_parts`` for a readable page; blank parts (``parsed`` false) otherwise."""
    if html:
        try:
            return {**page_parts(html), "parsed": True}
        except Exception:
            pass
    return {**_BLANK, "parsed": False}


#: Pages parsed at a time: a worker holds the parts of so many, however many rows a batch has.
PAGES_AT_ONCE = 100


def parts_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: every input column except ``html``, plus the parts."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)
    for batch in batches:
        for at in range(0, max(1, batch.num_rows), PAGES_AT_ONCE):
            some = batch.slice(at, PAGES_AT_ONCE)
            columns = {n: some.column(n) for n in some.schema.names if n != "html"}
            rows = [parts_or_blank(h.as_py()) for h in some.column("html")]
            for field in PARTS_FIELDS:
                columns[field.name] = pa.array([r[field.name] for r in rows], type=field.type)
            yield pa.RecordBatch.from_pydict(columns)
        # Return what the batch used: the worker lives on beside others.
        del batch, some, columns, rows
        pa.default_memory_pool().release_unused()
        trim(0)
