"""One pass over a raw HTML page that yields the elements the ingest queries ask about.

Spark's ``xpath`` needs well-formed XML, which scraped pages are not (unclosed ``<p>``,
``"</p>"`` inside scripts, missing ``</html>``), so the page parse is an Arrow UDF. It is the
only Python step of the page path: everything downstream (filters, dates, trims) is
built from Spark expressions on the returned struct.

Most pages are read by :func:`scan_tags`, one regular expression match per tag. It gives up at the first
markup that parsers could read in more than one way; the standard library's ``html.parser`` then
reads the whole page. Both feed the same element tree, so a page's result doesn't depend on the route.

Parsed page::

    anchors:        array<struct<href, classes: array<string>, attrs: map, in_container: boolean>>
    metas:          array<map<string, string>>          attributes of every <meta>
    paragraphs:     array<struct<id, text>>             every <p>, text glued from stripped text nodes
    jsonld:         string                              raw content of the first ld+json <script>
    jsonld_scripts: int                                 how many ld+json scripts the page has
    linked_data:    struct                              fields of that script, see :mod:`corpuskit.functions.linked_data`
    first_text:     string                              text of the first element with a given tag

Arrays keep document order. A valueless attribute is ``''``, so NULL always means absent.
An unclosed ``<p>`` ends at the next ``<p>``, at a block element, or at the end of its parent,
as in the HTML standard.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf

from .linked_data import LINKED_DATA_SCHEMA, TEXT_FIELDS, read_linked_data

# Python workers need not have this package installed: its UDFs travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = (
    "struct<"
    "anchors: array<struct<href: string, classes: array<string>, attrs: map<string, string>, in_container: boolean>>, "
    "metas: array<map<string, string>>, "
    "paragraphs: array<struct<id: string, text: string>>, "
    f"jsonld: string, jsonld_scripts: int, linked_data: {LINKED_DATA_SCHEMA}, first_text: string>"
)

# The same in Arrow's types.
_ATTRIBUTES = pa.map_(pa.string(), pa.string())
PAGE_TYPE = pa.struct({
    "anchors": pa.list_(pa.struct({"href": pa.string(), "classes": pa.list_(pa.string()), "attrs": _ATTRIBUTES, "in_container": pa.bool_()})),
    "metas": pa.list_(_ATTRIBUTES),
    "paragraphs": pa.list_(pa.struct({"id": pa.string(), "text": pa.string()})),
    "jsonld": pa.string(),
    "jsonld_scripts": pa.int32(),
    "linked_data": pa.struct({name: pa.string() for name in (*TEXT_FIELDS, "author")} | {"headline_bad": pa.bool_()}),
    "first_text": pa.string(),
})

# Python strings and parsed pages take many times the memory of Spark's text, so pages are read, parsed and handed
# on in runs of this length.
SLICE_CHARS = 1 << 20

ALL_PARTS = frozenset({"anchors", "metas", "paragraphs", "jsonld", "linked_data", "first_text"})

# Elements that never have content, so they are never pushed on the open-element stack.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p>, per the HTML standard's list.
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split()
)
# Elements whose text is not page text.
NON_TEXT = frozenset({"script", "style", "template"})

JSONLD_TYPE = "application/ld+json"

# The markup that scan_tags reads: tags with plainly written attributes, simple comments and doctypes.
_ATTRIBUTE = r"""[ \t\r\n]+([a-zA-Z][a-zA-Z0-9:_-]*)(?:=(?:"([^"]*)"|'([^']*)'|([^\s"'=<>`/]+)(?![^ \t\r\n>])))?"""
ATTRIBUTE = re.compile(_ATTRIBUTE)
MARKUP = re.compile(
    r"<(?:([a-zA-Z][a-zA-Z0-9-]*)((?:" + re.sub(r"(?<!\\)\((?!\?)", "(?:", _ATTRIBUTE) + r")*+)[ \t\r\n]*(/?)>"
    r"|/([a-zA-Z][a-zA-Z0-9-]*)[ \t\r\n]*>"
    r"|!--(?![->])[^-]*(?:-[^-]+)*+-->"
    r"|!(?:doctype|DOCTYPE)[ a-zA-Z]*>)"
)
# A reference in an attribute that ends without a semicolon may or may not be one.
UNSURE_REFERENCE = re.compile(r"&(?!(?:[a-zA-Z][a-zA-Z0-9]*|#[0-9]+|#[xX][0-9a-fA-F]+);)")
# Elements whose content is text up to their end tag.
RAW_END = {tag: re.compile(rf"</\s*(?i:{tag})") for tag in ("script", "style", "title", "textarea")}
# Elements whose content is text to some parsers and markup to others.
UNSURE_CONTENT = frozenset({"iframe", "noembed", "noframes", "noscript", "plaintext", "xmp"})


class _PageParser(HTMLParser):
    def __init__(self, container_tag: str, container_class: str, first_tag: str | None, parts: frozenset[str]):
        super().__init__(convert_charrefs=True)
        self.container_tag = container_tag
        self.container_class = container_class
        self.first_tag = first_tag
        self.parts = parts
        self.stack: list[str] = []
        self.text_buf: list[str] = []
        self.anchors: list[dict] = []
        self.metas: list[dict] = []
        self.paragraphs: list[dict] = []
        self.jsonld: str | None = None
        self.jsonld_scripts = 0
        self.container_at: int | None = None  # stack depth of the open container
        self.container_seen = False
        self.p_at: int | None = None  # stack depth of the open <p>
        self.p_id: str | None = None
        self.p_nodes: list[str] = []
        self.first_at: int | None = None
        self.first_nodes: list[str] | None = None
        self.jsonld_at: int | None = None
        self.jsonld_nodes: list[str] = []
        self.non_text_depth = 0

    # text nodes: consecutive data events form one node, ended by any tag or comment
    def handle_data(self, data: str) -> None:
        self.text_buf.append(data)

    def collects_text(self) -> bool:
        """Whether any part of the result takes the text at this point."""
        return self.p_at is not None or self.first_at is not None or self.jsonld_at is not None

    def _flush(self) -> None:
        if not self.text_buf:
            return
        node = "".join(self.text_buf)
        self.text_buf = []
        if self.jsonld_at is not None:
            self.jsonld_nodes.append(node)
        if self.non_text_depth:
            return
        if self.p_at is not None:
            self.p_nodes.append(node)
        if self.first_nodes is not None and self.first_at is not None:
            self.first_nodes.append(node)

    def handle_comment(self, data: str) -> None:
        self._flush()

    def handle_decl(self, decl: str) -> None:
        self._flush()

    def handle_pi(self, data: str) -> None:
        self._flush()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """An unknown or unfinished ``<![`` section ends at the next ``>``, as in the HTML standard."""
        try:
            end = super().parse_marked_section(i, report)
        except AssertionError:
            end = -1
        return end if end >= 0 else self.parse_bogus_comment(i)

    def _close_paragraph(self) -> None:
        stripped = "".join(n.strip() for n in self.p_nodes)
        self.paragraphs.append({"id": self.p_id, "text": stripped})
        self.p_at = None
        self.p_id = None
        self.p_nodes = []

    def _pop_to(self, depth: int) -> None:
        """Close every open element at ``depth`` and above."""
        while len(self.stack) > depth:
            tag = self.stack.pop()
            level = len(self.stack)
            if tag in NON_TEXT:
                self.non_text_depth -= 1
            if self.p_at is not None and level == self.p_at:
                self._close_paragraph()
            if self.container_at is not None and level == self.container_at:
                self.container_at = None
            if self.first_at is not None and level == self.first_at:
                self.first_at = None
            if self.jsonld_at is not None and level == self.jsonld_at:
                self.jsonld = "".join(self.jsonld_nodes)
                self.jsonld_at = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._flush()
        a = {k: ("" if v is None else v) for k, v in attrs}
        if tag in CLOSES_PARAGRAPH and self.p_at is not None:
            self._pop_to(self.p_at)
        if tag == "a" and "anchors" in self.parts:
            self.anchors.append(
                {
                    "href": a.get("href"),
                    "classes": a.get("class", "").split(),
                    "attrs": a,
                    "in_container": self.container_at is not None,
                }
            )
        elif tag == "meta" and "metas" in self.parts:
            self.metas.append(a)
        if tag in VOID_ELEMENTS:
            return
        depth = len(self.stack)
        self.stack.append(tag)
        if tag in NON_TEXT:
            self.non_text_depth += 1
        if tag == "p":
            self.p_at = depth
            self.p_id = a.get("id")
            self.p_nodes = []
        elif (
            tag == self.container_tag
            and not self.container_seen
            and self.container_class in a.get("class", "").split()
        ):
            self.container_seen = True
            self.container_at = depth
        if tag == "script" and a.get("type") == JSONLD_TYPE:
            self.jsonld_scripts += 1
            if self.jsonld_scripts == 1 and not self.parts.isdisjoint({"jsonld", "linked_data"}):
                self.jsonld_at = depth
                self.jsonld_nodes = []
        if self.first_tag is not None and tag == self.first_tag and self.first_nodes is None:
            self.first_at = depth
            self.first_nodes = []

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth] == tag:
                self._pop_to(depth)
                return

    def finish(self) -> dict:
        self._flush()
        self._pop_to(0)
        return {
            "anchors": self.anchors if "anchors" in self.parts else None,
            "metas": self.metas if "metas" in self.parts else None,
            "paragraphs": self.paragraphs if "paragraphs" in self.parts else None,
            "jsonld": self.jsonld if "jsonld" in self.parts else None,
            "jsonld_scripts": self.jsonld_scripts,
            "linked_data": read_linked_data(self.jsonld) if "linked_data" in self.parts else None,
            "first_text": ("".join(self.first_nodes) if self.first_nodes is not None else None)
            if "first_text" in self.parts
            else None,
        }


def _attributes(text: str) -> list[tuple[str, str]] | None:
    """Names and values of a tag's attributes; ``None`` if a value can be read in several ways."""
    if "&" in text and UNSURE_REFERENCE.search(text):
        return None
    return [(name.lower(), unescape(double or single or bare)) for name, double, single, bare in ATTRIBUTE.findall(text)]


def scan_tags(page: _PageParser, html: str) -> bool:
    """Feed ``page`` the tags and texts of ``html``; False, with ``page`` half filled, at any doubtful markup."""
    read_attributes = {"p", "script", page.container_tag} | {
        tag for tag, part in (("a", "anchors"), ("meta", "metas")) if part in page.parts}
    start = search = 0  # of the text before the next tag, and of the search for that tag
    while (at := html.find("<", search)) >= 0:
        found = MARKUP.match(html, at)
        if found is None:
            following = html[at + 1:at + 2]
            if not following or following in "/!?" or following.isalpha():
                return False
            search = at + 1  # a less-than sign
            continue
        if at > start and page.collects_text():
            page.handle_data(unescape(html[start:at]))
        start = search = found.end()
        opened, attributes, slash, closed = found.groups()
        if closed:
            page.handle_endtag(closed.lower())
        elif opened:
            tag = opened.lower()
            if tag in UNSURE_CONTENT:
                return False
            values = _attributes(attributes) if attributes and tag in read_attributes else []
            if values is None:
                return False
            if tag not in RAW_END:
                (page.handle_startendtag if slash else page.handle_starttag)(tag, values)
                continue
            end = RAW_END[tag].search(html, start)
            closing = end and MARKUP.match(html, end.start())
            if slash or not closing or (closing[4] or "").lower() != tag:
                return False
            content = html[start:end.start()]
            if "<!--" in content or (tag in ("title", "textarea") and "<" in content):
                return False
            page.handle_starttag(tag, values)
            if content and page.collects_text():
                page.handle_data(content if tag in NON_TEXT else unescape(content))
            page.handle_endtag(tag)
            start = search = closing.end()
        else:
            page.handle_comment("")
    if page.collects_text():
        page.handle_data(unescape(html[start:]))
    return True


def parse_page(html: str | None, container_tag: str = "main", container_class: str = "MonthPage",
               first_tag: str | None = "title", parts: frozenset[str] = ALL_PARTS, scan: bool = True) -> dict | None:
    """Parse one page into the dict form of ``PAGE_SCHEMA``; ``None`` for a NULL page.

    Without ``scan``, ``html.parser`` reads every page. The result is the same.
    """
    if html is None:
        return None
    page = _PageParser(container_tag, container_class, first_tag, parts)
    if not (scan and scan_tags(page, html)):
        page = _PageParser(container_tag, container_class, first_tag, parts)
        page.feed(html)
        page.close()
    return page.finish()


def page_slices(html: pa.Array | pd.Series, limit: int = SLICE_CHARS) -> Iterator[pa.Array | pd.Series]:
    """Runs of pages with about ``limit`` characters; one longer page is a run of its own."""
    begin = total = 0
    for row, size in enumerate(pc.fill_null(pc.utf8_length(pa.array(html)), 0).to_pylist()):
        if row > begin and total + size > limit:
            yield html[begin:row]
            begin, total = row, 0
        total += size
    if begin < len(html):
        yield html[begin:]


def page_array(pages: list[dict | None]) -> pa.Array:
    """Parsed pages as an Arrow array of ``PAGE_TYPE``; a NULL page has NULL fields."""
    rows = []
    for page in pages:
        page = page or {}
        anchors, metas = page.get("anchors"), page.get("metas")
        rows.append(page | {
            "anchors": anchors and [a | {"attrs": list(a["attrs"].items())} for a in anchors],
            "metas": metas and [list(m.items()) for m in metas],
        })
    return pa.array(rows, PAGE_TYPE)


def parse_batches(batches: Iterator[pa.Array], *how) -> Iterator[pa.Array]:
    """Parse batches of pages by :func:`parse_page` with ``how``; only one run's pages are Python strings at a time."""
    for batch in batches:
        for pages in page_slices(batch):
            yield page_array([parse_page(html, *how) for html in pages.to_pylist()])


def page_parser(container_tag: str = "main", container_class: str = "MonthPage", first_tag: str | None = "title",
                parts: frozenset[str] | set[str] = ALL_PARTS):
    """A Column function ``html -> page struct``, configured with the container and first-element tag.

    The UDF is marked nondeterministic so Catalyst evaluates it once per row even when later
    filters refer to its fields; filter the input (NULL html, profile) before calling it.
    """
    parts = frozenset(parts)

    @arrow_udf(PAGE_SCHEMA)
    def parse_pages_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return parse_batches(batches, container_tag, container_class, first_tag, parts)

    udf = parse_pages_udf.asNondeterministic()

    def apply(html: Column | str) -> Column:
        return udf(html)

    return apply
