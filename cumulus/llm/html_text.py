"""Main text of web pages by removing each site's templates.

Every page is parsed into a tree. Elements whose tag says what they are (menus,
footers, scripts and the like) go at once. Forms and elements whose role, class
or id names furniture go once the tree is built, unless they hold the page's
content: names such as "has-sidebar" are also given to wrappers of whole pages. For
the rest, subtrees are hashed and counted per host in Spark; a subtree that
recurs on many of a host's pages is part of its template and is deleted too.
Pages with the same content count once, so copies do not make a template of what
they say. Paragraphs, headings, lists, tables and figures of an article are never
template, however often they recur, nor is a subtree that holds most of its
page's text.

The text is that of the page's articles, unless they hold less than half of the text
of its main element, or less than a tenth of the page's: then they are teasers
beside the story, and the text is that of the main element, else of the body. White space in a block becomes single spaces, blocks are joined by line
breaks.

Defined cases: a NULL or empty html gives an empty text; a NULL URL counts as a
host of its own; rows that share an id are extracted each; unclosed and stray
tags are read as browsers do for paragraphs and list items; an empty table gives
an empty result. Result columns replace input columns of the same name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.batches import add_columns
from cumulus.session import materialize

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strong "
                   "strike sub sup time tt u var wbr".split())
#: Elements that are content wherever an article has them.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr td th figure "
                  "figcaption details summary".split())
#: A start tag of the key closes an open element of the same group.
CLOSES = {tag: frozenset(group.split()) for group in ("p", "li", "dt dd", "td th", "tr", "option") for tag in group.split()}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                           "nav ol p pre section table ul".split())
FURNITURE = frozenset("head title script style noscript template nav footer aside iframe object svg canvas button select "
                      "textarea dialog menu audio video".split())
#: What can stand in a head; anything else ends it, with or without an end tag.
HEAD = frozenset("base link meta noscript script style template title".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
#: Words in a class or id that name page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar masthead footer cookie cookies consent gdpr notice popup modal overlay newsletter "
    "subscribe signup login comment comments disqus replies share sharing social related recommended toolbar pagination "
    "pager skip".split())
#: Those of them that also name what an article is about, as in "share-price" or "social science".
SUBJECT_WORDS = frozenset("banner menu notice overlay promotion related share sharing skip social sponsor".split())
#: Words that say nothing about a subject when they stand beside a word for furniture.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box btn button buttons center container content count email facebook fixed group "
    "has icon icons inner item items layout left link links list main media mobile module network networks no outer page "
    "panel post posts print right row section site stories sticky text title tools top twitter unit whatsapp widget with "
    "wrap wrapper".split())
#: Elements that say they are content.
CONTENT = {"article": 1, "main": 2}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An element with its text and child elements in order.

    ``doubt`` is 1 if a part of its names is a word for furniture, 2 if a whole
    name is; ``under`` is the most doubt about it and the elements around it.
    ``holds`` adds up the CONTENT numbers of what it contains.
    """

    __slots__ = ("tag", "furniture", "doubt", "under", "in_article", "parts", "own", "size", "holds", "digest")

    def __init__(self, tag: str, furniture: bool = False, doubt: int = 0, under: int = 0, in_article: bool = False):
        self.tag, self.furniture, self.doubt, self.under, self.in_article = tag, furniture, doubt, under, in_article
        self.parts, self.own, self.size, self.holds, self.digest = [], 0, 0, 0, b""


def is_furniture(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element's tag says that it is not content, or it is hidden."""
    return tag in FURNITURE or "hidden" in attributes or (tag == "header" and not in_article)


def _names_subject(names: str) -> bool:
    """Whether words for furniture in an element's names speak of a subject instead."""
    words = {w.lower() for w in WORD.findall(names)}
    furniture = words & FURNITURE_WORDS
    return bool(furniture) and furniture <= SUBJECT_WORDS and not words - furniture <= LAYOUT_WORDS


def furniture_doubt(tag: str, attributes: dict[str, str | None], in_article: bool) -> int:
    """How far an element's names call it furniture: 0 not at all, 1 in part, 2 outright."""
    if tag in ("html", "body", "main"):
        return 0
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}" if attributes else ""
    if in_article and names.strip() and _names_subject(names):
        return 0
    if not FURNITURE_WORDS.isdisjoint(names.lower().split()):
        return 2
    if tag == "article":
        return 0
    words = {w.lower() for w in WORD.findall(names)}
    return int(tag == "form" or not FURNITURE_WORDS.isdisjoint(words) or (attributes.get("role") or "") in FURNITURE_ROLES
               or ("header" in words and not in_article))


def _drop_furniture(elements: list[Element]) -> list[Element]:
    """Take out elements named as furniture that do not hold the page's content; returns those left.

    An element holds it with a main element, with more than half of the page's
    text, or with an article if none stands elsewhere and no more text does. One
    named outright, such as a list of comments longer than its article, is
    furniture at any length if articles outside have a tenth of the text.
    """
    for element in reversed(elements):
        size, holds = element.own, 0
        for part in element.parts:
            if not isinstance(part, str):
                size += part.size
                holds |= part.holds | (0 if part.doubt else CONTENT.get(part.tag, 0))
        element.size, element.holds = size, holds
    total = elements[0].size
    story = sum(e.own for e in elements if e.in_article and e.under < 2)
    clear = sum(e.own for e in elements if e.in_article and not e.under)
    plain = sum(e.own for e in elements if not e.under)

    def stays(element: Element) -> bool:
        if not element.doubt or element.holds & CONTENT["main"]:
            return True
        if element.doubt == 2 and story and 10 * story >= total:
            return False
        return 2 * element.size > total or bool(element.holds & CONTENT["article"] and not clear and element.size >= plain)

    left, waiting = [], [elements[0]]
    while waiting:
        left.append(element := waiting.pop())
        element.parts = [part for part in element.parts if isinstance(part, str) or stays(part)]
        waiting.extend(part for part in element.parts if not isinstance(part, str))
    return left


class PageParser(HTMLParser):
    """Builds the tree of a page, skipping what lies in furniture by its tag."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.open_tags: Counter[str] = Counter()  # spares looking for tags that are not open
        #: Every element outside furniture, parents before their children.
        self.elements = [self.root]

    def _close(self, tags: frozenset, stop: frozenset = frozenset()) -> None:
        if not any(map(self.open_tags.get, tags)):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                self.open_tags.subtract(e.tag for e in self.open[depth:])
                del self.open[depth:]
                return
            if self.open[depth].tag in stop:
                return

    def _leave_head(self) -> None:
        if self.open[-1].tag == "head":
            self._close(frozenset(("head",)))

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD:
            self._leave_head()
        if tag in ENDS_PARAGRAPH:
            self._close(CLOSES["p"], frozenset(("article", "div", "section", "td", "li", "button")))
        if tag in CLOSES and tag != "p":
            self._close(CLOSES[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        if tag in VOID:
            if tag == "br":
                self.open[-1].parts.append(" ")
            elif tag == "hr":
                self.open[-1].parts.append(Element(tag))
            return
        parent = self.open[-1]
        attributes = dict(attrs)
        if parent.furniture or is_furniture(tag, attributes, parent.in_article):
            element = Element(tag, True)
        else:
            doubt = furniture_doubt(tag, attributes, parent.in_article)
            element = Element(tag, False, doubt, max(parent.under, doubt), parent.in_article or tag in CONTENT)
            parent.parts.append(element)
            self.elements.append(element)
        self.open.append(element)
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._close(frozenset((tag,)))

    def handle_data(self, data):
        if not data.isspace():
            self._leave_head()
        if not (element := self.open[-1]).furniture:
            element.parts.append(data)
            element.own += sum(map(len, data.split()))


def _find(root: Element, tag: str) -> list[Element]:
    """The outermost elements of a tag, in page order."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        if element.tag == tag:
            found.append(element)
        else:
            waiting.extend(part for part in reversed(element.parts) if not isinstance(part, str))
    return found


def _add_sizes(elements: list[Element]) -> None:
    """Set every element's size, in characters other than white space; parents come before their children."""
    for element in reversed(elements):
        element.size = element.own + sum(part.size for part in element.parts if not isinstance(part, str))


def _measure(elements: list[Element]) -> None:
    """Set every element's size, in characters other than white space, and the hash of its tags and text.

    Parents come before their children, so going backwards each element finds
    its children done.
    """
    for element in reversed(elements):
        state, size = blake2b(element.tag.encode("utf-8", "replace"), digest_size=8), element.own
        for part in element.parts:
            if isinstance(part, str):
                state.update(b"\0" + " ".join(part.split()).encode("utf-8", "replace"))
            else:
                size += part.size
                state.update(b"\1" + part.digest)
        element.size, element.digest = size, state.digest()


def content_of(html: str, measured: bool = True) -> list[Element]:
    """The elements that hold a page's content; sizes and hashes are set if ``measured``."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    elements = parser.elements
    if any(element.doubt for element in elements):
        elements = _drop_furniture(elements)
    if measured:
        _measure(elements)
    articles, main = _find(parser.root, "article"), _find(parser.root, "main")
    if articles:
        if not measured:
            _add_sizes(elements)
        told = sum(element.size for element in articles)
        if 10 * told >= parser.root.size and 2 * told >= sum(element.size for element in main):
            return articles
    return main or [parser.root]


def blocks(elements: list[Element], template: frozenset[int] = frozenset()) -> list[str]:
    """The text blocks in page order, without subtrees in ``template``."""
    found, line = [], []
    # None stands for the edge of a block.
    waiting: list[Element | str | None] = [None, *reversed(elements)]
    while waiting:
        part = waiting.pop()
        if part is None:
            if text := " ".join("".join(line).split()):
                found.append(text)
            line.clear()
        elif isinstance(part, str):
            line.append(part)
        elif not template or subtree_hash(part) not in template:
            edge = () if part.tag in INLINE else (None,)
            waiting += (*edge, *reversed(part.parts), *edge)
    return found


def subtree_hash(element: Element) -> int:
    """A measured element's hash as a signed 64-bit number."""
    return int.from_bytes(element.digest, "big", signed=True)


def template_candidates(elements: list[Element]) -> set[int]:
    """Hashes of the subtrees that may belong to a site's template."""
    found: set[int] = set()
    total = sum(element.size for element in elements)
    waiting = list(elements)
    while waiting:
        for part in (element := waiting.pop()).parts:
            if isinstance(part, str) or part.tag in INLINE or (element.in_article and part.tag in PROSE):
                continue
            if part.size and 2 * part.size <= total:
                found.add(subtree_hash(part))
            waiting.append(part)
    return found


def content_hash(elements: list[Element]) -> int:
    """One 64-bit hash for all of a page's content."""
    return int.from_bytes(blake2b(b"".join(e.digest for e in elements), digest_size=8).digest(), "big", signed=True)


def site_templates(pages: DataFrame, min_pages: int, min_percent: int) -> DataFrame:
    """(host, subtree) found on enough of a host's pages; pages with the same content count once."""
    distinct = pages.groupBy("host", "content").agg(F.first("subtrees").alias("subtrees"))
    often = (distinct.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree")
             .agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    totals = distinct.groupBy("host").agg(F.count("*").alias("pages"))
    return often.join(totals, "host").where(100 * F.col("n") >= min_percent * F.col("pages")).select("host", "subtree")


def extract_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html", min_pages: int = 10,
                 min_percent: int = 20, broadcast_rows: int = 20_000) -> DataFrame:
    """Every row with ``main_text``.

    A subtree on ``min_pages`` or more different pages of a host, and on
    ``min_percent`` or more of them, is template. Pages that hold one meet the list of their
    template subtrees by id: broadcast while there are few, shuffled otherwise.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"//([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id).cast("long").alias("id"), host.alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = [content_of(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("host"), pa.array(map(content_hash, contents), pa.int64()),
                pa.array([list(template_candidates(content)) for content in contents], pa.list_(pa.int64()))],
                ["id", "host", "content", "subtrees"])

    parsed = materialize(rows.mapInArrow(candidates, "id long, host string, content long, subtrees array<long>"))
    templates = site_templates(parsed, min_pages, min_percent)
    subtrees = parsed.select("id", "host", F.explode("subtrees").alias("subtree"))
    hits = materialize(subtrees.join(templates, ["host", "subtree"]).groupBy("id").agg(F.collect_set("subtree").alias("template_subtrees")))
    small = hits.limit(broadcast_rows + 1).count() <= broadcast_rows
    hits = F.broadcast(hits) if small else hits

    given = pages.select(*[c for c in pages.columns if c.lower() != "template_subtrees"])
    joined = given.join(hits, given[id] == hits["id"], "left").select(*[given[c] for c in given.columns], "template_subtrees")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = ["\n".join(blocks(content_of(page or "", bool(template)), frozenset(template or ())))
                 for page, template in zip(batch.column(html).to_pylist(), batch.column("template_subtrees").to_pylist())]
        return [pa.array(texts, pa.string())]

    return add_columns(joined, html, "main_text string", compute).drop("template_subtrees")
