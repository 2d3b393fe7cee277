"""Main text of web pages by tag-path ratios.

A page's text blocks are grouped by their path of block elements from the
root.  Paths that carry an article hold much text and punctuation for each
block; menus and notices hold little.  Each path gets both ratios, smoothed
with those of its neighbours in page order, fused into one figure, and kept
above a share of the page's best.  A chosen ``article`` or ``main`` element
is kept whole, linked titles and lists of links too; of another element that
holds content, all but mostly linked blocks.  Elements that say they are
furniture (``nav``, ``footer``, class ``sidebar``) are left out beforehand.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.llm import bytehash as B
from thermowire.llm.tables import read_table

#: A path is content from this share of the best path's figure on.
THRESHOLD = 0.1
#: Share of the neighbouring paths' ratios in a path's own.
SMOOTHING = 0.1

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
#: The same where quotes do not close.
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none", re.IGNORECASE)

#: Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "noframes", "xmp"}
#: Elements that never hold article text.
_FURNITURE = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "object", "canvas", "audio", "video"} | _RAW
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that end an open paragraph when they begin.
_ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements within a text that do not begin a part of their own.
_TEXT_PARTS = _HEADINGS | {
    "p", "pre", "blockquote", "ul", "ol", "li", "dl", "dt", "dd", "table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th", "figure",
    "figcaption", "address", "details", "summary", "center"}
#: Words in a class, id or role that mark furniture ...
_FURNITURE_WORD = re.compile(
    r"ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|side|footer|masthead|siteheader|pageheader|"
    r"topbar|toolbar|cookies?|consent|gdpr|notice\w*|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|"
    r"related|recommend\w*|teasers?|widget\w*|comments?|commentlist|replies|reply|disqus\w*|respond|pagination|pager|tags|copyright|legal|"
    r"disclaimer|skiplink|complementary|contentinfo", re.IGNORECASE)
#: ... and words that may stand beside them in one name.  Others, as in ``no-sidebar``, make it the name of something else.
_BESIDE_FURNITURE = re.compile(
    r"site|page|global|main|top|bottom|left|right|primary|secondary|sticky|fixed|wrap\w*|container|box|block|inner|outer|section|area|"
    r"list|items?|links?|bar|form|buttons?|more|stories|posts?|entry|article|blog|reader|user|[0-9]*", re.IGNORECASE)
_PAGE_HEADER = re.compile(r"(?:site|page|global|top|main)[_-]header", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")


def names_furniture(name: str) -> bool:
    """Whether a class, id or role as a whole says that an element is furniture."""
    words = re.split("[_-]+", name)
    marked = [bool(_FURNITURE_WORD.fullmatch(word)) for word in words]
    return any(marked) and all(m or _BESIDE_FURNITURE.fullmatch(word) for m, word in zip(marked, words)) or bool(_PAGE_HEADER.fullmatch(name))


@dataclass
class Block:
    """A text with the number of the element that holds it."""

    element: int
    text: str
    linked: int


@dataclass
class Page:
    """The text blocks of a page in page order, and its block elements: parent, tag, tag path and outermost article of each.

    Elements and paths are numbered.  So a page takes memory in proportion to
    its length, however deep its elements lie in each other.
    """

    blocks: list[Block] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: [""])
    paths: list[int] = field(default_factory=lambda: [0])
    articles: list[int] = field(default_factory=lambda: [0])
    _known: dict[tuple[int, str], int] = field(default_factory=dict)

    def add(self, parent: int, tag: str) -> int:
        path = self._known.setdefault((self.paths[parent], tag), len(self._known) + 1)
        self.parents.append(parent)
        self.tags.append(tag)
        self.paths.append(path)
        self.articles.append(self.articles[parent] or (path if tag in ("article", "main") else 0))
        return len(self.tags) - 1


class _Stack:
    """The open elements, with the places of each tag among them."""

    def __init__(self) -> None:
        self.open: list[tuple[str, bool, int]] = []  # tag, whether furniture, number of the block element
        self.places: dict[str, list[int]] = {}

    def push(self, tag: str, furniture: bool, element: int) -> None:
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, furniture, element))

    def last(self, tags: Iterable[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def cut(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop()[0]].pop()

    @property
    def furniture(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    @property
    def element(self) -> int:
        return self.open[-1][2] if self.open else 0


def read_page(html: str, by_name: bool = True) -> Page:
    """The text blocks of a page, furniture left out; ``by_name``: also by class, id and role."""
    page, stack = Page(), _Stack()
    parts: list[str] = []
    linked = at = 0
    last_end, quotes_close = html.rfind(">"), True

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            page.blocks.append(Block(stack.element, text, linked))
        parts.clear()
        linked = 0

    def close(names: set[str], stop: Iterable[str] = ()) -> None:
        place = stack.last(names)
        if place > stack.last(stop):
            if stack.element != (stack.open[place - 1][2] if place else 0):  # a block element ends
                flush()
            stack.cut(place)

    def take(text: str) -> None:
        nonlocal linked
        if text and not stack.furniture:
            text = unescape(text)
            parts.append(text)
            if stack.places.get("a"):
                linked += len(text.strip())

    while (start := html.find("<", at)) >= 0:
        take(html[at:start])
        at = start
        if html.startswith(("<!--", "<![CDATA["), at):
            end = html.find("-->" if html[at + 2] == "-" else "]]>", at)
            at = end + 3 if end >= 0 else len(html)
            continue
        if at > last_end:  # no tag ends from here on
            break
        if html[at + 1] in "!?":
            at = html.find(">", at) + 1
            continue
        found = _TAG.match(html, at) if quotes_close else None
        if not found and (found := _LOOSE_TAG.match(html, at)):
            quotes_close = False
        if not found:
            take("<")
            at += 1
            continue
        at = found.end()
        ends, tag, rest = found[1], found[2].lower(), found[3]
        if ends:
            close({tag}, ("td", "th", "article", "section", "body") if tag in _INLINE else ())
            continue
        if tag in _VOID:
            parts.append(" ")
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag not in _INLINE:
            flush()
            close({"p"} | _HEADINGS if tag in _HEADINGS else {"p"}, ("td", "th", "div", "li", "article", "section", "blockquote"))
            if tag in _ENDS_ITSELF:
                close(_ENDS_ITSELF[tag], ("ul", "ol", "dl", "table"))
        furniture = stack.furniture or tag in _FURNITURE or tag == "header" and stack.last(("article", "main")) < 0
        if by_name and not furniture and rest and tag not in ("body", "html", "article", "main"):
            names = " ".join(next(filter(None, m.groups()), "") for m in _NAMES.finditer(rest)).split()
            furniture = any(map(names_furniture, names)) or bool(_HIDDEN.search(rest))
        elif by_name and not furniture and tag == "article" and rest:
            furniture = bool(re.search(r"comment|teaser|related|promo", rest, re.IGNORECASE))
        if not rest.rstrip().endswith("/") or tag in _INLINE:
            stack.push(tag, furniture, stack.element if tag in _INLINE else page.add(stack.element, tag))
    take(html[at:])
    flush()
    return page


def content_paths(page: Page, threshold: float = THRESHOLD) -> set[int]:
    """The tag paths whose smoothed text and punctuation ratios mark them as content."""
    sums: dict[int, list[int]] = {}
    articles = {page.paths[b.element] for b in page.blocks if page.articles[b.element]}
    for block in page.blocks:
        s = sums.setdefault(page.paths[block.element], [0, 0, 0, 0])
        for k, x in enumerate((len(block.text), len(_PUNCTUATION.findall(block.text)), 1, block.linked)):
            s[k] += x
    paths = list(sums)
    ratios = []
    for path in paths:
        chars, marks, n, linked = sums[path]
        ratios.append((max(0, chars - 2 * linked) / n, (marks + 0.5) / n * (2 if path in articles else 1)))
    fused = []
    for k in range(len(paths)):
        near = ratios[max(0, k - 1) : k] + ratios[k + 1 : k + 2]
        text, marks = (
            (1 - SMOOTHING) * ratios[k][i] + SMOOTHING * (sum(r[i] for r in near) / len(near) if near else ratios[k][i]) for i in (0, 1))
        fused.append((text * marks) ** 0.5 if ratios[k][0] else 0.0)
    best = max(fused, default=0.0)
    return {p for p, f in zip(paths, fused) if f and f >= threshold * best}


def content_blocks(page: Page, threshold: float = THRESHOLD) -> list[Block]:
    """The blocks on content paths, with what else stands in the elements that hold them."""
    chosen = content_paths(page, threshold)
    content = [b for b in page.blocks if page.paths[b.element] in chosen]
    if articles := {page.articles[b.element] for b in content} - {0}:
        return [b for b in page.blocks if page.articles[b.element] in articles]
    holders = {page.parents[b.element] if page.tags[b.element] in _TEXT_PARTS else b.element for b in content}
    within = [k in holders for k in range(len(page.tags))]
    for k in range(1, len(page.tags)):
        within[k] |= within[page.parents[k]] and page.tags[k] in _TEXT_PARTS
    return [b for b in page.blocks if page.paths[b.element] in chosen or within[b.element] and b.linked * 2 <= len(b.text)]


def main_text(html: str | None, threshold: float = THRESHOLD) -> str:
    """The article of a page, a line for each block; empty if the page has no text."""
    page = read_page(html or "")
    if not page.blocks:
        page = read_page(html or "", by_name=False)
    return "\n".join(block.text for block in content_blocks(page, threshold))


def extract_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``; more columns are ignored).

    A null or empty page has the text ``""``; repeated rows come back as often as they came.
    """
    B.ship_to_workers(__name__)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), threshold) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    named = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return named.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
