"""The main text of web pages, without what a site repeats on its pages.

A page becomes a tree of elements, in a time that grows with its length only. Menus, headers, footers, sidebars, adverts, notices, forms,
comments and code are left out by element and class name, unless they wrap the page's article. Site templates are
found by counting: each element's subtree is hashed, Spark counts on how many different pages of a host each hash
occurs, and subtrees that recur are left out as well. For those of a few words, which may recur by chance, it is
the share of the host's pages that counts.

Each page is parsed once: what is stored of it are its main texts and which of them every subtree holds.
Pages count as different when their texts are, so copies of one article do not make it a template. Within
an article, headings, paragraphs, lists, quotes and tables always stay: a sentence that many articles share is still text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlog.llm.blocks import BlockNumbers, store_blocks
from chainlog.llm.url_filter import url_host
from chainlog.session import ship_package

LEAST_PAGES = 10
BLOCK_BYTES = 16 << 20
LEAST_SHARE = 0.2
# From so many words on, a subtree does not recur by chance.
LONG_WORDS = 4

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
# Elements that never hold main text.
LEFT_OUT = frozenset(
    "script style noscript iframe template head title nav aside footer form button select textarea svg canvas object dialog menu".split()
)
# Elements that run within a line; all others part blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that stay within an article even where a site repeats them.
WRITTEN = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table thead tbody tfoot tr td th caption figure figcaption".split()) | INLINE
# Starting one of these ends an open element of the listed kinds.
ENDS_OPEN = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
# A block ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
# Elements that a page has, but not a form that is a part of one.
PAGE_PARTS = frozenset("article main header footer nav h1".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A class, id or role that names page furniture: one word for it at least, and none but words for its place or kind.
_FURNITURE_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar"
    r"|signup|social|sponsor\w*|subscribe|toolbar|widget)"
)
_PLACE_WORD = (
    r"(?:site|main|page|post|posts|article|articles|top|bottom|left|right|header|primary|secondary|global|mobile|sticky|list|items?"
    r"|user|users|reader|readers|visitor|inline|in|native|feed|links?|buttons?|icons?|bar|box|block|area|section|container|wrap|wrapper|inner|outer|slot|unit|form|text|media|overlay|\d+)"
)
FURNITURE = re.compile(rf"(?:{_PLACE_WORD}[_-]+)*{_FURNITURE_WORD}(?:[_-]+(?:{_FURNITURE_WORD}|{_PLACE_WORD}))*", re.I)
# Nothing in it is tried twice, so that a tag without an end costs one look at the rest of the page.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in RAW}
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


@dataclass
class Element:
    """An element with its parts in order: texts and elements."""

    name: str
    left_out: bool = False
    parts: list[str | Element] = field(default_factory=list)
    digest: int = 0
    n_words: int = 0


@dataclass
class _Open:
    """An element whose end has not come yet."""

    element: Element
    # Where on the path the nearest element that parts blocks is, and whether an article or main element is around.
    block: int
    inner: bool


def _is_furniture(name: str, attributes: dict[str, str]) -> bool:
    """Whether an element's names say so, or it is hidden. A heading's id repeats its words and says nothing."""
    if "hidden" in attributes:
        return True
    if name in ("html", "body", "article", "main"):
        return False
    names = [attributes.get(x, "") for x in ("class", "role", "id") if x != "id" or name not in HEADINGS]
    return any(map(FURNITURE.fullmatch, " ".join(names).split()))


def parse_page(html: str) -> Element:
    """The tree of a page; tags that are missing or in disorder are mended the way browsers mostly do."""
    root = Element("")
    path, at, last_end = [_Open(root, 0, False)], 0, html.rfind(">")
    n_open: Counter[str] = Counter()
    forms: list[tuple[int, Element]] = []  # open ones left out for being forms only, with their place on the path

    def close(depth: int) -> None:
        for x in path[depth:]:
            n_open[x.element.name] -= 1
        del path[depth:]
        while forms and forms[-1][0] >= depth:
            forms.pop()

    while token := _TOKEN.search(html, at) if at <= last_end or html.find("<!", at) >= 0 else None:
        if token.start() > at:
            path[-1].element.parts.append(html[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        name = token[2].lower()
        if token[1]:
            if n_open[name]:
                depth = len(path) - 1
                while path[depth].element.name != name:
                    depth -= 1
                close(depth)
            continue
        if name in ENDS_PARAGRAPH and path[path[-1].block].element.name == "p":
            close(path[-1].block)
        while path[-1].element.name in ENDS_OPEN.get(name, ()):
            close(len(path) - 1)
        attributes = {k.lower(): a or b or c for k, a, b, c in reversed(_ATTRIBUTE.findall(token[3]))}
        named = _is_furniture(name, attributes)
        element = Element(name, named or name in LEFT_OUT or name == "header" and not path[-1].inner)
        if name in PAGE_PARTS:
            for _, form in forms:  # it wraps a page
                form.left_out = False
            forms.clear()
        path[-1].element.parts.append(element)
        if name in RAW:
            end = _RAW_END[name].search(html, at) if html.find("</", at) >= 0 else None
            element.parts.append(html[at : end.start() if end else len(html)])
            at = end.end() if end else len(html)
        elif name not in VOID and not token[3].rstrip().endswith("/"):
            if name == "form" and not named:
                forms.append((len(path), element))
            n_open[name] += 1
            inner = path[-1].inner or name in ("article", "main")
            path.append(_Open(element, path[-1].block if name in INLINE else len(path), inner))
    if at < len(html):
        path[-1].element.parts.append(html[at:])
    _show_article(root)
    return root


def _elements(root: Element) -> list[tuple[Element, int]]:
    """Every element with the place of the one around it, which comes before it; -1 for the root."""
    found = [(root, -1)]
    for k, (element, _) in enumerate(found):  # grows on the way
        found += [(x, k) for x in element.parts if isinstance(x, Element)]
    return found


def _show_article(root: Element) -> None:
    """On a page without a visible article, keep the elements around one that has more text than all that is visible."""
    found = _elements(root)
    out = [False] * len(found)
    covered = []
    for k, (element, around) in enumerate(found):
        out[k] = element.left_out or around >= 0 and out[around]
        if element.name == "template":
            element.left_out = True
        if element.name in ("article", "main"):
            if not (around >= 0 and out[around]):
                return
            covered.append(k)
    if not covered:
        return
    # The length of the texts in each element without elements left out.
    length = [sum(len(x.strip()) for x in element.parts if isinstance(x, str)) for element, _ in found]
    for k in range(len(found) - 1, 0, -1):
        if not found[k][0].left_out:
            length[found[k][1]] += length[k]
    best = max(covered, key=length.__getitem__)
    if length[best] > length[0]:
        while best >= 0:
            found[best][0].left_out = False
            best = found[best][1]


def main_part(root: Element) -> Element:
    """The only article of a page, else its only main element, else the whole page."""
    found: dict[str, list[Element]] = {"article": [], "main": []}
    todo = [root]
    while todo:
        element = todo.pop()
        if element.left_out:
            continue
        if element.name in found:
            found[element.name].append(element)
        todo += [x for x in element.parts if isinstance(x, Element)]
    return next((own[0] for own in found.values() if len(own) == 1), root)


@dataclass
class Outline:
    """The texts of a page's main part, the block that each belongs to, and the stretch of texts that each subtree holds."""

    texts: list[str] = field(default_factory=list)
    lines: list[int] = field(default_factory=list)
    subtrees: list[tuple[int, int, int, bool]] = field(default_factory=list)


def outline(part: Element) -> Outline:
    """The outline of ``part``; of its subtrees those that may be templates and hold a text."""
    may_repeat = dict(hash_subtrees(part))
    found, line = Outline(), 0
    todo: list[str | Element | tuple[int, int, bool]] = [part]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            found.texts.append(x)
            found.lines.append(line)
        elif isinstance(x, tuple):  # the end of an element
            digest, first, apart = x
            line += apart
            if digest in may_repeat and len(found.texts) > first:
                found.subtrees.append((digest, first, len(found.texts), may_repeat[digest]))
        elif not x.left_out:
            apart = x.name not in INLINE
            line += apart
            todo.append((x.digest, len(found.texts), apart))
            todo += reversed(x.parts)
    return found


def blocks(page: Outline, templates: frozenset[int] = frozenset()) -> list[str]:
    """The texts of the blocks in page order, without subtrees whose digest is in ``templates``."""
    stay, past = [], 0
    for first, end in sorted((a, -b) for digest, a, b, _ in page.subtrees if digest in templates):
        if -end > past:
            stay += range(past, first)
            past = max(past, -end)
    stay += range(past, len(page.texts))
    own: dict[int, list[str]] = {}
    for k in stay:
        own.setdefault(page.lines[k], []).append(page.texts[k])
    return [text for parts in own.values() if (text := " ".join(unescape("".join(parts)).split()))]


def hash_subtrees(root: Element) -> list[tuple[int, bool]]:
    """Set every kept element's digest from its name and parts; returns those that may be templates, and whether they are long."""
    found, order, todo = [], [], [(root, False)]
    while todo:
        element, article = todo.pop()
        article = article or element.name in ("article", "main")
        order.append((element, article))
        todo += [(x, article) for x in element.parts if isinstance(x, Element) and not x.left_out]
    for element, article in reversed(order):
        content = xxhash.xxh3_64(element.name)
        element.n_words = 0
        for part in element.parts:
            if isinstance(part, str):
                words = part.split()
                content.update(" ".join(words))
                element.n_words += len(words)
            elif not part.left_out:
                content.update(part.digest.to_bytes(8, "little"))
                element.n_words += part.n_words
        element.digest = content.intdigest() >> 1 | 1
        if element.name not in ("", "html", "body", "article", "main", "br", "hr") and not (article and element.name in WRITTEN):
            found.append((element.digest, element.n_words >= LONG_WORDS))
    return found


_SUBTREES = pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("end", pa.int32()), ("long", pa.bool_())])
def _lists(rows: list[list], kind: pa.DataType) -> pa.ListArray:
    ends = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
    flat = [x for own in rows for x in own]
    if pa.types.is_struct(kind):
        columns = zip(*flat) if flat else [[]] * kind.num_fields
        values = pa.StructArray.from_arrays([pa.array(x, f.type) for x, f in zip(columns, kind)], fields=list(kind))
    else:
        values = pa.array(flat, kind)
    return pa.ListArray.from_arrays(ends, values)


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's outline in place of its markup, with a number for the page and one for its block."""
    blocks_of, page = BlockNumbers(BLOCK_BYTES), TaskContext.get().partitionId() << 40
    for batch in batches:
        found, numbers = [], []
        for html in batch.column("html"):
            html = html.as_py() or ""
            found.append(outline(main_part(parse_page(html))))
            numbers.append(blocks_of.next(len(html)))
        columns = {
            "block": pa.array(numbers, pa.int64()),
            "page": pa.array(range(page, page + len(found)), pa.int64()),
            "host": batch.column("host"),
            "row": batch.column("row"),
            "content": pa.array([xxhash.xxh3_64_intdigest("\n".join(blocks(x))) >> 1 for x in found], pa.int64()),
            "texts": _lists([x.texts for x in found], pa.string()),
            "lines": _lists([x.lines for x in found], pa.int32()),
            "subtrees": _lists([x.subtrees for x in found], _SUBTREES),
        }
        page += len(found)
        yield pa.RecordBatch.from_pydict(columns)


def _texts(pages: pa.Table, templates: pa.Table) -> pa.Table:
    """The main texts of a block's pages, given the templates on each."""
    repeated: dict[int, set[int]] = {}
    for page, subtree in zip(*(templates.column(c).to_pylist() for c in ("of_page", "subtree"))):
        repeated.setdefault(page, set()).add(subtree)
    texts = []
    for page, own, lines, subtrees in zip(*(pages.column(c) for c in ("page", "texts", "lines", "subtrees"))):
        gone = frozenset(repeated.get(page.as_py(), ()))
        spans = [tuple(x.values()) for x in subtrees.as_py()] if gone else []
        texts.append("\n".join(blocks(Outline(own.as_py(), lines.as_py(), spans), gone)))
    return pa.table({"row": pages.column("row"), "text": pa.array(texts, pa.string())})


def extract_text(
    pages: DataFrame, url: str = "url", html: str = "html", least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE
) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``: the blocks of main text, one per line, white space inside a block as one space.

    A subtree is a template if it occurs on at least ``least_pages`` pages of its host with different texts and, if it has
    fewer than ``LONG_WORDS`` words, on ``least_share`` of them. A null or empty page has the text ''. Pages without an address form one host.
    A column named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html, "text")]
    host = F.coalesce(url_host(url), F.lit(""))
    rows = pages.select(host.alias("host"), F.struct(*kept).alias("row"), F.col(html).alias("html"))
    row = f"row {rows.schema['row'].dataType.simpleString()}"
    subtree = "struct<subtree: bigint, first: int, end: int, long: boolean>"
    schema = f"block bigint, page bigint, host string, {row}, content bigint, texts array<string>, lines array<int>, subtrees array<{subtree}>"
    parsed = store_blocks(rows.mapInArrow(_outlines, schema), "page_outlines")
    found = parsed.select("block", "page", "host", "content", F.explode("subtrees").alias("s"))
    found = found.select("block", "page", "host", "content", "s.subtree", "s.long")
    spread = found.select("host", "subtree", "long", "content").distinct().groupBy("host", "subtree", "long").agg(F.count(F.lit(1)).alias("n"))
    sizes = parsed.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    templates = (
        spread.where(F.col("n") >= least_pages)
        .join(sizes, "host")
        .where(F.col("long") | (F.col("n") >= least_share * F.col("n_pages")))
        .select("host", "subtree")
    )
    on_page = found.join(templates, ["host", "subtree"]).select(F.col("block").alias("of_block"), F.col("page").alias("of_page"), "subtree")
    done = parsed.groupBy("block").cogroup(on_page.groupBy("of_block")).applyInArrow(_texts, f"{row}, text string")
    return done.select(
        *(F.col("text") if c == html else F.col("row").getField(c).alias(c) for c in pages.columns if c != "text" or c == html)
    )
