"""Main text of web pages, without what a site repeats on its pages.

Every element gets a hash of its whole subtree.  Subtrees are counted per host over
all pages; those that recur on several different pages of a host are its template and
are deleted, along with menus, forms and the like, before the text is taken.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import stored
from tradelens.llm.textbytes import text_slices
from tradelens.sources.tables import read_table

#: A subtree is template when it stands on at least so many pages of its host that differ in their text.
MIN_PAGES = 5

RAW = "script style noscript template iframe svg textarea title".split()
DROPPED = set("head nav footer aside button select dialog menu".split()) | set(RAW)
#: Words in a class or id that name what is no main text.  Wrappers of whole pages carry them too
#: ("no-sidebar"), so an element that holds an article stays.
DROPPED_NAMES = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer header masthead menu nav navbar navigation newsletter notice popup promo related share sharing
    sidebar social sponsored subscribe""".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split())
#: An element that begins while one of these is open ends it first.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: What an end tag left out cannot reach beyond.
WALLS = set("html body article main section div table ul ol dl blockquote".split())
#: Subtrees that hold other blocks; paragraphs and headings alone are never template.
CONTAINERS = set("div section ul ol dl table header figure".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])[^>]*/>|<(?P<raw>%s)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>[^>\"']*(?:\"[^\"]*\"[^>\"']*|'[^']*'[^>\"']*)*)>"
    % "|".join(RAW), re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def _inline(name: str) -> bool:
    """Whether an element stands within a line of text, as elements of a site's own (with a hyphen) do."""
    return name in INLINE or "-" in name


def _hash(parts: list[str]) -> int:
    content = "\x00".join(parts).encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "big", signed=True)


class Element:
    def __init__(self, name: str, parent: "Element | None", dropped: bool = False, unwanted: bool = False):
        self.name, self.parent, self.parts, self.key = name, parent, [], 0
        self.dropped = dropped or bool(parent and parent.dropped)
        self.unwanted, self.holds_article = unwanted, False
        self.in_article = name in ("article", "main") or bool(parent and parent.in_article)

    def close(self) -> None:
        self.key = _hash([self.name, *self.parts])
        if self.parent:
            self.parent.parts.append(f"\x01{self.key}")


def _judged(name: str, attributes: str, parent: Element) -> tuple[bool, bool]:
    """Whether an element is dropped whatever it holds, and whether it is unless it holds an article."""
    words = {w for m in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", m.lower())}
    if name in DROPPED or name == "article" and words & {"comment", "comments"}:
        return True, True
    if parent.in_article:
        words.discard("header")  # it holds the title
    return False, name == "form" or name == "header" and not parent.in_article or (
        name not in ("html", "body", "article", "main") and bool(words & DROPPED_NAMES))


def parse(page: str) -> tuple[list[tuple[str, Element]], list[Element]]:
    """The page's blocks of text, each with the element it stands in, and its elements."""
    stack, elements, found, words = [Element("#root", None)], [], [], []

    def flush() -> None:
        if words:
            found.append((words.copy(), next(e for e in reversed(stack) if not _inline(e.name))))
        words.clear()

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            stack.pop().close()

    def text(part: str) -> None:
        part = entities.unescape(part)
        if part and not part.isspace():
            stack[-1].parts.append(" ".join(part.split()))
        if not stack[-1].dropped:
            words.append((part, stack[-1]))

    at = 0
    for tag in TOKEN.finditer(page):
        if tag.start() > at:
            text(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if not _inline(name):
            flush()
        elif name == "br":
            words.append((" ", stack[-1]))
        if tag["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name:
                    close_to(depth)
                    break
                if stack[depth].name in WALLS and name not in WALLS:
                    break
        elif name in VOID:
            stack[-1].parts.append(f"\x02{name}")
        else:
            ends = ENDS.get(name, set()) | (set() if _inline(name) else {"p"})
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name in ends:
                    close_to(depth)
                elif stack[depth].name in WALLS:
                    break
            stack.append(Element(name, stack[-1], *_judged(name, tag["attributes"], stack[-1])))
            elements.append(stack[-1])
            if name in ("article", "main") and not stack[-1].dropped:
                for e in _above(stack[-1].parent):
                    if e.holds_article:
                        break
                    e.holds_article = True
    text(page[at:])
    flush()
    close_to(0)
    # What an element holds is known only now; elements come after those around them.
    for e in elements:
        e.dropped = e.dropped or e.parent.dropped or e.unwanted and not e.holds_article
    texts = ((" ".join("".join(part for part, e in parts if not e.dropped).split()), around) for parts, around in found)
    return [(text, around) for text, around in texts if text], elements


def template_parts(elements: list[Element]) -> set[int]:
    """Hashes of the subtrees that may be template: those that hold blocks and neither
    hold an article nor stand in one.  Articles may well have a list or table in common."""
    return {e.key for e in elements
            if e.name in CONTAINERS and e.parts and not (e.dropped or e.holds_article or e.in_article)}


def _above(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def main_text(page: str, template: set[int] = frozenset()) -> str:
    """Blocks of the article, or of the whole page where nothing is marked as one."""
    kept = [(text, e) for text, e in parse(page)[0]
            if not e.dropped and not (template and any(x.key in template for x in _above(e)))]
    if any(e.in_article for _, e in kept):
        kept = [(text, e) for text, e in kept if e.in_article]
    return "\n\n".join(text for text, _ in kept)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches, "html"):
        contents, parts = [], []
        for page in rows["html"].to_pylist():
            blocks, elements = parse(page or "")
            contents.append(_hash([text for text, _ in blocks]))
            parts.append(sorted(template_parts(elements)))
        yield pa.RecordBatch.from_arrays(
            [rows["page_id"], rows["host"], pa.array(contents, pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
            ["page_id", "host", "content", "parts"])


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches, "html"):
        texts = [main_text(page or "", set(template or ()))
                 for page, template in zip(rows["html"].to_pylist(), rows["template"].to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [rows["page_id"], rows["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """The main text of ``pages`` (page_id, url, html).

    Returns page_id, url, text (blocks joined by an empty line, white space within a
    block made one space, character references decoded) and n_chars.  A null or
    empty html gives an empty text.  Pages without a url form a host of their own.
    Repeated rows are all returned; other columns are ignored; no rows give no rows.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    parts = stored(pages.select("page_id", host.alias("host"), "html")
                   .mapInArrow(_parts, "page_id long, host string, content long, parts array<long>"), "parts")
    # Copies of a page count once, or their own text would pass for template.
    template = (parts.select("host", "content", F.explode("parts").alias("part")).distinct()
                .groupBy("host", "part").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages).select("host", "part"))
    deleted = (parts.select("page_id", "host", F.explode("parts").alias("part")).join(stored(template, "template"), ["host", "part"])
               .groupBy("page_id").agg(F.collect_set("part").alias("template")))
    return (pages.select("page_id", "url", "html").join(deleted.hint("merge"), "page_id", "left")
            .mapInArrow(_texts, "page_id long, url string, text string, n_chars long"))


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return page_texts(read_table(spark, tables_dir, "pages"))
