"""Main text of web pages, without what a site repeats on its pages.

Every page is parsed into elements. Their subtrees are hashed and counted per host in Spark,
and those on several different pages of it are deleted as its template. Outside the article
this concerns every element; inside it only boxes that are a small part of it, since a
sentence or heading that recurs may be a quotation.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.operators.sizing import MAX_BROADCAST_ROWS, bounded_broadcast
from emberlake.sources.staging import stage

_OPEN = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][a-zA-Z0-9:-]*))")
#: What ends a tag, or starts a quoted value in it.
_STOP = re.compile(r""">|=\s*(["'])""")
_RAW = frozenset("script style noscript template svg iframe textarea title".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
_NOT_TEXT = frozenset("head nav footer aside form button select dialog menu".split())
#: Names that sites give to what is not the article, as whole words of class, id or role.
_NOT_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices popup modal nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar footer masthead comment comments disqus respond share sharing social related recommended newsletter subscribe subscription signup login search widget complementary contentinfo".split()
)
#: Prefixes of names that tell how a page is laid out, as in "no-sidebar".
_LAYOUT = ("no-", "has-", "with-", "without-")
_ARTICLE_NAMES = frozenset(("main", "main-content"))
#: Elements that may be part of a template inside an article.
_BOX = frozenset("div section ul ol dl table figure details fieldset".split())
#: An element that a paragraph's start ends, as its end tag may be left out.
_ENDED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Element:
    """A tag with its parts in order (strings and elements); ``mark`` is the hash of its subtree, ``size`` its characters."""

    __slots__ = ("article", "mark", "parts", "size", "skip", "tag")

    def __init__(self, tag: str, names: str = "", inside: bool = False):
        self.tag, self.parts, self.mark, self.size = tag, [], 0, 0
        names = names.lower().split()
        self.article = tag in ("article", "main") or not _ARTICLE_NAMES.isdisjoint(names)
        self.skip = tag in _NOT_TEXT or (tag == "header" and not inside)
        if names and not self.article and tag not in ("html", "body"):
            words = {w for n in names if not n.startswith(_LAYOUT) for w in re.split(r"[^a-z]+", n)}
            self.skip |= not words.isdisjoint(_NOT_NAMES) or ("header" in words and not inside)

    def close(self) -> None:
        self.mark = xxhash.xxh64_intdigest(self.tag + "\0" + "\0".join([x if isinstance(x, str) else format(x.mark, "x") for x in self.parts])) >> 1
        self.size = sum(len(x) if isinstance(x, str) else x.size for x in self.parts)


def _tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, slash, name and attributes of each tag; comments and the like have no name.

    A quote opens a value only after an equals sign, and only if it is closed. Every character is
    passed a fixed number of times, however broken the tags are.
    """
    at, unclosed = 0, set()
    while found := _OPEN.search(page, at):
        start, end = found.start(), found.end()
        if found[1] or found[2]:
            close = "-->" if found[1] else ">"
            at = page.find(close, end) + len(close)
            at = len(page) if at < end else at
            yield start, at, "", "", ""
            continue
        at = end
        while (stop := _STOP.search(page, at)) and stop[1]:
            at = stop.end()
            if stop[1] not in unclosed:
                close = page.find(stop[1], at)
                if close < 0:
                    unclosed.add(stop[1])
                at = max(at, close + 1)
        if not stop:
            return
        tag, at = found[4].lower(), stop.end()
        inner = page[end : stop.start()]
        if tag in _RAW and not found[3]:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at, tag = close.end() if close else len(page), ""
        yield start, at, found[3], tag, inner


def parse(page: str) -> Element:
    """The element tree of a page; unclosed and wrongly nested tags are closed where they must end."""
    root = Element("")
    stack, at = [root], 0
    opened: Counter[str] = Counter()
    articles = 0

    def close() -> str:
        nonlocal articles
        done = stack.pop()
        done.close()
        opened[done.tag] -= 1
        articles -= done.article
        return done.tag

    for start, end, slash, tag, inner in _tags(page):
        if start > at:
            stack[-1].parts.append(html.unescape(page[at:start]))
        at = end
        if not tag:
            continue
        if slash:
            if opened[tag]:
                while close() != tag:
                    pass
            continue
        if tag in _VOID:
            if tag not in _INLINE:
                stack[-1].parts.append(" ")
            continue
        ended = _ENDED.get(tag, ())
        if any(opened[t] for t in ended):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in ended:
                    while len(stack) > k:
                        close()
                elif stack[k].tag in _INLINE:
                    continue
                break
        names = " ".join(filter(None, (x for m in _NAMES.findall(inner) for x in m))) if inner else ""
        new = Element(tag, names, articles > 0)
        stack[-1].parts.append(new)
        if not inner.endswith("/"):
            stack.append(new)
            opened[tag] += 1
            articles += new.article
    if at < len(page):
        stack[-1].parts.append(html.unescape(page[at:]))
    while stack:
        close()
    return root


def template_marks(page: str) -> set[int]:
    """Marks of the page's elements that its host's template may hold."""
    found: set[int] = set()
    waiting = [(parse(page), None)]
    while waiting:
        x, article = waiting.pop()
        for y in x.parts:
            if isinstance(y, str) or y.skip:
                continue
            within = article or (y if y.article else None)
            if within is None:
                if y.tag not in ("html", "body"):
                    found.add(y.mark)
            elif y.tag in _BOX and y is not within and 2 * y.size < within.size:
                found.add(y.mark)
            waiting.append((y, within))
    return found


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """Text of the article, or of the whole page if none is marked, less ``template``.

    Blocks are joined by one space, as are the words in them.
    """
    root = parse(page)
    articles, waiting = [], [root]
    while waiting:
        x = waiting.pop()
        if x.article and not x.skip:
            articles.append(x)
        elif not x.skip:
            waiting.extend(y for y in reversed(x.parts) if not isinstance(y, str))
    out: list[str] = []
    stack: list = list(reversed(articles)) or [root]
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            out.append(x)
        elif x.skip or (x.mark in template and (x.tag in _BOX or not articles)):
            out.append(" ")
        elif x.tag in _INLINE:
            stack.extend(reversed(x.parts))
        else:
            out.append(" ")
            stack.append(" ")
            stack.extend(reversed(x.parts))
    return " ".join("".join(out).split())


def _mark_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            own = [list(template_marks(page)) if page else [] for page in part["html"].to_pylist()]
            row = pa.array([k for k, marks in enumerate(own) for _ in marks], pa.int64())
            yield pa.RecordBatch.from_arrays([part["host"].take(row), part["page"].take(row), pa.array([m for marks in own for m in marks], pa.int64())], ["host", "page", "mark"])


def extract_text(pages: DataFrame, least_pages: int = 8) -> DataFrame:
    """``pages`` (url, html) with ``text``: the main text of each page, empty if none.

    A subtree is part of a template if it is on ``least_pages`` different pages of a host,
    however many pages the host has; copies of a page count as one. Pages without a url form
    one host. A null page has no text. Other columns stay; one named ``text`` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(pages["url"], r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    page = F.xxhash64(host, pages["html"])
    marks = pages.select(host.alias("host"), page.alias("page"), "html").mapInArrow(_mark_rows, "host string, page long, mark long").distinct()
    marks = stage(marks, "subtrees")
    often = marks.groupBy("host", "mark").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages).select("host", "mark")
    shared = stage(marks.join(bounded_broadcast(stage(often, "site-templates")), ["host", "mark"]).select("page", "mark"), "template-parts")
    parts = shared.groupBy(F.col("page").alias("of_page")).agg(F.collect_list("mark").alias("template"))
    # A list is at most as long as its page, and the marks of all lists are counted.
    parts = F.broadcast(parts) if shared.count() <= MAX_BROADCAST_ROWS else parts

    def read(html_: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([main_text(h or "", frozenset(t or ())) for h, t in zip(html_.to_pylist(), template.to_pylist(), strict=True)], pa.string())

    kept = [pages[c] for c in pages.columns if c != "text"]
    return pages.join(parts, page == parts["of_page"], "left").select(*kept, F.arrow_udf(read, "string")(pages["html"], parts["template"]).alias("text"))
