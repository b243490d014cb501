"""Main text of web pages, by a style tree of each site."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridlake.llm.shared import kept

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?![\w:-])[^<>]*/>|<(script|style|textarea|noscript|template|iframe|svg)(?![\w:-])(?:.*?</\1\s*>|.*\Z)"
    r"|<(/?)([a-z][^\s/<>]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements without content, and those that continue the line they stand in.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: An opening tag of these closes an open one of the same kind.
SELF_CLOSING = frozenset("p li dt dd option tr td th".split())
#: What pages put around their text, by element and by words of class, id and role.
FRAME = frozenset("head nav footer aside button select dialog menu".split())
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer"
    " menu modal nav navbar navigation newsletter notice popup promo promoted related replies reply share sharing sidebar social sponsor"
    " sponsored subscribe toolbar widget".split()
)
ARTICLE = frozenset(("article", "main"))
MARKED = re.compile(r"<(?:article|main)\b", re.IGNORECASE)
#: A branch named like a frame is none if it holds so many times the text of the rest.
WRAPS = 4
#: Marks a whole branch named like a frame in the style tree; other paths are those of text blocks.
NAMED = "?"
#: Marks a form among such branches. It counts as a frame wherever it is, unless it wraps a whole page without an article.
FORM = "form:"


class Place(NamedTuple):
    """An open element: its path in the site's tree, and whether its text is main text (None: that is open).

    ``named`` has the paths of the branches around it that are named like a frame.
    """

    tag: str
    path: str
    main: bool | None
    named: tuple[str, ...]


def _place(tag: str, attributes: str, stack: list[Place]) -> Place:
    """Where an element stands. Elements decide; names are a hint, and none at all on the page's body."""
    names = " ".join(filter(None, (x for m in NAMES.finditer(attributes) for x in m.groups()))).lower() if attributes else ""
    parts = set(re.findall(r"[a-z]+", names)) if tag not in ("html", "body") else set()
    around = stack[-1]
    path = f"{around.path}/{tag}.{re.sub(r'[0-9]+', '', names)}" if names else f"{around.path}/{tag}"
    if tag in FRAME or tag == "header" and not any(x.main for x in stack):
        return Place(tag, path, False, ())
    hinted = bool(parts & FRAME_WORDS)
    if tag == "form":
        return Place(tag, path, around.main, (*around.named, FORM + path))
    if tag in ARTICLE:
        if not hinted:
            return Place(tag, path, True, tuple(x for x in around.named if not x.startswith(FORM)))
        # Comments are often articles inside the article or inside a branch of their own.
        inner = any(x.tag == "article" for x in stack)
        return Place(tag, path, around.main is not False, (*around.named, path) if inner else around.named)
    if hinted:
        return Place(tag, path, around.main, (*around.named, path))
    return Place(tag, path, True if parts & ARTICLE else around.main, around.named)


def blocks(html: str) -> Iterator[tuple[Place, str]]:
    """A page's text blocks in order, with the element that each stands in.

    The nearest ancestor that is clearly an article or clearly a frame
    decides; a page header counts as frame outside articles only.
    """
    stack = [Place("", "", None, ())]
    text: list[str] = []
    place = stack[0]

    def block() -> Iterator[tuple[Place, str]]:
        joined = " ".join("".join(text).split())
        text.clear()
        if joined:
            yield place, joined

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            if not text:
                place = stack[-1]
            text.append(unescape(html[at : token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        elif tag not in INLINE:
            yield from block()
        if tag in EMPTY or tag in INLINE and not token[4].strip():
            continue
        if token[2]:
            open_ = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            # An inline or paragraph end tag never closes the section around it.
            if open_ and (tag not in INLINE and tag != "p" or all(x.tag in INLINE or x.tag == "p" for x in stack[open_:])):
                del stack[open_:]
            continue
        if tag in SELF_CLOSING:
            open_ = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag not in INLINE), 0)
            if open_ and stack[open_].tag == tag:
                del stack[open_:]
        stack.append(_place(tag, token[4], stack))
    if at < len(html):
        if not text:
            place = stack[-1]
        text.append(unescape(html[at:]))
    yield from block()


def _page_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, paths, texts = [], [], []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            seen, named = set(), defaultdict(list)
            for place, text in blocks(html.as_py()):
                seen.add((place.path, text))
                for path in place.named:
                    named[NAMED + path].append(text)
            # One entry a page for each branch named like a frame, and one for the page itself.
            for path, text in [*seen, *((path, "\n".join(parts)) for path, parts in named.items()), (NAMED, "")]:
                hosts.append(host)
                paths.append(path)
                texts.append(text)
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(texts, pa.string())], names=["host", "path", "text"])


def site_noise(pages: DataFrame, host: Column, html: str, least_importance: float, least_pages: int) -> DataFrame:
    """Branches (``host``, ``path``) that say nothing of their own, from all of a site's pages.

    Pages are merged into one tree a host. Where a branch's content spreads
    evenly over many texts, the entropy is high and the branch matters; where
    its pages repeat a few texts, it is low. Entropy is taken to base m, the
    number of times that the branch occurs, so importance lies in 0 to 1.

    Behind ``NAMED`` stand the branches named like a frame that recur on a
    site, and ``NAMED`` alone if the site has pages enough to be judged.
    """
    seen = pages.select(host.alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html")).mapInArrow(_page_blocks, "host string, path string, text string")
    content = seen.groupBy("host", "path", F.xxhash64("text").alias("text")).agg(F.count("*").alias("n"))
    node = content.groupBy("host", "path").agg(F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("repeats"))
    importance = 1 - F.col("repeats") / (F.col("m") * F.log("m"))
    named, site = F.col("path").startswith(NAMED), F.col("path") == NAMED
    dull = (F.col("m") >= least_pages) & (importance < least_importance)
    return node.where(F.when(site, F.col("m") >= least_pages).when(named, F.col("m") > 1).otherwise(dull)).select("host", "path")


def _chosen(html: str, noise: frozenset[str]) -> list[str]:
    """The blocks of a page's main text, given what :func:`site_noise` found on its site."""
    found, marked = list(blocks(html)), bool(MARKED.search(html))
    if any(place.main for place, _ in found):
        open_, wraps = [(place, text) for place, text in found if place.main], True
    else:
        open_ = [(place, text) for place, text in found if place.main is None and place.path not in noise]
        # Beside an empty article, an advert isn't the text.
        wraps = not marked
    total, inside = sum(len(text) for _, text in open_), defaultdict(int)
    for place, text in open_:
        for path in set(place.named):
            inside[path] += len(text)
    frames = {
        path for path, size in inside.items()
        if (path.startswith(FORM) or NAMED not in noise or NAMED + path in noise)
        and not (wraps and size >= WRAPS * (total - size) and not (marked and path.startswith(FORM)))
    }
    return [text for place, text in open_ if frames.isdisjoint(place.named)]


@F.arrow_udf(StringType())
def _main_text(htmls: pa.Array, noise: pa.Array) -> pa.Array:
    out = []
    for html, dull in zip(htmls, noise.to_pylist(), strict=True):
        out.append("\n".join(_chosen(html.as_py() or "", frozenset(dull or ()))))
    return pa.array(out, pa.string())


def main_text(pages: DataFrame, url: str = "url", html: str = "html", least_importance: float = 0.3, least_pages: int = 10, most_broadcast: int = 100_000) -> DataFrame:
    """The main text of every page: its article, one block a line.

    Menus, headers, footers, sidebars, forms and scripts are told by their
    elements. A name such as "comments" or "no-sidebar" is a hint only: its
    branch stays if it holds nearly all of the page's text, or if a site of
    ``least_pages`` pages has it on a single page, as frames recur. On pages
    that mark no article, branches of low importance in the site's style tree
    go as well; a branch needs ``least_pages`` occurrences to be judged.

    Returns each input row as struct ``row``, with ``text``. Null and empty
    pages have an empty text; pages without a host are judged as one site.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    noise = site_noise(pages, host, html, least_importance, least_pages).groupBy("host").agg(F.collect_set("path").alias("noise"))
    noise = kept(noise)
    if noise.agg(F.coalesce(F.sum(F.size("noise")), F.lit(0))).first()[0] <= most_broadcast:
        noise = F.broadcast(noise)
    rows = pages.select(F.struct("*").alias("row"), host.alias("host")).join(noise, "host", "left")
    return rows.select("row", _main_text(F.coalesce(F.col("row")[html], F.lit("")), "noise").alias("text"))
