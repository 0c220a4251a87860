"""The main text of web pages, by maximum-scoring subsequence.

A page is a row of words and tags. Words score above zero and most tags below,
by weights learned from pages that mark their article; one linear scan finds
the contiguous region with the greatest sum. Parts that are never main text,
such as menus and forms, are taken out first.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_recon.llm.frames import add_columns

#: Comments, elements whose content is not text, tags and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select|object)\b(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
#: The start of a tag, comment or declaration.
OPENS = re.compile(r"<[a-z/!?]", re.I)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
SPACE = re.compile(r"\s+")
ARTICLE = {"article", "main"}
#: Elements that are never main text, wherever they stand.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "head"}
#: Words in a class, id or role that say the same of any element.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
}
#: Tags that don't end a block of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Opening tags that end a paragraph left open; so does the end of any element around it.
ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1",
    "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "table", "ul",
}
LISTS = {"ul", "ol", "menu"}
#: First words of class names that tell what a page has, not what the element is.
STATES = {"has", "have", "no", "not", "with", "without", "hide", "show"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


def parse(page: str) -> list[tuple[str, str, str]]:
    """The page as (kind, name, rest): text, open or close tag with its attributes."""
    parts, end = [], 0
    # A tag that the page's end cuts off is markup too; without it, no tag is searched for an end that never comes.
    cut = OPENS.search(page, page.rfind(">") + 1)
    page = page[: cut.start()] if cut else page
    for m in MARKUP.finditer(page):
        if m.start() > end:
            parts.append(("text", "", page[end : m.start()]))
        end = m.end()
        name = m[3] or m[6]
        if name:
            parts.append(("close" if m[2] or m[5] else "open", name.lower(), m[4] or m[7] or ""))
    if end < len(page):
        parts.append(("text", "", page[end:]))
    return parts


def named_aside(attributes: str) -> bool:
    """Whether a class, id or role says that the element stands aside."""
    if "=" not in attributes:
        return False
    names = [re.findall("[a-z]+", name) for _, value in NAMES.findall(attributes) for name in value.lower().split()]
    return any(words and words[0] not in STATES and ASIDE_NAMES & set(words) for words in names)


def stands_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or (name == "header" and not in_article):
        return True
    return name not in ARTICLE and name not in {"html", "body"} and named_aside(attributes)


def element_ends(parts: list[tuple[str, str, str]]) -> dict[int, int]:
    """The last part of each element that is closed, and of paragraphs and list items also if they are not."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    paragraph, items = None, [None]  # the open paragraph, and the open item of each open list
    for i, (kind, name, _) in enumerate(parts):
        if kind == "text" or name in VOID and name != "hr":
            continue
        around = paragraph is not None and kind == "close" and name not in INLINE and opened.get(name) and opened[name][-1] < paragraph
        if paragraph is not None and (name in ENDS_PARAGRAPH or name == "li" or around):
            ends[paragraph] = i if (kind, name) == ("close", "p") else i - 1
            paragraph = None
        if name == "p":
            paragraph = i if kind == "open" else None
        elif name == "li":
            if items[-1] is not None:
                ends[items[-1]] = i if kind == "close" else i - 1
            items[-1] = i if kind == "open" else None
        elif kind == "open":
            opened.setdefault(name, []).append(i)
            if name in LISTS:
                items.append(None)
        elif opened.get(name):
            ends[opened[name].pop()] = i
            if name in LISTS and (item := items.pop()) is not None:
                ends[item] = i - 1
    return ends


def without_asides(parts: list[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
    """The page without elements that stand aside.

    One that is never closed ends at the next article if it starts outside of
    any, or holds nothing. One that holds the main text by its tags is kept,
    and its own tag counts as that of a menu.
    """
    borders = [i for i, p in enumerate(parts) if p[1] in ARTICLE]
    texts = [i for i in borders if parts[i][0] == "open" and not named_aside(parts[i][2])]
    mains = [i for i in texts if parts[i][1] == "main"]
    ends = element_ends(parts)
    kept, i, depth = [], 0, 0
    while i < len(parts):
        kind, name, rest = parts[i]
        if name in ARTICLE:
            depth = max(0, depth + (1 if kind == "open" else -1))
        if kind == "open" and name not in VOID and stands_aside(name, rest, depth > 0):
            end = ends.get(i)
            if end is None:
                border = bisect(borders, i)
                end = borders[border] - 1 if border < len(borders) and parts[borders[border]][0] == "open" and not depth else i
            # Menus, footers and the like may list other articles, but never hold the page's main element.
            inside = mains if name in ASIDE - {"form", "dialog"} else texts
            if bisect(inside, end) > bisect(inside, i):
                kept.append((kind, "nav", rest))
            else:
                i = end
        else:
            kept.append(parts[i])
        i += 1
    return kept


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and last place (excluded) of the contiguous run with the greatest sum; of equal ones the first, (0, 0) if none is above zero."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def blocks(parts: list[tuple[str, str, str]]) -> str:
    """The text of the parts, one line for each block."""
    lines, line = [], []
    for kind, name, rest in [*parts, ("close", "p", "")]:
        if kind == "text":
            line.append(rest)
        elif name == "br":
            line.append(" ")
        elif name not in INLINE:
            text = SPACE.sub(" ", html.unescape("".join(line))).strip()
            if text:
                lines.append(text)
            line = []
    return "\n".join(lines)


def articles(parts: list[tuple[str, str, str]]) -> list[tuple[int, int]]:
    """First and last place (excluded) of each article that lies in no other. One that is never closed ends with the page."""
    found, opened = [], []
    for i, (kind, name, _) in enumerate(parts):
        if name in ARTICLE and kind == "open":
            opened.append((name, i))
        elif name in ARTICLE and any(n == name for n, _ in opened):
            while opened[-1][0] != name:
                opened.pop()
            start = opened.pop()[1]
            if not opened:
                found.append((start, i + 1))
    return [*found, (opened[0][1], len(parts))] if opened else found


def main_text(page: str | None, weights: dict[str, float]) -> str:
    parts = without_asides(parse(page or ""))
    word, other = weights["text"], weights[""]
    first, last = best_region([word * len(rest.split()) if kind == "text" else weights.get(name, other) for kind, name, rest in parts])
    if first < last:
        # The region grows to the borders of the articles that its ends lie in, so no part of one is lost.
        touched = [(a, b) for a, b in articles(parts) if a < last and b > first]
        first, last = min([first, *(a for a, _ in touched)]), max([last, *(b for _, b in touched)])
    return blocks(parts[first:last])


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Log-odds of words and tags to stand inside the article, from pages that mark one; "" is for tags unseen there."""
    inside, outside = Counter(), Counter()
    for page in pages:
        depth = 0
        for kind, name, rest in parse(page):
            if name in ARTICLE:
                depth = max(0, depth + (1 if kind == "open" else -1))
            elif kind == "text":
                (inside if depth else outside)["text"] += len(rest.split())
            else:
                (inside if depth else outside)[name] += 1
    scale = math.log((sum(outside.values()) + 1) / (sum(inside.values()) + 1))
    weights = {k: math.log((inside[k] + 1) / (outside[k] + 1)) + scale for k in {*inside, *outside}}
    return {**weights, "text": max(weights.get("text", 0), 0.1), "": -1.0}


def extract_main_text(spark: SparkSession, pages: DataFrame, sample: int = 1000) -> DataFrame:
    """Extract the article of each page.

    pages: html and any other columns, which are returned with text:
    a line for each block, white space made single, character references
    decoded; empty if the page is null or has no main text. Weights come from
    about `sample` pages that mark their article, drawn by hash.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).select("html")
    share = sample / max(1, marked.count())
    rows = marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) / 1e6 < share).collect()
    weights = learn_weights([r[0] for r in rows])
    return add_columns(pages, "text string", lambda column: [pa.array([main_text(p, weights) for p in column.to_pylist()], pa.string())], "html")
