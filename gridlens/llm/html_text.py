"""Main text of web pages from the distribution of text over their lines.

A page is stripped of its markup and becomes lines, one per block element.  Only
text that can belong to an article has weight: menus, headers, footers, side
bars, notices, adverts, forms and comments leave weightless lines.  Weights are
summed over a sliding window of lines.  Text starts where that sum surges, or at the
short lines that lead up to that point, and ends where it dives back; the lines
between are the main text.  An article element adds no weight, but where one holds
most of the text, no window reaches over its borders.

Repeated pages give repeated texts.  Long pages are read whole, in time that grows
with their length.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from gridlens.llm.shared import in_small_batches

WINDOW_LINES = 3
#: A window must hold this many characters, links not counted, for text to start.
SURGE_CHARS = 80
#: An element with a class for side content is taken for the page itself from this many characters on.
LAYOUT_CHARS = 320

#: Elements whose content is never shown as text.
UNREAD = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "xmp"}
#: Elements that hold no part of an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head", "figure", "object", "canvas", "audio", "video"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand within a line; all others start a new one.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Words in a class, id or role that mark an element beside the article.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|popup|modal|nav\w*|menu|"
    r"breadcrumbs?|sidebar|side|widget|related|share|social|comments?|replies|disqus|footer|header|masthead|copyright|"
    r"contentinfo|complementary|search)(?=$|[\s_-])",
    re.I,
)
MARKUP = re.compile(
    r"<!--(?P<comment>.*?)(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.S,
)
MARKS = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=$|[\s=/])|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


@dataclass
class Line:
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    aside: bool = False
    in_article: bool = False
    marked: tuple[int, ...] = ()

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def lines_of(page: str) -> list[Line]:
    """The text of a page as lines, with what is known about the place of each.

    A class or id can mark an element as beside the article.  If the element holds
    most of the page's text and an article element, or nearly all of a page that
    isn't short, the word is about the page's layout and marks nothing.
    """
    lines, opened, held = [Line()], [], {}
    marked: list[int] = []  # numbers of the open elements that a class or id marks
    within: list[int] = []  # text in each such element
    articles: set[int] = set()  # those that hold an article
    aside = links = shown = 0
    at = 0

    def close(name: str) -> None:
        nonlocal aside, links
        while opened:
            last, was_aside, was_marked = opened.pop()
            held[last] -= 1
            aside, links = aside - was_aside, links - (last == "a")
            if was_marked:
                marked.pop()
            if last == name:
                return

    def new_line() -> None:
        if lines[-1].parts:
            lines.append(Line())

    while at < len(page):
        found = MARKUP.match(page, at)
        at = found.end()
        if found["text"] is not None:
            lines[-1].parts.append(found["text"])
            lines[-1].linked += len(found["text"]) if links else 0
            lines[-1].aside, lines[-1].marked = aside > 0, tuple(marked)
            lines[-1].in_article = bool(held.get("article") or held.get("main"))
            if not aside:
                size = len(found["text"].strip())
                shown += size
                for number in marked:
                    within[number] += size
            continue
        if not found["name"]:
            continue
        name = found["name"].lower()
        if name not in INLINE:
            new_line()
        if found["end"]:
            if held.get(name):
                close(name)
                new_line()
            continue
        if name in UNREAD:
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        if name not in INLINE and held.get("p"):
            close("p")
        marks = " ".join(mark.strip("\"'") for mark in MARKS.findall(found["rest"])) if found["rest"] else ""
        beside = name in ASIDE or bool(found["rest"] and HIDDEN.search(found["rest"]))
        named = bool(marks) and name not in ("html", "body", "article", "main") and bool(ASIDE_WORDS.search(marks))
        if beside or named:
            new_line()
        if name in ("article", "main"):
            articles.update(marked)
        if named:
            marked.append(len(within))
            within.append(0)
        opened.append((name, beside, named))
        held[name] = held.get(name, 0) + 1
        aside, links = aside + beside, links + (name == "a")
    layout = {n for n, size in enumerate(within) if 2 * size > shown and n in articles or 4 * size > 3 * shown and size >= LAYOUT_CHARS}
    for line in lines:
        line.aside = line.aside or not layout.issuperset(line.marked)
    return lines


def main_text(page: str | None, window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> str:
    """The main text of a page; empty if there is none.

    Character references are decoded, white space within a line becomes one
    space, and lines are joined by one space in page order.
    """
    lines = [(line, text) for line in lines_of(page or "") if (text := line.text()) or line.aside]
    weights = [0 if line.aside else max(0, len(text) - line.linked) for line, text in lines]
    inside = [line.in_article for line, _ in lines]
    if 2 * sum(weight for weight, within in zip(weights, inside) if within) < sum(weights):
        inside = [False] * len(lines)  # such articles are teasers beside the text
    sections = [[*places] for _, places in groupby(range(len(lines)), inside.__getitem__)]
    sums = [sum(weights[at : min(at + window, places[-1] + 1)]) for places in sections for at in places]
    least = max(1, min(surge, max(sums, default=0)))  # a short page surges at its fullest window
    kept: list[int] = []
    for places in sections:
        running = False
        for at in places:
            if not running and weights[at] and sums[at] >= least:
                running = True  # surge
                first = at
                # lines that lead up to it: those within a window, and any too short to make a surge
                while first > places[0] and weights[first - 1] and (at - first < window or weights[first - 1] * window < least):
                    first -= 1
                kept += range(first, at)
            elif running and not sums[at]:
                running = False  # dive
            if running and weights[at]:
                kept.append(at)
    return " ".join(lines[at][1] for at in kept)


def main_text_column(page: Column) -> Column:
    """Main text of a column of HTML; a null page has an empty one."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(value.as_py()) for value in pages), pa.string())

    return extract(page)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (needs page_id, url and html)."""
    texts = in_small_batches(pages).select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
