"""Main text of web pages.

The page is streamed through the standard library's parser. Every block of
text becomes one line with its ratio of text to tags. The ratios are smoothed
with a Gaussian window, and lines above a threshold stand for content. The
innermost container that holds nearly all of their text is the content region;
it is kept whole, short lines included. Elements that are boilerplate by name,
role, class or id never count.

Defined results: a null or empty page, or one without text, gives an empty
text; broken markup is read as far as the parser makes sense of it; repeated
rows are read each; other columns pass through.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import read_table

BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr html li main "
    "ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACED = frozenset("br img td th".split())
CONTENT = frozenset("article main".split())
#: Elements that can hold a page's content or a part of it.
CONTAINERS = CONTENT | frozenset("blockquote body div section table td".split())
#: Share of the dense text that the chosen container must hold.
SHARE = 0.8
LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog footer form iframe input label math menu nav noscript object option "
    "script select style svg template textarea title video".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)


# Whole words in the class of an article that is not the page's own.
NOT_CONTENT = re.compile(r"(?:^|\s)(?:ad|advert|comment|promo|related|reply|sponsored|teaser)(?:$|\s)", re.IGNORECASE)


class Lines(HTMLParser):
    """Collects a page's blocks as (text length without links, tags, container, text).

    Containers are numbered as they open; 0 is the page. ``parents`` holds the
    container around each.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, int, int, str]] = []
        self.parts: list[str] = []
        self.tags = self.linked = self.in_link = 0
        self.inside = 0
        self.parents = [0]
        self.containers: list[tuple[str, int]] = [("", 0)]
        self.open: Counter[str] = Counter()
        self.skipped, self.depth = "", 0

    def handle_starttag(self, tag, attrs):
        if self.skipped:
            if tag == self.skipped:
                # A new paragraph or list item ends the one before it.
                self.depth += tag not in ("p", "li")
                if tag not in ("p", "li"):
                    return
                self.skipped = ""
            elif self.skipped != "p" or tag not in BLOCKS:
                return
            else:
                self.skipped = ""
        if tag in BLOCKS or tag in LEFT_OUT or tag == "header":
            self.end_line()
        elif tag in SPACED:
            self.parts.append(" ")
        if tag not in VOID and self.is_boilerplate(tag, attrs):
            self.skipped, self.depth = tag, 1
            return
        self.tags += 1
        self.in_link += tag == "a"
        self.inside += tag in CONTENT
        if tag in CONTAINERS:
            self.parents.append(self.containers[-1][1])
            self.containers.append((tag, len(self.parents) - 1))
            self.open[tag] += 1

    def is_boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT or (tag == "header" and not self.inside):
            return True
        if tag in CONTENT:
            return any(name == "class" and value and NOT_CONTENT.search(value) for name, value in attrs)
        if tag in ("html", "body"):
            return False
        for name, value in attrs:
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                return True
            if value and (name in ("class", "id") and NAMES.search(value) or name == "role" and value in ROLES):
                return True
        return False

    def handle_endtag(self, tag):
        if self.skipped:
            if tag == self.skipped:
                self.depth -= 1
                if self.depth <= 0:
                    self.skipped = ""
            return
        if tag in BLOCKS:
            self.end_line()
        elif tag in SPACED:
            self.parts.append(" ")
        if tag == "a":
            self.in_link = max(0, self.in_link - 1)
        if tag in CONTENT:
            self.inside = max(0, self.inside - 1)
        # Elements left open end with the one around them.
        while self.open[tag]:
            ended, _ = self.containers.pop()
            self.open[ended] -= 1
            if ended == tag:
                break

    def handle_data(self, data):
        if not self.skipped:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)

    def end_line(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.lines.append((max(0, len(text) - self.linked), self.tags, self.containers[-1][1], text))
            self.parts = []
        self.tags = self.linked = self.in_link = 0


def smoothed(values: list[float], width: float = 1.0) -> list[float]:
    """Gaussian average of every value with its neighbours."""
    reach = math.ceil(2 * width)
    weights = [math.exp(-(d * d) / (2 * width * width)) for d in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        first, last = max(0, i - reach), min(len(values), i + reach + 1)
        part = weights[first - i + reach : last - i + reach]
        out.append(sum(w * v for w, v in zip(part, values[first:last], strict=True)) / sum(part))
    return out


def main_text(html: str | None) -> str:
    """The text of a page's content region, blocks parted by an empty line.

    Lines with much text per tag, smoothed, stand for content. The region is
    the innermost container that holds nearly all of them, and is kept whole.
    """
    if not html:
        return ""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    ratios = smoothed([length / max(1, tags) for length, tags, _, _ in page.lines])
    mean = sum(ratios) / len(ratios)
    threshold = 0.5 * math.sqrt(sum((r - mean) ** 2 for r in ratios) / len(ratios))
    dense = [0] * len(page.parents)
    for (length, _, container, _), ratio in zip(page.lines, ratios, strict=True):
        dense[container] += length * (ratio >= threshold)
    inner = range(len(dense) - 1, 0, -1)
    for container in inner:
        dense[page.parents[container]] += dense[container]
    content = next((c for c in inner if dense[c] >= SHARE * dense[0] > 0), 0)
    within = [False] * len(dense)
    for container, around in enumerate(page.parents):
        within[container] = container == content or within[around]
    return "\n\n".join(text for _, _, container, text in page.lines if within[container])


def extracted(html: Column) -> Column:
    """Main text of the pages in a column."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extract(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", extracted(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
