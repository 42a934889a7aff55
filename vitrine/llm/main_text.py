"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to lines of text. Sliding windows of lines sum their text
lengths: where the sum surges from nothing, a stretch of text begins, and where
it dives back to nothing, the stretch ends. Stretches that rise high enough are
the main text. Elements that never hold it (menus, forms, adverts, comments)
leave empty lines, and text inside links has no length, so both end a stretch.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F

WINDOW = 3
SURGE_CHARS = 80  # a stretch whose windows stay below this is kept only if no stretch gets there

DROPPED = set("head script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html"
    " legend li main ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Words of a class, id or role that mark an element beside the article.
BESIDE = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies copyright dialog disclaimer footer masthead menu modal nav navbar navigation newsletter notice notification pager"
    " pagination popup promo promotion related replies reply search share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget".split()
)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageLines(HTMLParser):
    """Collects ``found``: (text, length, element beside, paragraphs' parent), the length without link text.

    A class may also name a wrapper of the whole page. So what stands in an
    element that looks beside the text is kept until the page has ended.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int, int]] = []
        self.beside = [(0, 0)]  # (enclosing one, depth) of each element that looks beside the text; the first is the page
        self.within = 0  # the innermost of them that is open
        self.texts: list[tuple[str, int]] = []  # main and article elements, with the element beside that encloses each
        self.parents: list[int] = []  # for each open element, the number of the innermost one up to it that is no paragraph
        self.count = self.parent = 0
        self.text: list[str] = []
        self.length = 0
        self.open: list[str] = []
        self.within_tag: Counter = Counter()  # open elements by tag
        self.dropped_at = 0  # depth of the outermost dropped element, 0 outside one

    def end_line(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.found.append((line, self.length, self.within, self.parent))
        self.text, self.length = [], 0

    def in_article(self) -> bool:
        return bool(self.within_tag["article"] or self.within_tag["main"])

    def is_beside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED or tag == "header" and not self.in_article():
            return True
        if tag in ("html", "body", "main") or tag == "article" and not self.within_tag["article"]:
            return False
        named = dict(attrs)
        if self.is_hidden(named):
            return True
        words = WORD.findall(" ".join(named.get(name) or "" for name in ("class", "id", "role")))
        return any(w.lower() in BESIDE for w in words)

    @staticmethod
    def is_hidden(named: dict[str, str | None]) -> bool:
        return "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in (named.get("style") or "").replace(" ", "")

    def around(self, element: int) -> list[int]:
        """The element beside the text and those that enclose it."""
        out = []
        while element:
            out.append(element)
            element = self.beside[element][0]
        return out

    def lines(self) -> list[tuple[str, int]]:
        """Text and length of each line of the page, without the elements beside the text.

        An element stays if it wraps the page's main or article (of several,
        those inside the fewest such elements), or, on a page without either,
        more than half of the text.
        """
        wrappers = set()
        for tag in ("main", "article"):
            chains = [self.around(element) for name, element in self.texts if name == tag]
            wrappers.update(e for chain in chains if len(chain) == min(map(len, chains)) for e in chain)
        if not self.texts:
            sizes = [0] * len(self.beside)
            for _, length, element, _ in self.found:
                for e in self.around(element):
                    sizes[e] += length
            whole = sum(length for _, length, _, _ in self.found)
            wrappers.update(e for e, size in enumerate(sizes) if 2 * size > whole)
        out, gap, last = [], False, 0
        for text, length, element, parent in self.found:
            if not text:
                gap = gap or element not in wrappers
            elif wrappers.issuperset(self.around(element)):
                if gap and not (parent and parent == last):  # an advert between paragraphs of one parent does not end the text
                    out += [("", 0)] * WINDOW
                out.append((text, length))
                gap, last = False, parent
        return out

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self.dropped_at and (tag in BLOCKS or tag in DROPPED):
            self.end_line()
            self.parent = (self.parents[-1] if self.parents else -1) if tag == "p" else 0
        if tag in VOID:
            return
        if not self.dropped_at and self.is_beside(tag, attrs):
            self.end_line()
            gap = 0
            if tag in DROPPED or tag == "header" or self.is_hidden(dict(attrs)):
                self.dropped_at = len(self.open) + 1
            else:
                self.beside.append((self.within, len(self.open) + 1))
                gap = self.within = len(self.beside) - 1
            if not self.in_article():  # inside an article, an advert does not end the text
                self.found.append(("", 0, gap, 0))
        if not self.dropped_at and tag in ("main", "article"):
            self.texts.append((tag, self.within))
        self.count += 1
        self.open.append(tag)
        self.within_tag[tag] += 1
        self.parents.append(self.count if tag != "p" else self.parents[-1] if self.parents else -1)

    def handle_endtag(self, tag: str) -> None:
        if not self.within_tag[tag]:
            return
        depth = len(self.open) - 1
        while self.open[depth] != tag:
            depth -= 1
        if not self.dropped_at and (tag in BLOCKS or depth < self.beside[self.within][1]):
            self.end_line()
            self.parent = 0
        self.within_tag.subtract(self.open[depth:])
        del self.open[depth:], self.parents[depth:]
        if depth < self.dropped_at:
            self.dropped_at = 0
        while self.within and depth < self.beside[self.within][1]:
            self.within = self.beside[self.within][0]

    def handle_data(self, data: str) -> None:
        if not self.dropped_at:
            self.text.append(data)
            if not self.within_tag["a"] or self.in_article():
                self.length += len(data.strip())


def stretches(lengths: list[int]) -> list[tuple[int, int, int]]:
    """(surge, dive, peak) of each stretch: first line, line after the last, and its largest window sum."""
    out, start, last, peak = [], None, 0, 0
    for i, length in enumerate(lengths):
        if not length:
            continue
        if start is not None and i - last > WINDOW:  # a whole window without text lies between
            out.append((start, last + 1, peak))
            start, peak = None, 0
        start = i if start is None else start
        last, peak = i, max(peak, sum(lengths[i : i + WINDOW]))
    return out if start is None else [*out, (start, last + 1, peak)]


def main_text(html: str | None) -> str:
    """Main text of a page: blocks in page order, parted by one space. Empty for a null or empty page."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.lines()
    found = stretches([length for _, length in lines])
    least = min(SURGE_CHARS, max((peak for *_, peak in found), default=0))
    return " ".join(text for start, end, peak in found if peak >= least for text, _ in lines[start:end] if text)


def main_text_udf():
    """Column function: html to its main text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(html) for html in pages], dtype=object)

    return extract
