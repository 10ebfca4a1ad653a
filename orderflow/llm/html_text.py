"""Main text of web pages from the text-to-tag ratio of their lines.

The standard library's parser streams a page's events. A line is the text between two block
boundaries; its ratio is its characters outside links over its tags. Ratios are smoothed with a
Gaussian kernel and cut at a threshold, which leaves clusters of content lines. Each article of the
page, and all that stands outside articles, is weighed by the content lines it holds; the heavy ones
give the text. An article is then taken whole, so its short lines stay too.

Menus, adverts, comments and the like are known by their tag or by a class, id or role of that name. A
longer name that only contains such a word (``has-sidebar``, ``comments-open``) may as well belong to a
wrapper of the whole page, and so may a form. Such parts are left out unless they hold the content.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_CHARS = 1 << 16
#: Spread of the Gaussian kernel in lines, and the threshold in standard deviations of the smoothed ratios.
SPREAD = 1.5
THRESHOLD = 0.5
#: Articles, and the text outside them, need this share of the other's content characters to be main text too.
LEAST_SHARE = 0.25
#: A part that may be a wrapper is one if less than this share of its content characters stands outside such parts.
WRAPPED_SHARE = 0.1

# Elements that run on within a line; br and table cells only part words. All others start a new line.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
SPACED = frozenset("br td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text, and words that mark such parts in a class, id or role.
ASIDE = frozenset("aside button datalist dialog footer head iframe menu nav noscript object script select style "
                  "svg template textarea title".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
                        "complementary consent contentinfo cookie cookies disqus footer login menu modal nav navbar "
                        "navigation newsletter notice notices popup promo promotion related replies reply search share "
                        "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
HEADER_WORDS = frozenset("header masthead".split())
ARTICLE = frozenset("article main".split())


Line = tuple[str, int, int, int, int]


class _Lines(HTMLParser):
    """Collects ``(text, characters outside links, tags, region, part)`` per line.

    Region 0 is no article. A part is an element that is either beside the content or a wrapper of it, and
    ``parts`` holds the part around each; part 0 is the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, int, int]] = []  # tag; around it: whether text is left out, region, part
        self.out, self.region, self.regions = False, 0, 0
        self.part, self.parts = 0, [0]
        self.text: list[str] = []
        self.linked = self.tags = self.links = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text or self.tags:
            self.lines.append((text, max(0, len(text) - self.linked), self.tags, self.region, self.part))
        self.text, self.linked, self.tags = [], 0, 0

    def _aside(self, tag: str, attributes: list[tuple[str, str | None]]) -> tuple[bool, bool]:
        """Whether an element is surely beside the content, and whether it is that or a wrapper."""
        if tag in ASIDE or tag == "header" and not self.region or any(k == "hidden" for k, _ in attributes):
            return True, False
        if tag in ("html", "body", "main"):
            return False, False
        words = ASIDE_WORDS if self.region or tag in ARTICLE else ASIDE_WORDS | HEADER_WORDS
        names = {name for k, v in attributes if k in ("class", "id", "role") and v for name in v.lower().split()}
        if names & words:
            return True, False
        hinted = tag == "form" or any(words.intersection(re.split(r"[^a-z]+", name)) for name in names)
        if tag in INLINE or tag in SPACED:  # these hold pieces of a line and wrap no page
            return hinted, False
        return False, hinted and tag not in ARTICLE

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in SPACED:
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        self.links += tag == "a"
        self.open.append((tag, self.out, self.region, self.part))
        if not self.out:
            self.out, unsure = self._aside(tag, attributes)
            if unsure:
                self.parts.append(self.part)
                self.part = len(self.parts) - 1
        if tag in ARTICLE and not self.region:
            self.regions += 1
            self.region = self.regions

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in SPACED:
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_line()
        # An end tag closes what is open inside it; inline tags don't close blocks, strays close nothing.
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.links -= sum(x[0] == "a" for x in self.open[i:])
                _, self.out, self.region, self.part = self.open[i]
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.out:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to content clusters: smoothed ratio at or above the threshold."""
    reach = int(np.ceil(3 * SPREAD))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach:reach + len(ratios)]
    smoothed = np.convolve(ratios, kernel)[reach:reach + len(ratios)] / weight
    return (smoothed >= min(THRESHOLD * smoothed.std(), smoothed.max())) & (smoothed > 0)


def dense_places(lines: list[Line]) -> np.ndarray:
    """Places of the content lines."""
    return np.flatnonzero(content_lines(np.array([chars / max(tags, 1) for _, chars, tags, *_ in lines])))


def without_parts(lines: list[Line], parts: list[int]) -> list[Line]:
    """The lines with the text of all parts blanked that stand beside the content.

    While nearly no content stands outside such parts, and no article, the part that holds most is a wrapper:
    its own lines stay, and the parts inside it are judged in turn.
    """
    content = [lines[i] for i in dense_places(lines)] if len(parts) > 1 else []
    wrappers: set[int] = set()
    while True:
        beside = [0]  # the outermost part around each part, or itself, that is no wrapper
        for part in range(1, len(parts)):
            beside.append(beside[parts[part]] or (0 if part in wrappers else part))
        weights = dict.fromkeys(beside, 0)
        for _, chars, _, _, part in content:
            weights[beside[part]] += chars
        outside = weights.pop(0)
        heaviest = max(weights, key=weights.__getitem__, default=0)
        article = any(region and chars and not beside[part] for _, chars, _, region, part in content)
        if article or not heaviest or outside >= WRAPPED_SHARE * weights[heaviest]:
            break
        wrappers.add(heaviest)
    kept = [("", 0, tags, region, part) if beside[part] else (text, chars, tags, region, part) for text, chars, tags, region, part in lines]
    return [line for line in kept if line[0] or line[2]]


def main_regions(content: list[tuple[int, int]]) -> set[int]:
    """The regions that hold the main text, from the ``(region, characters)`` of all content lines.

    Articles are weighed against the text outside them, not against each other: a page of several
    articles keeps its short ones, while a teaser beside a long text without an article is dropped.
    """
    weights: dict[int, int] = {}
    for region, chars in content:
        weights[region] = weights.get(region, 0) + chars
    outside = weights.get(0, 0)
    article = max((w for region, w in weights.items() if region), default=0)
    return {region for region, w in weights.items() if w >= LEAST_SHARE * (outside if region else article)}


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; empty for null, empty and text-free pages."""
    parser = _Lines()
    for i in range(0, len(html or ""), CHUNK_CHARS):
        parser.feed(html[i:i + CHUNK_CHARS])
    if re.match("<[!/?a-zA-Z]", parser.rawdata):  # a comment or tag that is never closed reaches to the end
        parser.rawdata = ""
    parser.close()
    parser.end_line()
    lines = without_parts(parser.lines, parser.parts)
    if not any(text for text, *_ in lines):
        return ""
    places = dense_places(lines)
    if not len(places):
        return "\n".join(text for text, *_ in lines if text)
    chosen = main_regions([(lines[i][3], lines[i][1]) for i in places])
    outside = [i for i in places if lines[i][3] == 0] if 0 in chosen else []
    return "\n".join(text for i, (text, _, _, region, _) in enumerate(lines)
                     if text and region in chosen and (region or outside[0] <= i <= outside[-1]))


@F.arrow_udf(T.StringType())
def extract_main_text(pages: pa.Array) -> pa.Array:
    """:func:`main_text` of a column of HTML documents."""
    return pa.array([main_text(html.as_py()) for html in pages], pa.string())
