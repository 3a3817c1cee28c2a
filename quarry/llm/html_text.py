"""Main text of web pages by two passes over their text blocks.

The first pass decides the clear blocks from their length, link density and
stop-word density (and from elements that never hold an article, such as
``nav``).  The second gives every short, undecided block the label of its
nearest decided neighbour in the same article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.common import map_texts
from quarry.sources.tables import read_table

# Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it its not of on or that the this to was were will with
der die das und ist nicht ein eine einen mit von zu den des im auf für sich als auch es an dem
le la les de des du un une et est que qui dans pour par pas sur au aux avec ce il
el los las del y en que se no con por para su una lo al
il di che e non per sono della o os da em um uma com não het een van op te dat
""".split())

# Elements whose text is never part of an article.
OUTSIDE = frozenset("""
head title script style noscript template nav header footer aside button select option textarea
iframe object svg canvas audio video dialog menu
""".split())

# Words in a class, id or role that mark adverts, notices and reader comments: texts, but not the page's own.
OTHER_TEXTS = frozenset("""
ad ads advert adverts advertisement adsense sponsored sponsor promo promotion banner cookie cookies consent
gdpr notice popup modal overlay newsletter subscribe signup comment comments respond disqus share sharing social
related recommended
""".split())
# Words that mark menus and other parts of the layout.
LAYOUT = frozenset("""
login sidebar aside menu nav navbar navigation breadcrumb breadcrumbs footer header masthead widget toolbar
pagination pager complementary contentinfo search
""".split())

BLOCKS = frozenset("""
address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
form hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul
""".split()) | OUTSIDE
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset(("article", "main"))

WORDS = re.compile(r"[^\W\d_]+")
HINT_WORDS = re.compile(r"[a-z]+")
# "has-sidebar" tells what stands beside or inside an element, not what the element is.
BESIDE = re.compile(r"(?<![\w-])(?:has|no|with|without)[-_][\w-]+")

LONG_BLOCK = 200
CLEAR_BLOCK = 40
MAX_LINK_DENSITY = 0.5
MIN_STOP_DENSITY = 0.2


class Region:
    """An element that a hint or its tag makes doubtful, or the page itself (without ``parent``)."""

    def __init__(self, parent: Region | None = None, other_text: bool = False) -> None:
        self.parent, self.other_text = parent, other_text
        self.own_article = False  # an article in no smaller region
        self.has_article = False
        self.clear = 0  # characters of clear article text
        self.outside = False


class BlockParser(HTMLParser):
    """Collects ``[text, characters inside links, article number, outside, region]`` for each text block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.open: list[tuple[str, int, bool, Region]] = []
        self.counts: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.article, self.articles, self.outside = 0, 0, False
        self.region = Region()
        self.regions = [self.region]

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append([text, self.linked, self.article, self.outside, self.region])
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.open.append((tag, self.article, self.outside, self.region))
        self.counts[tag] += 1
        if tag in ARTICLES and not self.outside:
            if not self.article:
                self.articles += 1
                self.article = self.articles
            if tag == "main" or self.counts["article"] == 1:
                self.region.own_article = True
        if tag in OUTSIDE:
            self.flush()
            self.outside = True
        elif tag not in ("html", "body", "main", "article") and not self.outside:
            hints = self.hints(attrs)
            other_text = not OTHER_TEXTS.isdisjoint(hints)
            if other_text or tag == "form" or not LAYOUT.isdisjoint(hints):
                self.flush()
                self.region = Region(self.region, other_text)
                self.regions.append(self.region)

    @staticmethod
    def hints(attrs: list[tuple[str, str | None]]) -> list[str]:
        return [word for name, value in attrs if name in ("class", "id", "role") and value
                for word in HINT_WORDS.findall(BESIDE.sub(" ", value.lower()))]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in self.CDATA_CONTENT_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if not self.counts[tag]:
            return
        while True:
            name, article, outside, region = self.open.pop()
            self.counts[name] -= 1
            if outside != self.outside or article != self.article or region is not self.region:
                self.flush()
            self.article, self.outside, self.region = article, outside, region
            if name == tag:
                return

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.counts["a"]:
            self.linked += len(data)


def first_label(text: str, linked: int, outside: bool) -> bool | None:
    """True for article text, False for the rest, None where a short block doesn't tell."""
    if outside or linked > MAX_LINK_DENSITY * len(text):
        return False
    if len(text) >= LONG_BLOCK:
        return True
    words = WORDS.findall(text.lower())
    stops = sum(w in STOP_WORDS for w in words)
    return True if len(text) >= CLEAR_BLOCK and stops >= MIN_STOP_DENSITY * len(words) > 0 else None


def judge_regions(regions: list[Region]) -> None:
    """Set ``outside`` for the doubtful regions that don't hold the page's article.

    A region that holds most of the page's clear text (a long block's worth, if an
    article stands beside it), or the only article, is left to the block rules.
    Reader comments and adverts can be longer than the article and be marked up as
    articles themselves, so they need most of the text and no article beside them.
    """
    for region in reversed(regions):
        region.has_article |= region.own_article
        if region.parent:
            region.parent.clear += region.clear
            region.parent.has_article |= region.has_article
    page = regions[0]
    beside = {page: page.own_article}
    for region in regions[1:]:
        alone = not beside[region.parent]
        most = 2 * region.clear >= page.clear
        if region.other_text:
            held = most and alone and (region.clear > 0 or region.has_article)
        else:
            held = region.has_article and alone or most and region.clear >= (1 if alone else LONG_BLOCK)
        region.outside = region.parent.outside or not held
        beside[region] = beside[region.parent] or region.own_article


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, joined by one space; empty if there is none."""
    if not html:
        return ""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.flush()
    blocks = parser.blocks
    labels = [first_label(text, linked, outside) for text, linked, _, outside, _ in blocks]
    if len(parser.regions) > 1:
        for block, label in zip(blocks, labels):
            block[4].clear += len(block[0]) if label else 0
        judge_regions(parser.regions)
        for i, block in enumerate(blocks):
            if block[4].outside:
                block[3], labels[i] = True, False
    return " ".join(b[0] for b, keep in zip(blocks, second_labels(blocks, labels)) if keep)


def second_labels(blocks: list[list], labels: list[bool | None]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided block of their article, the earlier at a tie.

    In an ``article`` or ``main`` element, adverts and lists of links don't speak
    for their neighbours, and where nothing else is decided its text counts as
    article text.  A page without any clear article text may be in a language
    whose function words aren't known: there the undecided blocks of some length
    count as clear.
    """
    n = len(blocks)
    if True not in labels:
        labels = [len(block[0]) >= CLEAR_BLOCK or None if label is None else label for block, label in zip(blocks, labels)]
    before: list[tuple[int, bool] | None] = [None] * n
    after: list[tuple[int, bool] | None] = [None] * n
    for near, order in ((before, range(n)), (after, range(n - 1, -1, -1))):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            article, outside = blocks[i][2], blocks[i][3]
            if labels[i] is not None and not (article and (outside or not labels[i])):
                last[article] = (i, labels[i])
            near[i] = last.get(article)
    out = []
    for i, label in enumerate(labels):
        if label is None:
            found = [x for x in (before[i], after[i]) if x]
            label = min(found, key=lambda x: abs(x[0] - i))[1] if found else blocks[i][2] > 0
        out.append(label)
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    A null or empty ``html`` gives an empty text; repeated rows and null ids
    stay as they are; further columns of ``pages`` are not read.
    """
    def prepare():
        def extract(pages: list[str]) -> tuple[list[str], list[int]]:
            texts = [main_text(html) for html in pages]
            return texts, [len(t) for t in texts]
        return extract

    return map_texts(pages.select("page_id", "url", "html"), "html", "text string, n_chars bigint", prepare)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every saved page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
