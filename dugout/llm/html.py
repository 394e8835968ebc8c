"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text. The first pass decides on the blocks that
show what they are: by their container (an article, or a menu, footer, advert
and the like), their length, their density of links and of stop words. Short
blocks that show nothing stay open; the second pass gives them the label of
the nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset((
    "the of and to in a is that for it was on are as with be at by this from or an have not which "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus "
    "le la les des et en un une du dans est que pour qui sur pas au par avec ce il sont plus se "
    "el los las de y que se del por con una su para como más al lo pero sus").split())
#: Containers that never hold the article.
ASIDE_TAGS = frozenset(("nav footer aside form menu dialog button select textarea iframe noscript template object "
                        "svg canvas audio video head").split())
#: Words in class names, ids and roles that mark such containers.
ASIDE_NAMES = frozenset((
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navigation "
    "navbar breadcrumb breadcrumbs footer comment comments disqus reply replies respond cookie cookies consent notice "
    "popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended "
    "widget toolbar pagination pager skip complementary contentinfo search").split())
#: Words that may stand beside them in one name. With any other word, as in
#: ``has-sidebar`` or ``social-policy``, the name says something else.
BESIDE_NAMES = frozenset((
    "area articles bar block bottom box button buttons container content form global header inner item items left link "
    "links list main outer page posts primary right secondary section site slot top unit user wrapper").split())
#: Elements that begin and end blocks. Other elements stand inside a line.
BLOCK_TAGS = frozenset((
    "address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead "
    "title tr ul").split())
_HOLDERS = ASIDE_TAGS | {"article", "main", "div", "section", "ul", "ol", "table", "p", "span", "li", "header", "figure"}
_EMPTY_TAGS = frozenset("br hr img input meta link area base col embed source track wbr".split())
#: Marked sections, which the parser rejects, and a tag that the page's end cuts off.
_BROKEN = re.compile(r"<!\[[^>]*>?|<[/!a-zA-Z][^<>]*\Z")

LONG_BLOCK, SHORT_BLOCK = 200, 70
STOP_DENSITY, LINK_DENSITY = 0.25, 0.5


def _names_aside(name: str) -> bool:
    words = {word for word in re.split(r"[^a-z0-9]+", name.lower()) if word and not word.isdigit()}
    return not ASIDE_NAMES.isdisjoint(words) and words <= ASIDE_NAMES | BESIDE_NAMES


@dataclass
class Block:
    text: str
    linked: int
    aside: bool
    article: bool


class _Blocks(HTMLParser):
    """Collects the blocks of a page. Elements left open end with their parents."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.anchor = self.aside = self.article = 0
        self.stack: list[tuple[str, bool, bool]] = []
        self.open: Counter = Counter()

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.finish()
        if tag == "a":
            self.anchor = 1
        if tag in _HOLDERS and tag not in _EMPTY_TAGS:
            if tag == "p" and self.stack and self.stack[-1][0] == "p":
                self.leave("p")
            names = [name for key, value in attrs if key in ("class", "id", "role") and value for name in value.split()]
            aside = tag in ASIDE_TAGS or any(map(_names_aside, names)) or (tag == "header" and not self.article)
            article = tag in ("article", "main")
            self.stack.append((tag, aside, article))
            self.open[tag] += 1
            self.aside += aside
            self.article += article

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.finish()
        if tag == "a":
            self.anchor = 0
        if self.open[tag]:
            self.leave(tag)

    def leave(self, tag):
        while True:
            name, aside, article = self.stack.pop()
            self.open[name] -= 1
            self.aside -= aside
            self.article -= article
            if name == tag:
                return

    def handle_data(self, data):
        if self.cdata_elem is None:
            self.parts.append(data)
            if self.anchor:
                self.linked += len(data)

    def finish(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.linked, self.aside > 0, self.article > 0))
            self.parts = []
        self.linked = 0


def _decide(block: Block, has_article: bool) -> bool | None:
    """Whether the block is main text, if it shows that by itself. Sizes are in bytes,
    since scripts of few characters a word take more of them for each."""
    if block.aside or (has_article and not block.article):
        return False
    if block.article:
        return True
    if block.linked > LINK_DENSITY * len(block.text):
        return False
    size = len(block.text.encode())
    if size < SHORT_BLOCK:
        return None
    words = block.text.lower().split()
    dense = sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words)
    return True if dense or size >= LONG_BLOCK else None


def main_text(html: str | None) -> str:
    """The blocks of main text, in order, parted by one space; empty for a null
    or empty page and for one that has none."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(_BROKEN.sub(" ", html))
    parser.close()
    parser.finish()
    blocks = parser.blocks
    has_article = any(b.article and not b.aside for b in blocks)
    labels = [_decide(b, has_article) for b in blocks]
    before, after = _nearest(labels), _nearest(labels[::-1])[::-1]
    kept = []
    for block, label, (left, gap), (right, other) in zip(blocks, labels, before, after):
        if label is None:
            label = left if gap < other else right
        if label:
            kept.append(block.text)
    return " ".join(kept)


def _nearest(labels: list[bool | None]) -> list[tuple[bool, int]]:
    """For each block the last decided label before it and its distance; the
    page's edge counts as no main text, farther than any block."""
    found, last, at = [], False, -len(labels) - 1
    for k, label in enumerate(labels):
        found.append((last, k - at))
        if label is not None:
            last, at = label, k
    return found


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) for every
    row of ``pages``, whose other columns but ``html`` are ignored."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint")
