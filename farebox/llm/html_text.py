"""The main text of web pages, by two passes over their text blocks.

A page is cut into blocks at its block-level tags.  The first pass calls a
block content or boilerplate from the part of the page it stands in, its share
of stop words, its length and its share of linked text.  Short blocks that this
leaves open take the label of the nearest decided blocks in the same part of
the page, furniture such as share bars aside; if none is decided, the part
itself settles it.  A heading belongs to the text that it introduces.

Stop words are known for four languages.  A page in another one is judged by
the length and link density of its blocks alone.

<article> and <main> are evidence only.  Link lists in them are dropped, and
they are weighed by their running text against what stands outside: a story in
a plain <div> wins over teasers marked as articles, and an article over a
notice beside it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.tables import table_path

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from has have he in is it not of on or that the they this to was were which will with you "
    "als auch auf aus bei das dem den der des die ein eine einer es für im ist mit nicht sich sie sind und von war werden wie zu "
    "au aux avec ce dans du elle en est et il la le les ne pas plus pour qui que sont sur un une "
    "al como con de del el es las lo los más no para por se su sus una y".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead title tr ul".split()
)
UNSEEN = frozenset("script style head title noscript template svg iframe object canvas audio video math".split())
FURNITURE = frozenset("nav header footer aside form menu dialog search button select textarea label fieldset option".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role names that mark a part of the page that is not its text.
MARKED = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|comment-?list|disqus|cookies?|consent|footer|header|masthead|menu|"
    r"nav|navbar|navigation|navigation-?bar|newsletter|notice|popup|modal|promo|related|replies|reply|share|sharing|sidebar|social|sponsor(?:ed)?|"
    r"subscribe|toolbar|widget|complementary|contentinfo|alert)(?:$|[^a-z])"
)
# Names that say what a wrapper has beside its text, not what it is.
LAYOUT = re.compile(r"(?:^|(?<=\s))(?:has|with|no|without)[-_]\S+")
CONTENT = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


# Share of stop words in running text, and the letters that make a text long enough to be such.
USUAL, LONG = 0.15, 60


class Block(NamedTuple):
    """A text with its linked characters, the part of the page it stands in, its kind and its level as a heading.

    Kind: 1 content part, -1 furniture, 0 other.  Level: 0 for no heading.
    """

    text: str
    linked: int
    part: int
    kind: int
    level: int


class Blocks(HTMLParser):
    """Collects a Block for each stretch of text between block-level tags.

    Links in headings do not count, since a title often links to its own page.
    Without ``by_name``, class, id and role names mark nothing.
    """

    def __init__(self, by_name: bool = True):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.open: list[tuple[str, int, int]] = []
        self.found: list[Block] = []
        self.words: list[str] = []
        self.linked = self.parts = self.links = 0

    def _cut(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            kind, part = self.open[-1][1:] if self.open else (0, 0)
            level = next((int(t[1]) for t, _, _ in self.open if t in HEADINGS), 0)
            self.found.append(Block(text, self.linked, part, kind, level))
        self.words, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag in BLOCKS:
            self._cut()
        while self.open and tag in CLOSED_BY.get(self.open[-1][0], ()):
            self.open.pop()
        if tag in VOID:
            return
        kind, part = self.open[-1][1:] if self.open else (0, 0)
        names = LAYOUT.sub("", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()) if self.by_name else ""
        if tag in UNSEEN:
            kind = -2
        elif tag == "main" and kind == -1:
            # No furniture holds a page's <main>, whatever the wrapper is called.
            kind, self.parts = 1, self.parts + 1
            part = self.parts
        elif kind >= 0 and tag not in ("html", "body"):
            # A heading group inside the article belongs to it.
            if (tag in FURNITURE and not (tag == "header" and kind == 1)) or (names and MARKED.search(names) and tag not in CONTENT):
                kind = -1
            elif tag in CONTENT:
                kind, self.parts = 1, self.parts + 1
                part = self.parts
        self.links += tag == "a"
        self.open.append((tag, kind, part))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._cut()
        if any(t == tag for t, _, _ in self.open):
            while self.open:
                closed = self.open.pop()[0]
                self.links -= closed == "a"
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][1] != -2:
            self.words.append(data)
            self.linked += len(data) if self.links and not any(t in HEADINGS for t, _, _ in self.open) else 0


def _words(text: str) -> list[str]:
    return [w.strip(".,;:!?\"'()").lower() for w in text.split()]


def _stops(text: str) -> float:
    words = _words(text)
    return sum(w in STOP_WORDS for w in words) / len(words)


def _size(text: str) -> int:
    """Length in letters; a character of a script without spaces says as much as several."""
    return len(text) + 2 * sum(c >= "\u2e80" for c in text)


def in_known_language(blocks: list[Block]) -> bool:
    """Whether at least half of the page's running text, without furniture and links, has the usual share of stop words."""
    known = total = 0
    for block in blocks:
        size = _size(block.text)
        if block.kind >= 0 and 2 * block.linked <= len(block.text) and size >= LONG:
            total += size
            known += size if _stops(block.text) >= USUAL else 0
    return 2 * known >= total


def label(block: Block, known_language: bool) -> int:
    """First pass: 1 content, -1 boilerplate, 0 undecided."""
    if block.kind < 0 or block.linked * 2 > len(block.text):
        return -1
    if not known_language:
        return int(not block.level and _size(block.text) >= LONG)
    if len(block.text.split()) < 10:
        return 0
    stops = _stops(block.text)
    return 1 if stops >= USUAL else -1 if block.kind == 0 and not block.level and stops < 0.03 else 0


def weighed(blocks: list[Block], labels: list[int]) -> list[int]:
    """The labels, with -1 for all of a content part, or all outside, that has under half as much running text as the other side."""
    texts = Counter()
    for block, one in zip(blocks, labels, strict=True):
        texts[block.part] += _size(block.text) if one == 1 else 0
    outside, inside = texts[0], texts.total() - texts[0]
    slight = {part for part, n in texts.items() if 2 * n < (outside if part else inside)}
    return [-1 if block.part in slight else one for block, one in zip(blocks, labels, strict=True)]


def headed(blocks: list[Block], labels: list[int]) -> list[int]:
    """The labels, with those of open headings settled: 1 if content follows before the next heading of the same rank, -1 if only boilerplate does."""
    labels = list(labels)
    follows: dict[int, list[int]] = {}
    for i in range(len(blocks) - 1, -1, -1):
        below, level = follows.setdefault(blocks[i].part, [0] * 7), blocks[i].level
        if level and not labels[i]:
            labels[i] = below[level]
        if level:
            below[level:] = [0] * (7 - level)
        elif labels[i]:
            below[:] = [max(labels[i], x) if x else labels[i] for x in below]
    return labels


def content(html: str, by_name: bool) -> list[str]:
    """The content blocks of a page in order."""
    parser = Blocks(by_name)
    parser.feed(html)
    parser.close()
    parser._cut()
    blocks = parser.found
    known = in_known_language(blocks)
    labels = headed(blocks, weighed(blocks, [label(block, known) for block in blocks]))
    # Second pass: the nearest decided block of the same part on either side; content wins a tie.
    before, after = [0] * len(blocks), [0] * len(blocks)
    for near, order in ((before, range(len(blocks))), (after, range(len(blocks) - 1, -1, -1))):
        last: dict[int, int] = {}
        for i in order:
            if labels[i] and blocks[i].kind >= 0:
                last[blocks[i].part] = labels[i]
            near[i] = last.get(blocks[i].part, 0)
    keep = [one or (1 if 1 in (b, a) else b or a or (1 if block.kind == 1 else -1)) for one, b, a, block in zip(labels, before, after, blocks, strict=True)]
    return [block.text for block, one in zip(blocks, keep, strict=True) if one == 1]


def main_text(html: str | None) -> str:
    """The content blocks of a page in order, one per line; empty for a null or empty page.

    If names mark all of a page as furniture, they are taken to be wrong.
    """
    return "\n".join(content(html or "", True) or content(html or "", False))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([main_text(x.as_py()) for x in batch.column(2)], pa.string())], ["page_id", "url", "text"])


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row, repeated rows included."""
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return pages.mapInArrow(_extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(spark.read.parquet(table_path(data_dir, "pages")))
