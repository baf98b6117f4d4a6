"""The main text of web pages.

A page is read into blocks of text.  Its article, or failing that its whole body, is the main part; menus, footers, adverts and
the like are known by their tags and names.  Boilerplate that carries no such mark gives itself away by repetition: the blocks
outside an article are joined to one stream of words for each page, and the streams of a host are searched for stretches that
stand on several of its pages, as a suffix array would show them.  Suffixes that begin with the same ``STRETCH`` words are neighbours in
that array; here Spark brings them together by these words, so a host of any size is spread over the cluster.  Blocks covered
by such stretches are dropped, and what is unique to the page stays.

Articles quote each other and share stock sentences, so inside them a repeated block is dropped only if it belongs to the site: most of
the host's different articles hold it.  Copies of one article count once and therefore stay whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rally.llm.tables import small_side
from rally.llm.text import SpanHasher, Words, covered, slices
from rally.session import checkpoint_root

STRETCH = 6
# A block of an article belongs to the site if at least so many different articles of the host hold it, and at least this share of them.
SITE_ARTICLES, SITE_SHARE = 10, 2 / 3

# Elements that never hold main text, elements that never hold anything, and elements within a line of text.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "button", "select", "textarea", "svg", "dialog", "menu", "object", "title"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Words in a class, id or role that mark an element as something other than main text.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav|navbar|navigation|newsletter|notices?|popup|promo|related|share|sharing|sidebar|social|sponsor\w*|subscribe)(?:$|[\s_-])"
)
CUT_TAG = re.compile("<[A-Za-z/!?]")
MAIN, MARKED, OPEN = 0, 1, 2


class Blocks(HTMLParser):
    """Collects the text blocks of a page, each with its kind: in the article, marked as something else, or open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int]] = []
        self.line: list[str] = []
        self.path: list[tuple[str, bool, bool]] = []  # open elements: tag, within a marked one, within an article

    def end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            _, marked, main = self.path[-1] if self.path else ("", False, False)
            self.blocks.append((text, MARKED if marked else MAIN if main else OPEN))
        self.line = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.line.append(" ")
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        aside = tag in ASIDE or bool(names and ASIDE_NAMES.search(names))
        if tag not in INLINE or aside:
            self.end_block()
        if tag in EMPTY:
            return
        if tag == "p" and self.path and self.path[-1][0] == "p":
            self.path.pop()  # a paragraph ends where the next begins
        _, marked, main = self.path[-1] if self.path else ("", False, False)
        self.path.append((tag, marked or aside, main or tag in ("article", "main") or names == "main"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY and self.path:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.path) - 1, -1, -1) if self.path[i][0] == tag), None)
        if at is None:
            return
        if tag not in INLINE or self.path[at][1] != (at > 0 and self.path[at - 1][1]):
            self.end_block()
        del self.path[at:]

    def handle_data(self, data: str) -> None:
        self.line.append(data)


def blocks_of(html: str) -> list[tuple[str, int]]:
    """Text and kind of each block of a page, in order."""
    parser = Blocks()
    parser.feed(html)
    if CUT_TAG.match(parser.rawdata):
        parser.rawdata = ""  # the page breaks off within a tag
    parser.close()
    parser.end_block()
    return parser.blocks


def text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def repeated_blocks(pages: DataFrame) -> DataFrame:
    """What repeats on the host, for each ``page_id``.

    ``starts`` are the first words of shared stretches outside the article; ``site`` are the numbers of the article's blocks that
    most articles of the host hold.
    """
    columns = ["host", "opening", "page_id", "start", "article"]

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [blocks_of(h or "") for h in batch.column("html").to_pylist()]
            words = Words(pa.array([" ".join(t for t, kind in blocks if kind != MAIN) for blocks in found], pa.string()))
            start = words.windows(STRETCH)
            row = words.rows()[start]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host").take(pa.array(row)), pa.array(SpanHasher(words.hashes())(start, start + STRETCH).view(np.int64)),
                 batch.column("page_id").take(pa.array(row)), pa.array((start - words.first[row]).astype(np.int32)), pa.nulls(len(row), pa.int64())],
                names=columns,
            )
            inside = []
            for row, blocks in enumerate(found):
                article = text_hash("\n".join(t for t, kind in blocks if kind == MAIN))
                inside += [(row, text_hash(t), at, article) for at, (t, kind) in enumerate(blocks) if kind == MAIN and len(t.split()) >= STRETCH]
            row, opening, at, article = zip(*inside) if inside else ([], [], [], [])
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("host").take(row), pa.array(opening, pa.int64()), batch.column("page_id").take(row), pa.array(at, pa.int32()), pa.array(article, pa.int64())],
                names=columns,
            )

    table = pages.where("page_id is not null").mapInArrow(suffixes, "host string, opening long, page_id long, start int, article long").checkpoint()
    outside, inside = table.where("article is null"), table.where("article is not null")
    shared = outside.groupBy("host", "opening").agg(F.min("page_id").alias("a"), F.max("page_id").alias("b")).where("a < b").select("host", "opening").checkpoint()
    holding = inside.groupBy("host", "opening").agg(F.countDistinct("article").alias("n")).where(F.col("n") >= SITE_ARTICLES)
    articles = inside.groupBy("host").agg(F.countDistinct("article").alias("articles"))
    site = holding.join(articles, "host").where(F.col("n") >= SITE_SHARE * F.col("articles")).select("host", "opening").checkpoint()
    again = outside.join(shared, ["host", "opening"], "left_semi").unionByName(inside.join(small_side(site), ["host", "opening"], "left_semi"))
    return again.groupBy("page_id").agg(
        F.collect_set(F.when(F.col("article").isNull(), F.col("start"))).alias("starts"),
        F.collect_set(F.when(F.col("article").isNotNull(), F.col("start"))).alias("site"),
    )


def main_text(blocks: list[tuple[str, int]], starts: list[int], site: list[int]) -> tuple[str, int]:
    """The page's text, and how many of its blocks repeat on the host."""
    outside = [len(t.encode().split()) if kind != MAIN else 0 for t, kind in blocks]
    shared = covered(np.array(starts, np.int64), STRETCH, max(sum(outside), max(starts, default=0) + STRETCH))
    repeated, at = set(site), 0
    for i, n in enumerate(outside):
        if n and shared[at : at + n].all():
            repeated.add(i)
        at += n
    article = any(kind == MAIN for _, kind in blocks)
    kept = [t for i, (t, kind) in enumerate(blocks) if i not in repeated and (kind == MAIN or (kind == OPEN and not article))]
    return "\n\n".join(kept), len(repeated)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_repeated``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  White space within a block becomes one space,
    blocks are joined by a blank line, and character references are decoded.  ``n_repeated`` counts the blocks outside the
    article that also stand on other pages of the host, and those inside it that most articles of the host hold.  A null page counts as empty and gives an empty text; repeated rows come
    back as often as they came; pages without a host are compared with each other.
    """
    checkpoint_root(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)).alias("host")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.col("html").cast("string").alias("html"), host)
    repeated = small_side(repeated_blocks(pages).checkpoint())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            columns = (batch.column(c).to_pylist() for c in ("html", "starts", "site"))
            found = [main_text(blocks_of(html or ""), starts or [], site or []) for html, starts, site in zip(*columns)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())],
                names=["page_id", "url", "text", "n_repeated"],
            )

    return pages.drop("host").join(repeated, "page_id", "left").mapInArrow(run, "page_id long, url string, text string, n_repeated long")
