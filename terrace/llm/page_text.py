"""Main text of web pages, without what a site repeats on its pages.

A page is parsed once into text blocks, such as paragraphs, list items and
table cells, and every element's subtree is hashed. Subtrees are counted
per host; one that is on many pages of a host, and far more common there
than on other hosts, belongs to the site's template and is deleted. What
all hosts say alike is ordinary text. Only headings may recur in their own
right; they go with the element that they head. Menus, footers, sidebars,
forms, adverts, notices and reader comments also go by their markup, since
they may differ on every page.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from terrace.llm.tables import read, stored

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
_CONTENT = frozenset(["article", "main"])
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_DROPPED = frozenset("script style title noscript template nav aside footer form button select textarea dialog menu iframe object svg canvas audio video".split())
_NOISE = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer menu modal nav navbar navigation newsletter notice popup promo related replies search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_COMMENTS = frozenset(["comment", "comments", "replies"])
#: Words that turn the sense of a noise word beside them: no-sidebar, has-comments and ad-free name layouts.
_TURNS = frozenset("closed disabled enabled free has hidden hide no non not off open with without".split())
#: Start tags that end an open element of the same kind when they follow inside the same parent.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


class _Element:
    __slots__ = ("begin", "digest", "dropped", "end", "holds_content", "in_content", "in_heading", "noise", "parent", "parts", "tag")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool, noise: bool = False, begin: int = 0):
        self.tag, self.parent, self.dropped, self.noise = tag, parent, dropped, noise
        self.in_content = tag in _CONTENT or (parent is not None and parent.in_content)
        self.in_heading = tag in _HEADINGS or (parent is not None and parent.in_heading)
        self.holds_content = False
        self.parts: list[str] = [tag]
        self.digest, self.begin, self.end = 0, begin, begin  # digest of the subtree, and the blocks in it


class PageBlocks(HTMLParser):
    """Blocks of text in page order, each with the element that holds it, and all elements, outer ones first."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self._here = _Element("", None, False)
        self._open: list[_Element] = []
        self._text: list[str] = []
        self.blocks: list[tuple[str, _Element]] = []
        self.elements: list[_Element] = []
        self.feed(html)
        self.close()
        while self._open:
            self._leave()
        self._flush()
        for element in self.elements:  # what holds an article is no side matter, whatever its name
            element.noise = (element.noise and not element.holds_content) or element.parent.noise

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text and not self._here.dropped:
            self._here.parts.append(text)
            self.blocks.append((text, self._here))

    def _leave(self) -> None:
        element = self._open.pop()
        if element.tag not in _INLINE:
            self._flush()
            element.digest, element.end = _digest(element.parts), len(self.blocks)
            self._here = element.parent
            if not element.dropped:
                self._here.parts.append(str(element.digest))

    def _enter(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        names: set[str] = set()
        for token in " ".join(value for key, value in attributes if key in ("class", "id", "role") and value).split():
            words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", token)}
            if not words & _TURNS:
                names |= words & _NOISE
        named = tag not in ("html", "body", "main")
        dropped = self._here.dropped or tag in _DROPPED or (tag == "header" and not self._here.in_content) or (named and bool(names & _COMMENTS))
        if tag in _CONTENT and not dropped:
            outer = self._here
            while outer is not None and not outer.holds_content:
                outer.holds_content, outer = True, outer.parent
        self._here = _Element(tag, self._here, dropped, named and tag != "article" and bool(names), len(self.blocks))
        self._open.append(self._here)
        self.elements.append(self._here)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag == "hr":
                self._flush()
            self._text.append(" " if tag == "br" else "")
            return
        ends = _ENDS.get(tag, set()) | ({"p"} if tag in _ENDS_PARAGRAPH else set())
        if ends:
            for depth in range(len(self._open) - 1, -1, -1):
                if self._open[depth].tag in ends:
                    while len(self._open) > depth:
                        self._leave()
                elif self._open[depth].tag not in _INLINE and self._open[depth].tag not in ends:
                    break
        if tag not in _INLINE:
            self._flush()
            self._enter(tag, attributes)
        else:
            self._open.append(_Element(tag, self._here, self._here.dropped))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth].tag == tag:
                while len(self._open) > depth:
                    self._leave()
                return
            if tag in _INLINE and self._open[depth].tag not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        self._text.append(data)


def _digest(parts: Iterable[str]) -> int:
    return xxh64_intdigest("\0".join(parts)) - (1 << 63)


def page_blocks(html: str | None) -> tuple[list[str], list[dict], int]:
    """The main blocks, the subtrees among them that may be deleted, and a digest of the blocks.

    A subtree has its digest and the range of blocks it holds. Subtrees that
    hold all blocks or nothing but headings are left out. A page with an
    article or main element has its text there.
    """
    page = PageBlocks(html or "")
    marked = any(element.in_content and not element.noise for _, element in page.blocks)
    texts, index, plain = [], [0], [0]  # index and plain count the main blocks, and those outside headings, before each block
    for text, element in page.blocks:
        main = not element.noise and (element.in_content or not marked)
        if main:
            texts.append(text)
        index.append(len(texts))
        plain.append(plain[-1] + (main and not element.in_heading))
    parts = [
        {"digest": element.digest, "begin": index[element.begin], "end": index[element.end]}
        for element in page.elements
        if plain[element.begin] < plain[element.end] and index[element.end] - index[element.begin] < len(texts)
    ]
    return texts, parts, _digest(texts)


def main_text(pages: DataFrame, least_pages: int = 10, times: float = 5.0) -> DataFrame:
    """Main text of each page: page_id, url, text, n_chars.

    A subtree is part of a host's template if it is on at least
    ``least_pages`` different pages of the host, and on a share of them that is
    ``times`` that of all other hosts' pages, or more. Copies of a page count
    once. The other hosts count as having ``least_pages`` more pages without
    it, so that a few pages elsewhere do not save it. A page with nothing
    else keeps its text. Null html has no text; pages without a readable
    host form one group.
    """
    kind = "struct<texts: array<string>, parts: array<struct<digest: long, begin: int, end: int>>, digest: long>"
    part = pa.struct([("digest", pa.int64()), ("begin", pa.int32()), ("end", pa.int32())])

    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for htmls in batches:
            found = [dict(zip(("texts", "parts", "digest"), page_blocks(html), strict=True)) for html in htmls.to_pylist()]
            yield pa.array(found, pa.struct([("texts", pa.list_(pa.string())), ("parts", pa.list_(part)), ("digest", pa.int64())]))

    host = F.coalesce(F.lower(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    parsed = pages.select("page_id", "url", host.alias("host"), F.arrow_udf(parse, kind)(F.col("html")).alias("page"))
    parsed = stored(parsed.select("page_id", "url", "host", "page.*"), "page-blocks")

    different = parsed.select("host", "digest", F.array_distinct("parts.digest").alias("parts")).groupBy("host", "digest").agg(F.first("parts").alias("parts"))
    held = stored(different, "page-parts")
    sizes = held.groupBy("host").agg(F.count("*").alias("host_pages"))
    pages_in_all = held.count()
    parts = held.select("host", "digest", F.explode("parts").alias("part"))
    counts = stored(parts.groupBy("host", "part").agg(F.count("*").alias("n")), "page-part-counts")
    frequent = counts.where(F.col("n") >= least_pages).join(counts.groupBy("part").agg(F.sum("n").alias("in_all")), "part").join(sizes, "host")
    elsewhere = (F.col("in_all") - F.col("n")) / (F.lit(pages_in_all + least_pages) - F.col("host_pages"))
    recurring = stored(frequent.where(F.col("n") / F.col("host_pages") >= times * elsewhere).select("host", "part"), "page-templates")  # its size tells Spark how to join
    found = parts.join(recurring, ["host", "part"]).groupBy("host", "digest").agg(F.collect_list("part").alias("template"))
    joined = parsed.join(stored(found, "page-template-parts"), ["host", "digest"], "left")

    gone = joined.withColumn("gone", F.filter("parts", lambda p: F.coalesce(F.array_contains("template", p.digest), F.lit(False))))
    kept = F.filter("texts", lambda text, i: ~F.exists("gone", lambda p: (p.begin <= i) & (i < p.end)))
    text = F.array_join(F.when(F.size(kept) > 0, kept).otherwise(F.col("texts")), "\n\n")
    return gone.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read(spark, base_dir, "pages"))
