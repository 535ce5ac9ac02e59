"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of their elements.  Each element has the
layouts it takes, which are the elements directly in it, and the blocks of text it
holds.  Text that recurs on many different pages belongs to the site and not to the page,
most clearly so in an element whose layout never changes.  Elements that call themselves
navigation, adverts and the like are left out, unless they hold most of a page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.corpus import BROADCAST_ROWS, read_table
from cobuy.session import materialise

#: Elements that divide a page into branches.
BRANCHES = frozenset("body div article section main nav header footer aside form ul ol dl table figure blockquote "
                     "details dialog menu".split())
#: Elements that end a block of text without being a branch.
BREAKS = frozenset("p br hr h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre address figcaption summary option".split())
#: Elements whose text is never shown as part of the page.
HIDDEN = frozenset("head title script style noscript template svg iframe object button select textarea".split())
#: Tags and words in a class, id or role that mark a branch as not being the main text.
NOISE = frozenset("""nav footer aside form dialog menu
    ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright disclaimer discussion login masthead menubar modal navbar navigation newsletter notice notices notification
    pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split())
#: Tags that are taken at their word however much text they hold.
NEVER_MAIN = frozenset("nav footer".split())
#: Branches that no word in their class, id or role marks.
UNMARKED = frozenset("body article main".split())
MAIN = frozenset("article main".split())
#: Text of less importance (0 to 1) is dropped, once the host has enough different pages.
LEAST_IMPORTANCE = 0.3
#: What the variety of an element's layouts adds to the importance of its text.
LAYOUT_SHARE = 0.2
FEWEST_PAGES = 10
#: The longest blocks of a page tell whether it is a copy of another page.
TELLING_BLOCKS = 3

_NAME = re.compile(r"[a-z]+")
#: Class names such as "no-sidebar" or "has-comments" tell what is beside or in a branch, not what it is.
_BESIDE = re.compile(r"\b(?:no|has|with|without)[-_][\w-]+")


class _Element:
    __slots__ = ("parent", "tag", "path", "marked", "only_marks", "layout", "chars", "main_chars", "in_main")

    def __init__(self, parent: _Element | None, tag: str, marked: bool, only_marks: bool):
        self.parent, self.tag, self.marked, self.only_marks = parent, tag, marked, only_marks
        self.path = f"{parent.path}>{tag}" if parent else tag
        self.in_main = tag in MAIN or parent is not None and parent.in_main
        self.layout: list[str] = []
        self.chars = self.main_chars = 0


class Block(NamedTuple):
    path: str
    text: str
    in_main: bool

    def key(self) -> int:
        return _hash(self.path, self.text)


def _hash(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class _Page(HTMLParser):
    """The elements of a page that are branches, parents first, and the text blocks in them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element(None, "", False, False)]
        self.blocks: list[tuple[_Element, str]] = []
        self._open = [self.elements[0]]
        self._hidden: str | None = None
        self._text: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1], text))
        self._text = []

    def handle_starttag(self, tag, attrs):
        if self._hidden:
            if tag != "body" or self._hidden != "head":
                return
            self._hidden = None  # the head was never closed
        if tag in HIDDEN:
            self._hidden = tag
        elif tag in BRANCHES:
            self._end_block()
            parent = self._open[-1]
            parent.layout.append(tag)
            # A header inside the main text holds its title.
            by_tag = tag in NOISE or tag == "header" and not parent.in_main
            words = set() if tag in UNMARKED else {w for key, value in attrs if key in ("class", "id", "role") and value
                                                   for w in _NAME.findall(_BESIDE.sub(" other ", value.lower()))}
            self._open.append(_Element(parent, tag, by_tag or not NOISE.isdisjoint(words), by_tag or words <= NOISE))
            self.elements.append(self._open[-1])
        elif tag in BREAKS:
            self._end_block()
            self._open[-1].layout.append(tag)

    def handle_startendtag(self, tag, attrs):
        if tag in BREAKS and not self._hidden:
            self._end_block()
            self._open[-1].layout.append(tag)

    def handle_endtag(self, tag):
        if self._hidden:
            if tag == self._hidden:
                self._hidden = None
        elif tag in BREAKS:
            self._end_block()
        elif tag in BRANCHES:
            self._end_block()
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i].tag == tag:
                    del self._open[i:]
                    break

    def handle_data(self, data):
        if not self._hidden:
            self._text.append(data)

    def close(self):
        super().close()
        self._end_block()


def read_page(html: str | None) -> tuple[list[Block], list[tuple[str, str]]]:
    """The text blocks in page order, and (path, layout) of the elements, both without marked branches.

    A branch that holds most of the text outside navigation and footers is not taken as marked.  One that is called
    nothing but an advert or the like still is if another part of the page is marked as the main text: an article may
    be shorter than the advert beside it.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    for element, text in page.blocks:
        element.chars += len(text)
        element.main_chars += len(text) * element.in_main
    for element in reversed(page.elements[1:]):
        if element.tag not in NEVER_MAIN:
            element.parent.chars += element.chars
            element.parent.main_chars += element.main_chars
    root = page.elements[0]
    for element in page.elements[1:]:
        element.marked = element.parent.marked or element.marked and (
            element.tag in NEVER_MAIN or 2 * element.chars <= root.chars or element.only_marks and element.main_chars < root.main_chars)
    return ([Block(e.path, text, e.in_main) for e, text in page.blocks if not e.marked],
            [(e.path, " ".join(e.layout)) for e in page.elements if not e.marked])


def _nodes(html: str | None) -> Iterator[tuple[int, bool, int, int]]:
    """(path, is a layout, layout or text, other text of the page) for the tree, all but the second as hashes.

    The other text is that of the longest blocks besides the one in question.  It is the same for all copies of a page.
    """
    blocks, layouts = read_page(html)
    keys = {block.key(): block for block in blocks}
    longest = sorted(keys, key=lambda k: (-len(keys[k].text), k))[:TELLING_BLOCKS + 1]
    page = _hash(*map(str, longest[:TELLING_BLOCKS]))
    for key, block in keys.items():
        others = page if key not in longest[:TELLING_BLOCKS] else _hash(*(str(k) for k in longest if k != key))
        yield _hash(block.path), False, key, others
    for path, layout in set(layouts):
        yield _hash(path), True, _hash(layout), page


def site_texts(pages: DataFrame) -> DataFrame:
    """For each ``_host`` with such text, the keys of blocks that belong to the site, as ``_site``.

    The importance of a block falls from 1, if it is on one page, to 0, if it is on all pages of the host; the
    variety of layouts of the element around it, their entropy, makes up LAYOUT_SHARE of it.  Copies count as one page.
    """

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(host, *node) for host, html in zip(batch["_host"], batch["_html"]) for node in _nodes(html)]
            yield pd.DataFrame(rows, columns=["_host", "path", "is_layout", "node", "others"])

    counts = (pages.mapInPandas(nodes, "_host string, path long, is_layout boolean, node long, others long").distinct()
              .groupBy("_host", "path", "is_layout", "node").agg(F.count("*").alias("n")))
    layouts = F.when(F.col("is_layout"), F.col("n"))
    total = F.sum(layouts)
    variety = F.when(total > 1, (F.log(total) - F.sum(layouts * F.log("n")) / total) / F.log(total)).otherwise(1.0)
    # Text on one or two pages is never dropped, so it need not be gathered.
    texts = F.collect_list(F.when(~F.col("is_layout") & (F.col("n") > 2), F.struct("node", "n")))
    elements = counts.groupBy("_host", "path").agg(variety.alias("variety"), texts.alias("texts"), total.alias("layouts"),
                                                   F.max("n").alias("most"))
    hosts = elements.groupBy("_host").agg(
        F.greatest(F.max("layouts"), F.max("most")).alias("pages"),
        F.flatten(F.collect_list(F.transform("texts", lambda t: F.struct(t["node"].alias("node"), t["n"].alias("n"), F.col("variety")))))
        .alias("texts"))
    importance = lambda t: ((1 - LAYOUT_SHARE) * (1 - F.log(t["n"]) / F.log("pages")) + LAYOUT_SHARE * t["variety"])
    site = F.transform(F.filter("texts", lambda t: importance(t) < LEAST_IMPORTANCE), lambda t: t["node"])
    return hosts.where(F.col("pages") >= FEWEST_PAGES).select("_host", site.alias("_site")).where(F.size("_site") > 0)


def main_text(html: str | None, site: frozenset[int] = frozenset()) -> str:
    """The text of a page without the blocks whose keys are in ``site``.

    Parts marked as the main text are preferred if they hold most of what is left.
    """
    blocks = [block for block in read_page(html)[0] if not site or block.key() not in site]
    main = [block for block in blocks if block.in_main]
    size = lambda some: sum(len(block.text) for block in some)
    return " ".join(block.text for block in (main if 2 * size(main) > size(blocks) else blocks))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, text and n_chars of each page.

    White space inside a block becomes one space, and blocks are joined by one space.
    A page that is null, empty or has no main text gets an empty text.  Pages without an address
    count as one host.  Repeated rows are all returned.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), F.col(html_col).alias("_html"), host.alias("_host"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, frozenset(() if site is None else site)) for html, site in zip(batch["_html"], batch["_site"])]
            yield pd.DataFrame({"_id": batch["_id"], "_url": batch["_url"], "text": texts, "n_chars": [len(t) for t in texts]})

    site = materialise(site_texts(rows.select("_host", "_html")))
    if (site.agg(F.sum(F.size("_site") + 4)).first()[0] or 0) <= BROADCAST_ROWS:
        site = F.broadcast(site)  # so pages are not shuffled
    id_type = pages.schema[id_col].dataType.simpleString()
    return (rows.join(site, "_host", "left").drop("_host")
            .mapInPandas(extract, f"_id {id_type}, _url string, text string, n_chars long")
            .withColumnsRenamed({"_id": id_col, "_url": url_col}))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, source_dir, "pages"))
