"""Main text of web pages, with the templates of their sites removed.

Every element's subtree is hashed and the hashes are counted per host: what stands on many
pages of a host is part of its template and is deleted from them.  Boilerplate that markup
itself names (menus, footers, adverts, forms and so on) goes on every page, however rare.
Nothing inside an ``article`` element is taken for a template, because authors repeat
passages too.  Where a page has an ``article`` or ``main`` element, its text is the page's text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from stationkit.session import written
from stationkit.sources.readings import read_table

MAIN = {"article", "main"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never part of an article.
BOILERPLATE = set(
    "head title script style noscript template nav footer aside button select textarea label legend dialog menu iframe object svg canvas audio video".split()
)
#: Elements that a ``head`` can hold; any other ends it, as its end tag may be left out.
IN_HEAD = set("title base link meta style script noscript template".split())
#: A form is left out unless it holds this share of the page's text, as one around a whole page does.
WHOLE_PAGE = 0.75
#: Elements that don't end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
ROLES = set("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
#: Names in class or id that mark boilerplate.
MARKS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu nav navbar navigation newsletter notice notices popup promo promotion related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Names that mark boilerplate except within an article, where they hold its title.
HEADER_MARKS = {"header"}
#: Words that make compounds with those names, such as "site-footer"; "with-sidebar" tells of something else.
COMPOUND = set("area bar block box button buttons container form icons items links list main media page posts reader readers section site slot top unit user visitor wrapper".split())
#: An opening tag ends open elements of these kinds: up to the named parents.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
SPACE = re.compile(r"\s+")


BLOCK_PARENTS = {"article", "main", "div", "section", "body", "td", "li", "blockquote"}


def marks_boilerplate(names: str, marks: set[str] = MARKS) -> bool:
    """Whether a class or id attribute has a name, or a compound of known words, that marks boilerplate."""
    for name in names.lower().split():
        parts = set(re.split(r"[-_]+", name))
        if not parts.isdisjoint(marks) and parts <= marks | COMPOUND:
            return True
    return False


class PageReader(HTMLParser):
    """Collects blocks of text and hashes of subtrees in one pass, without keeping the tree.

    Class and id names are only hints.  So articles in elements that they mark are read as
    well, and the longest belongs to the page's text if it is longer than all that is not marked.

    The places of open elements are kept by tag, so no tag is looked for among all open elements.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool, bool, int, list[bytes], bool, int, int]] = []  # tag, skipped, in main, first block, parts, marked, marked article, form
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of open elements in the stack, by tag
        self.skipped = self.in_main = self.has_main = self.marked = False
        self.open_articles = 0
        self.last_main = -1  # first block of the last article or main element that ended
        self.article = 0  # number of the marked article that is open
        self.articles: list[tuple[int, list[str]]] = []  # the block it stands before, its texts
        self.form = self.forms = 0  # number of the form that is open, and of forms so far
        self.blocks: list[tuple[bool, int, str]] = []  # in main, form, text
        self.words: list[str] = []
        self.hashes: set[int] = set()
        self.spans: list[tuple[int, int, int]] = []  # hash of a subtree with text, its first block, the block after it

    def end_block(self) -> None:
        if self.words:
            text = SPACE.sub(" ", "".join(self.words)).strip()
            if text and self.article:
                self.articles[self.article - 1][1].append(text)
            elif text:
                self.blocks.append((self.in_main, self.form, text))
            self.words = []

    def last_open(self, tags: set[str]) -> int:
        """The place of the innermost open element of these kinds, or -1."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=-1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag not in INLINE:
            self.end_block()
            shut, parents = CLOSES.get(tag, ({"p"}, BLOCK_PARENTS))
            at = self.last_open(shut)
            if at > self.last_open(parents):
                self.end_elements(at)
        if self.stack and self.stack[-1][0] == "head" and tag not in IN_HEAD:
            self.end_elements(len(self.stack) - 1)
        if tag in VOID:
            return
        named = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden")}
        drop = tag in BOILERPLATE or named.get("role") in ROLES or "hidden" in named
        drop = drop or tag == "header" and not (self.in_main or self.article)
        marks = MARKS if self.in_main or self.article else MARKS | HEADER_MARKS
        marked = tag not in ("html", "body", "main") and any(marks_boilerplate(named.get(k, ""), marks) for k in ("class", "id"))
        self.places[tag].append(len(self.stack))
        self.stack.append((tag, self.skipped, self.in_main, len(self.blocks), [tag.encode()], self.marked, self.article, self.form))
        if tag == "form" and not self.form:
            self.form = self.forms = self.forms + 1
        self.open_articles += tag == "article"
        self.skipped = self.skipped or drop
        self.marked = self.marked or marked
        if tag in MAIN and not self.skipped:
            self.form = 0
            if tag == "main":
                self.marked, self.article = False, 0
            if not self.marked:
                self.in_main = self.in_main or not self.article
                self.has_main = self.has_main or not self.article
            elif not self.article:
                self.articles.append((len(self.blocks), []))
                self.marked, self.article = False, len(self.articles)

    def handle_endtag(self, tag: str) -> None:
        # A stray end tag doesn't end the article around it.
        if self.places[tag] and (tag not in INLINE | {"p"} or self.places[tag][-1] > self.last_open(MAIN)):
            self.end_elements(self.places[tag][-1])

    def end_elements(self, depth: int) -> None:
        """End the open elements down to ``depth``."""
        while len(self.stack) > depth:
            if self.stack[-1][0] not in INLINE:
                self.end_block()
            tag, self.skipped, self.in_main, first, parts, self.marked, self.article, self.form = self.stack.pop()
            self.places[tag].pop()
            mark = xxhash.xxh64_intdigest(b"\x00".join(parts)) - (1 << 63)
            if self.stack:
                self.stack[-1][4].append(mark.to_bytes(8, "little", signed=True))
            inside = self.open_articles > 0
            self.open_articles -= tag == "article"
            if tag in MAIN:
                self.last_main = first if first < len(self.blocks) else self.last_main
            elif not inside and tag not in INLINE and first > self.last_main:
                self.hashes.add(mark)
                if first < len(self.blocks):
                    self.spans.append((mark, first, len(self.blocks)))

    def handle_data(self, data: str) -> None:
        if self.stack:
            self.stack[-1][4].append(SPACE.sub(" ", data).strip().encode("utf-8", "replace"))
        if not (self.skipped or self.marked):
            self.words.append(data)

    def read(self, html: str) -> "PageReader":
        self.feed(html)
        super().close()
        self.end_elements(0)
        self.end_block()
        at, longest = max(self.articles, key=lambda article: sum(map(len, article[1])), default=(0, []))
        if sum(map(len, longest)) > sum(len(text) for main, _, text in self.blocks if main or not self.has_main):
            self.blocks[at:at] = [(True, 0, text) for text in longest]
            n = len(longest)
            self.spans = [(mark, a + n * (a >= at), b + n * (b > at)) for mark, a, b in self.spans if not a < at < b]
            self.has_main = True
        return self

    def possible(self) -> list[str | None]:
        """The text of every block, None where it can't be the page's text."""
        blocks = [(form, text) if main or not self.has_main else (form, None) for main, form, text in self.blocks]
        size = Counter()
        for form, text in blocks:
            size[form] += len(text or "")
        least = WHOLE_PAGE * size.total()
        return [text if not form or size[form] >= least else None for form, text in blocks]

    def choice(self) -> tuple[list[str], list[tuple[int, int, int]]]:
        """The blocks that can be the page's text, and the subtrees that hold some of them."""
        blocks, at = [], [0]
        for text in self.possible():
            if text is not None:
                blocks.append(text)
            at.append(len(blocks))
        return blocks, [(mark, at[a], at[b]) for mark, a, b in self.spans if at[a] < at[b]]

    def text(self) -> str:
        return "\n\n".join(text for text in self.possible() if text is not None)


READ = (
    StructType()
    .add("text", StringType())
    .add("blocks", ArrayType(StringType()))
    .add("subtrees", ArrayType(LongType()))
    .add("span_subtrees", ArrayType(LongType()))
    .add("span_starts", ArrayType(IntegerType()))
    .add("span_ends", ArrayType(IntegerType()))
)


@F.pandas_udf(READ)
def read_page(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """What one pass over a page finds: its text if no template can be in it, else the blocks to choose from."""
    for htmls in batches:
        found = []
        for html in htmls:
            page = PageReader().read(html or "")
            text, (blocks, spans) = None, page.choice()
            if not spans:
                text, blocks = page.text(), []
            found.append((text, blocks, sorted(page.hashes), *([span[n] for span in spans] for n in range(3))))
        yield pd.DataFrame(found, columns=READ.names)


@F.pandas_udf(StringType())
def without_templates(
    blocks: pd.Series, subtrees: pd.Series, starts: pd.Series, ends: pd.Series, templates: pd.Series
) -> pd.Series:
    """The blocks outside all template subtrees, as one text."""
    texts = []
    for page, marks, firsts, lasts, drop in zip(blocks, subtrees, starts, ends, templates):
        drop = set() if drop is None else set(drop)
        # Subtrees nest, so the widest one from a block on covers the others that start there.
        until: dict[int, int] = {}
        for mark, first, last in zip(marks, firsts, lasts):
            if mark in drop:
                until[first] = max(last, until.get(first, 0))
        kept, end = [], 0
        for n, text in enumerate(page):
            end = max(end, until.get(n, 0))
            if n >= end:
                kept.append(text)
        texts.append("\n\n".join(kept))
    return pd.Series(texts, dtype=object)


def site_templates(read: DataFrame, min_pages: int = 5) -> DataFrame:
    """Templates to delete from pages whose text can hold some: ``host``, ``page_key`` and ``templates``.

    A subtree is a template of a host if it stands on at least ``min_pages`` different pages,
    whatever the size of the host.  Exact copies of a page count once.
    """
    once = read.filter("has_html").groupBy("host", "page_key")
    pages = once.agg(F.any_value("subtrees").alias("subtrees"), F.any_value(F.col("text").isNull()).alias("unsure"))
    each = pages.select("host", "page_key", "unsure", F.explode("subtrees").alias("subtree"))
    often = each.groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= min_pages).drop("pages")
    found = each.filter("unsure").join(often, ["host", "subtree"])
    return found.groupBy("host", "page_key").agg(F.collect_list("subtree").alias("templates"))


def main_texts(spark: SparkSession, pages: DataFrame, **options) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks come in page order with an empty line between them; white space within a block is one
    space.  NULL html and pages without text give an empty text.  Pages without a host in their
    URL are counted together as one site.

    Each page is parsed once, where it is read.  Only the blocks of pages with text outside
    articles move, to meet the templates of their site.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\s*\w+://([^/?#]*)", 1)), F.lit(""))
    page_key = F.unhex(F.md5(F.col("html").cast("binary")))
    rows = pages.select(
        "page_id", "url", host.alias("host"), page_key.alias("page_key"), F.col("html").isNotNull().alias("has_html"), read_page("html").alias("read")
    )
    read = written(spark, rows.select("page_id", "url", "host", "page_key", "has_html", "read.*"), "pages-read")
    unsure = read.filter("text is null").join(site_templates(read, **options), ["host", "page_key"], "left")
    chosen = without_templates("blocks", "span_subtrees", "span_starts", "span_ends", "templates")
    sure = read.filter("text is not null").select("page_id", "url", "text")
    found = sure.unionByName(unsure.select("page_id", "url", chosen.alias("text")))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return main_texts(spark, read_table(spark, data_dir, "pages"))
