"""Main text of web pages, found with the style tree of their site.

The element trees of all pages of a host are merged: elements with the same chain of tags and classes are one node. A
node matters if its pages differ there, in presentation (how many blocks it holds) and in content (what they say): both
are measured as entropies over the host's pages. Menus, banners and notices look and read the same on page after page,
so their nodes score low, and their branches are removed from each page.

What HTML itself says about an element comes first: <nav>, <footer> or class="ad" are left out, as their texts often
differ from page to page like an article's. A class name or id only counts as a whole, so that "related-work" is no list of
related pages, and where it can't mean the layout of the whole page: not on an <article> or <main> or for those inside, nor
on what holds most of a page without them. Of an <article> or <main> no branch is removed, only single paragraphs that
nearly every page of the host repeats. Its headings, lists and tables stay, as pages of one kind share their words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.common import broadcast_if_small, read, small_batches
from accessgap.session import cut_lineage

# Elements that hold no text of the page, those of them that may hold blocks, those that start a block, and those without an end tag.
SILENT = frozenset("script style template noscript head iframe object svg canvas select textarea button annotation annotation-xml".split())
HOLD_BLOCKS = frozenset("template noscript iframe object svg annotation-xml".split())
BLOCKS = frozenset("""html body p div h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th section
    article main header footer nav aside form fieldset figure figcaption blockquote pre address details summary dialog hr menu""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BY_THE_WAY = frozenset("nav footer aside form menu dialog".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Class names and ids that mark adverts, also within a sentence, and those of menus, notices and comments.
ADVERTS = frozenset("ad ads advert adverts advertisement advertisements sponsor sponsored promo promotion".split())
MARKS = ADVERTS | frozenset("""nav navbar navigation menu breadcrumb
    breadcrumbs sidebar footer cookie cookies consent gdpr notice popup modal overlay newsletter subscribe signup share sharing
    social comment comments disqus related recommended pagination""".split())
# Words that may stand beside them in a name without giving it another meaning, as in "ad-box" or "comments-section".
SHAPES = frozenset("""area banner bar block bottom box buttons container content form inner left links list module outer panel
    posts right section site slot top widget wrap wrapper""".split())
# A text that a whole site repeats is a notice if it stands in one of these, not in a heading, list or table.
NOTICES = ["p", "div", "section", "blockquote"]
# What closes an open <p>, and elements that end when the next of their kind starts.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NAME_PARTS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
SPACE = re.compile(r"\s+")
THRESHOLD = 0.3
# With fewer different pages a host's tree says little, and only what HTML declares counts.
LEAST_PAGES = 4
# A text on this part of a host's pages belongs to the site, wherever it is.
EVERYWHERE = 0.9


def marked(attrs: dict[str, str | None], marks: frozenset[str]) -> bool:
    """Whether a class name or id of the element consists of `marks`, apart from words for its shape."""
    if "class" not in attrs and "id" not in attrs:
        return False
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        words = {word.lower() for word in NAME_PARTS.findall(name)}
        if words & marks and words <= marks | SHAPES:
            return True
    return False


def hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in (attrs.get("style") or "").replace(" ", "")


class PageBlocks(HTMLParser):
    """Collects a page's blocks of text as (path, declared importance or None, text)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, path, declared importance, and the numbers of the elements around that only their names mark.
        self.open: list[tuple[str, str, float | None, tuple[int, ...]]] = []
        self.blocks: list[tuple[str, float | None, str]] = []
        self.marks: list[tuple[int, ...]] = []
        self.marked = 0
        self.text: list[str] = []
        self.silent: list[str] = []
        # Elements within a sentence from the one on that is an advert or hidden.
        self.skipped: list[str] = []

    def end_block(self) -> None:
        self.skipped.clear()
        text = SPACE.sub(" ", "".join(self.text)).strip()
        self.text.clear()
        if text:
            _, path, declared, marks = self.open[-1] if self.open else ("", "", None, ())
            self.blocks.append((path, declared, text))
            self.marks.append(marks)

    def declared(self, tag: str, attrs: dict[str, str | None]) -> tuple[float | None, tuple[int, ...]]:
        """What the element says about itself, or else what its parent does, and the marked elements it is in."""
        above, marks = self.open[-1][2:] if self.open else (None, ())
        if above == 0 or hidden(attrs) or tag in BY_THE_WAY or attrs.get("role") in ROLES or (tag == "header" and above != 1):
            return 0.0, marks
        # An article within an article is a comment or a teaser, and its names and those around it count.
        if tag == "main" or (tag == "article" and all(x[0] != "article" for x in self.open)):
            return 1.0, ()
        # The id of a heading is where links to its section lead.
        if tag not in HEADINGS and tag not in ("html", "body") and marked(attrs, MARKS):
            self.marked += 1
            marks = (*marks, self.marked)
        return above, marks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT:
            self.silent.append(tag)
        elif tag == "br":
            self.text.append(" ")
        elif tag in BLOCKS and HOLD_BLOCKS.isdisjoint(self.silent):
            self.silent.clear()  # a head or button that was never closed
            self.end_block()
            while self.open and (self.open[-1][0] == "p" or self.open[-1][0] in SIBLINGS.get(tag, ())):
                self.open.pop()
            if tag not in VOID:
                own = dict(attrs)
                label = ".".join([tag, *sorted((own.get("class") or "").split())])
                path = f"{self.open[-1][1]}>{label}" if self.open else label
                self.open.append((tag, path, *self.declared(tag, own)))
        elif (self.skipped or attrs) and tag not in BLOCKS and tag not in VOID:
            own = {} if self.skipped else dict(attrs)
            if self.skipped or marked(own, ADVERTS) or hidden(own):
                self.skipped.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.silent:
            del self.silent[self.silent.index(tag):]
        elif tag in self.skipped:
            del self.skipped[len(self.skipped) - 1 - self.skipped[::-1].index(tag):]
        elif tag in BLOCKS and HOLD_BLOCKS.isdisjoint(self.silent):
            self.end_block()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent and not self.skipped:
            self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, float | None, str]]:
    """The blocks of a page. If it declares an article or main part, what is outside of it is declared unimportant."""
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = list(zip(parser.blocks, parser.marks))
    if any(declared == 1 and not marks for (_, declared, _), marks in blocks):
        return [(path, 0.0 if marks else declared or 0.0, text) for (path, declared, text), marks in blocks]
    held = Counter()
    for (_, declared, text), marks in blocks:
        if declared != 0:
            held.update(dict.fromkeys((0, *marks), len(text)))
    return [(path, 0.0 if any(2 * held[m] <= held[0] for m in marks) else declared, text) for (path, declared, text), marks in blocks]


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (id, url, html) to id, url and the blocks that are not declared unimportant."""
    kind = pa.list_(pa.struct([("path", pa.string()), ("declared", pa.float64()), ("text", pa.string())]))
    for batch in batches:
        found = [[{"path": p, "declared": d, "text": t} for p, d, t in page_blocks(h.as_py()) if d != 0] for h in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(found, kind)], names=["id", "url", "blocks"])


def style_tree(pages: DataFrame) -> DataFrame:
    """(site, path, importance) of each node of each site, from rows of (row, site, blocks).

    Pages with the same blocks count once. Content scores 1 less the mean of log(pages with a text) / log(pages);
    presentation is the entropy of the number of blocks per page. The more numbers of blocks, the more it counts.
    """
    pages = pages.groupBy("site", F.xxhash64("blocks").alias("page")).agg(F.first("blocks").alias("blocks"))
    # A node holds the blocks of its own path and of the paths below.
    nodes = pages.select("site", "page", F.explode("blocks").alias("b")).select(
        "site", "page", F.xxhash64("b.text").alias("text"), F.split("b.path", ">").alias("labels"))
    nodes = nodes.select("site", "page", "text", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("labels")), lambda i: F.concat_ws(">", F.slice("labels", 1, i)))).alias("path"))
    texts = nodes.groupBy("site", "path", "text", "page").agg(F.count("*").alias("n")).groupBy("site", "path", "text").agg(
        F.sum("n").alias("n"), F.count("*").alias("k"))
    content = texts.groupBy("site", "path").agg((F.sum(F.col("n") * F.log("k")) / F.sum("n")).alias("repeated"))
    styles = nodes.groupBy("site", "path", "page").agg(F.count("*").alias("size")).groupBy("site", "path", "size").agg(F.count("*").alias("k"))
    styles = styles.groupBy("site", "path").agg(F.sum("k").alias("m"), F.count("*").alias("styles"), F.sum(F.col("k") * F.log("k")).alias("klogk"))
    both = content.join(styles, ["site", "path"]).where(F.col("m") >= LEAST_PAGES)
    said = 1 - F.col("repeated") / F.log("m")
    looks = (F.log("m") - F.col("klogk") / F.col("m")) / F.log("m")
    by_content = F.pow(F.lit(0.9), F.col("styles"))
    return both.select("site", "path", ((1 - by_content) * looks + by_content * said).alias("importance"))


def site_texts(pages: DataFrame) -> DataFrame:
    """(site, everywhere): hashes of the texts that nearly all pages of a site have, from rows of (site, blocks).

    Pages with the same blocks count once.
    """
    hashes = F.array_distinct(F.transform("blocks.text", lambda t: F.xxhash64(t)))
    pages = pages.where(F.size("blocks") > 0).select("site", hashes.alias("texts"), F.xxhash64("blocks.text").alias("page"))
    sites = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("m")).where(F.col("m") >= LEAST_PAGES)
    texts = pages.select("site", "page", F.explode("texts").alias("text")).distinct().groupBy("site", "text").agg(F.count("*").alias("k"))
    texts = texts.where(F.col("k") >= LEAST_PAGES * EVERYWHERE).join(broadcast_if_small(sites), "site")
    return texts.where(F.col("k") >= F.col("m") * EVERYWHERE).groupBy("site").agg(F.collect_set("text").alias("everywhere"))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text): the text of each page that is left without its unimportant branches.

    White space within a block is one space, and blocks are joined by line ends in the order of the page. Null or empty
    html gives an empty text; a page without a url belongs to a site of its own kind. Repeated rows repeat.
    """
    small_batches(pages.sparkSession, 500)
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    parsed = rows.mapInArrow(parse, f"id {types['id']}, url {types['url']}, blocks array<struct<path: string, declared: double, text: string>>")
    site = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)", 1)), F.lit(""))
    parsed = cut_lineage(parsed.withColumn("site", site), "page-blocks")
    # What is in an article is no part of the tree, as no branch of it is removed.
    undeclared = parsed.select("site", F.filter("blocks", lambda b: b["declared"].isNull()).alias("blocks")).where(F.size("blocks") > 0)
    low = style_tree(undeclared).where(F.col("importance") < THRESHOLD).groupBy("site").agg(F.collect_set("path").alias("low"))
    low = cut_lineage(low.join(site_texts(parsed), "site", "full"), "low-branches")
    low = broadcast_if_small(low.withColumnRenamed("site", "_site"), 10_000)

    def stays(block):
        removed = F.exists(F.coalesce("low", F.array().cast("array<string>")),
                           lambda p: (block["path"] == p) | block["path"].startswith(F.concat(p, F.lit(">"))))
        repeated = F.array_contains(F.coalesce("everywhere", F.array().cast("array<bigint>")), F.xxhash64(block["text"]))
        label = F.substring_index(F.substring_index(block["path"], ">", -1), ".", 1)
        repeated &= block["declared"].isNull() | (label.isin(NOTICES) & ~block["path"].rlike(r">(li|dd|td|th)[.>]"))
        return ~repeated & (block["declared"].isNotNull() | ~removed)

    kept = parsed.join(low, F.col("site") == F.col("_site"), "left").withColumn("blocks", F.filter("blocks", stays))
    return kept.select(F.col("id").alias(key), F.col("url").alias(url), F.array_join("blocks.text", "\n").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length."""
    return main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
