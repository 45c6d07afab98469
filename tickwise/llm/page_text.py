"""Main text of web pages without the template of their site.

Every container element is hashed with all that it holds, and the hashes are
counted over the pages of each host and of each section of it, as sections of a
large site have boxes of their own. Containers that recur on many of these pages
are template and are deleted. What a page marks as no part of the
article, by element, role or class, goes even if its wording is new each time.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.url_filter import host_of, path_of
from tickwise.sources.tables import table_path

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>
                 |<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)
                  (?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*+(?=>)|[^>]*)>""", re.S | re.X)
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s"'][^\s]*)))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe svg".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var img wbr br".split())
CONTAINERS = frozenset("div section ul ol dl table nav header footer aside form menu figure details".split())
# These end an open paragraph and, where they can't be nested in their own kind, each other.
CLOSES = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

# Elements, roles and words in class or id that mark what is no part of an article.
ASIDE = frozenset("nav footer aside form menu dialog button select".split())
ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar".split())
NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies
    consent gdpr notice popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs header footer
    masthead comment comments disqus reply replies share sharing social related newsletter subscribe signup login
    search widget toolbar pagination pager""".split())
# A class with one of these tells how an element is laid out, as in "has-sidebar", not what it is.
LAYOUT = frozenset("has with no without".split())
# Inside an article most words of NAMES may be its subject. These may not, at either end of a class or id.
PLAIN_NAMES = frozenset("comments disqus sidebar".split())
PLAIN_CLASSES = PLAIN_NAMES | frozenset("cookie cookies gdpr advert adverts advertisement newsletter breadcrumbs".split())
# A header of one of these is the title of an article.
TITLED = frozenset("entry post article story content".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Stands for all sections of a host; no section has a slash in its name.
WHOLE_HOST = "/"
# So many pages of a section meet its template in one task.
PAGES_PER_PART = 2_000
# A container with as many characters, and with most of its page's text, is an article.
LONG_TEXT = 100


@dataclass
class Element:
    name: str
    start: int
    block: int
    dropped: bool
    main: bool


@dataclass
class Page:
    """Text blocks in page order, whether each is inside the article, and the containers by hash and range of blocks."""

    blocks: list[str] = field(default_factory=list)
    main: list[bool] = field(default_factory=list)
    containers: list[tuple[int, int, int]] = field(default_factory=list)


def _is_named_aside(name: str, attributes: dict[str, str], in_main: bool) -> bool:
    """Whether class or id mark an element; inside an article only names that can't be its subject do."""
    if name in ("html", "body", "main", "article"):
        return False
    classes = attributes.get("class", "").split()
    ids = [] if name in HEADINGS else attributes.get("id", "").split()
    if in_main:
        return not NAMES.isdisjoint(classes) or any(
            not allowed.isdisjoint((parts[0], parts[-1])) and LAYOUT.isdisjoint(parts)
            for names, allowed in ((classes, PLAIN_CLASSES), (ids, PLAIN_NAMES))
            for parts in (re.split(r"[^a-z]+", x) for x in names))
    words = [set(re.split(r"[^a-z]+", x)) for x in (*classes, *ids)]
    return any(x & NAMES and not x & LAYOUT and not (x & TITLED and x & NAMES == {"header"}) for x in words)


def _is_aside(name: str, source: str, in_main: bool) -> bool:
    if name in ASIDE or (name == "header" and not in_main):
        return True
    if not source or source.isspace():
        return False
    attributes: dict[str, str] = {}
    for key, *values in ATTRIBUTE.findall(source):
        attributes.setdefault(key.lower(), "".join(values).lower())
    return ("hidden" in attributes or attributes.get("aria-hidden", "").strip() == "true"
            or not ROLES.isdisjoint(attributes.get("role", "").split())
            or _is_named_aside(name, attributes, in_main))


def parse_page(source: str) -> Page:
    """Read a page as browsers do: tolerant of elements left open and of stray ends."""
    page, stack, text = Page(), [Element("", 0, 0, False, False)], []
    at = 0

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            page.blocks.append(joined)
            page.main.append(stack[-1].main)

    def leave(depth: int, end: int) -> None:
        while len(stack) > depth:
            if stack[-1].name not in INLINE:
                end_block()
            element = stack.pop()
            if element.name in CONTAINERS and not element.dropped and len(page.blocks) > element.block:
                key = xxhash.xxh64_intdigest(source[element.start:end].encode("utf-8", "replace"))
                page.containers.append((key - (1 << 63), element.block, len(page.blocks)))

    while found := TAG.search(source, at):
        if not stack[-1].dropped:
            text.append(source[at:found.start()])
        at = found.end()
        if not found["name"]:
            continue
        name = found["name"].lower()
        if found["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            # The end of an inline element never closes the block around it.
            if depth and (name not in INLINE or all(e.name in INLINE for e in stack[depth:])):
                leave(depth, at)
            continue
        if name in RAW:
            if not found["attributes"].endswith("/"):
                end = re.compile(f"</{name}\\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            continue
        if name == "br" and not stack[-1].dropped:
            text.append(" ")
        if name in VOID and name != "hr":
            continue
        if name not in INLINE:
            ended = CLOSES.get(name, "").split()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name == "p" or stack[i].name in ended:
                    leave(i, found.start())
                    break
                if stack[i].name in CONTAINERS:
                    break
            end_block()
        if name in VOID:
            continue
        above = stack[-1]
        dropped = above.dropped or _is_aside(name, found["attributes"], above.main)
        stack.append(Element(name, found.start(), len(page.blocks), dropped,
                             above.main or name in ("article", "main")))
    if not stack[-1].dropped:
        text.append(source[at:])
    leave(1, len(source))
    end_block()
    return page


def main_text(page: Page, template: set[int]) -> str:
    """Blocks of the article, or of the whole page if it marks none, without the site's template."""
    gone = {i for key, start, end in page.containers if key in template for i in range(start, end)}
    inside = any(page.main)
    return "\n".join(block for i, block in enumerate(page.blocks) if i not in gone and page.main[i] >= inside)


def section_of(url: Column) -> Column:
    """First folder of an address's path; empty for pages that stand in none."""
    return F.regexp_extract(path_of(url), r"^/+([^/]+)/+[^/]", 1)


def _is_long_text(page: Page, start: int, end: int) -> bool:
    size = sum(map(len, page.blocks[start:end]))
    return size >= LONG_TEXT and 2 * size > sum(map(len, page.blocks))


def site_templates(pages: DataFrame, min_pages: int, min_share: float, min_host_pages: int) -> DataFrame:
    """``host``, ``section`` and ``template``: hashes of the containers that are template there.

    These are on at least ``min_share`` of the pages of the host, and on
    ``min_host_pages``, or on that share of the section's pages, and on
    ``min_pages``. Sections need more pages, since a folder may hold just the
    versions of one article. Pages of the same text count as one, or an article
    with many copies would be template. For the same reason a container does not
    count on pages of which it is the long text: they may be versions of one article.
    """
    def containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, keys, contents = [], [], []
            for i, text in enumerate(batch.column("source").to_pylist()):
                page = parse_page(text or "")
                found = {None} | {key for key, start, end in page.containers if not _is_long_text(page, start, end)}
                content = xxhash.xxh64_intdigest("\n".join(page.blocks).encode("utf-8", "replace")) - (1 << 63)
                at += [i] * len(found)
                keys += found
                contents += [content] * len(found)
            rows = pa.array(at, pa.int64())
            yield pa.record_batch({"host": batch.column("host").take(rows),
                                   "section": batch.column("section").take(rows),
                                   "key": pa.array(keys, pa.int64()), "content": pa.array(contents, pa.int64())})

    group = ["host", "section"]
    least = F.when(F.col("section") == WHOLE_HOST, min_host_pages).otherwise(min_pages)
    # The row without a key counts the pages.
    counts = (pages.select(*group, "source")
              .mapInArrow(containers, "host string, section string, key long, content long")
              .select("host", F.explode(F.array(F.lit(WHOLE_HOST), "section")).alias("section"), "key", "content")
              .distinct().groupBy(*group, "key").count()
              .where(F.col("key").isNull() | (F.col("count") >= least)).checkpoint())
    sizes = counts.where("key is null").select(*group, F.col("count").alias("pages"))
    found = (counts.where("key is not null").join(sizes, group)
             .where(F.col("count") >= min_share * F.col("pages")).select(*group, "key"))
    is_section = F.col("section") != WHOLE_HOST
    shared = sizes.where(is_section).select(*group).join(found.where(~is_section).select("host", "key"), "host")
    return found.where(is_section).union(shared).groupBy(*group).agg(F.collect_set("key").alias("template"))


def extract_text(pages: DataFrame, url: str = "url", source: str = "html", min_pages: int = 10,
                 min_share: float = 0.5, min_host_pages: int = 3) -> DataFrame:
    """Main text of every page: blocks joined by line breaks, white space within a block by single spaces.

    Returns ``row`` (the input row without its source) and ``text``. A null or empty
    page has an empty text. Pages without a host count as one site. Repeated pages
    have the same text each, and count once when templates are found. An empty table
    gives an empty result.
    """
    rest = F.struct(*[c for c in pages.columns if c != source])
    packed = pages.select(rest.alias("row"), host_of(F.col(url)).alias("host"), section_of(F.col(url)).alias("section"),
                          F.col(source).alias("source"))
    group = ["host", "section"]
    parts = packed.groupBy(*group).count().select(
        *group, F.ceil(F.col("count") / PAGES_PER_PART).cast("int").alias("parts")).where("parts > 1").checkpoint()
    last = F.coalesce("parts", F.lit(1)) - 1
    templates = (site_templates(packed, min_pages, min_share, min_host_pages).join(parts, group, "left")
                 .withColumn("part", F.explode(F.sequence(F.lit(0), last))).drop("parts"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(parse_page(text or ""), set(template or ()))
                     for text, template in zip(batch.column("source").to_pylist(),
                                               batch.column("template").to_pylist(), strict=True)]
            yield pa.record_batch({"row": batch.column("row"), "text": pa.array(found, pa.string())})

    dealt = packed.join(parts, group, "left").withColumn("part", F.pmod(F.monotonically_increasing_id(), last + 1).cast("int"))
    return (dealt.join(templates, [*group, "part"], "left").select("row", "source", "template")
            .mapInArrow(extract, f"row {packed.schema['row'].dataType.simpleString()}, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages`` and its length in characters."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return extract_text(pages).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
