"""Main text of web pages, without the parts that a site repeats on its pages.

Two passes over the pages. The first hashes the subtree of every element and counts, per host,
the different pages that hold it; copies of one page count once. Subtrees on many pages of a host are
its template; how many grows only with the square root of the host's pages, so that a part of a large
site can have a template of its own.
Each page then gets those of its own subtrees that are template, and the second pass reads
each page again and leaves out the template along with everything that its markup names as a
menu, header, footer, sidebar, notice, advert, form, script or comment. A class or id is a weak
sign, since wrappers carry such words too (``content has-sidebar``): an element that holds an article
or most of the page's text outside links stays, whatever its class and id. So does a form around
such text, since some sites wrap the whole page in one.

Inside an article only elements without paragraphs, headings or lists are taken for template, since
a site may print one paragraph, or one whole article, on many pages.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators.iterate import Stager
from meshwork.operators.skew import grid_join, hot_keys_one_sided

#: Pages that a task matches with one subtree; subtrees on more pages are split.
PAGES_PER_TASK = 2000
#: A subtree is template if it is on this many pages of a host, and on the square root of their number.
TEMPLATE_PAGES = 10
#: Articles hold only teasers if the text beside them is this many times as long.
TEASER_SHARE = 2

#: A comment, tag or declaration. A quotation mark counts only behind "=", as in browsers; one that is never closed doesn't.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>=]++|=\s*+(?>"[^"]*"|'[^']*'|))*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
                   re.S)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "ul", "ol", "dl", "dt", "dd", "table", "tr",
         "figure", "figcaption"}
BLOCKS = PROSE | {"article", "aside", "body", "center", "details", "div", "footer", "form", "header", "hr", "main", "nav",
                  "section", "summary", "address", "fieldset", "html", "head", "tbody", "thead", "tfoot", "caption"}
SPACING = {"br", "td", "th", "img", "option"}
#: An opening tag that ends an open element of the same group, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = {"ul", "ol", "dl", "table", "div", "section", "article", "aside", "nav", "main", "body", "footer", "header"}
ASIDE_TAGS = {"nav", "header", "footer", "aside", "button", "select", "dialog", "menu", "head"} | RAW
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu", "form"}
ASIDE_NAMES = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "discussion", "disqus", "footer", "header", "login", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion", "related", "replies",
    "reply", "responses", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget"}
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*+))?""")


def is_aside(tag: str, attributes: str) -> bool:
    """Whether an element's tag or role says that it is something other than main text, or hidden."""
    if tag in ASIDE_TAGS:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ASIDE_ROLES:
            return True
    return False


def is_named_aside(tag: str, attributes: str) -> bool:
    """Whether an element is a form, or its class or id holds a word for something other than main text."""
    if tag == "form":
        return True
    if not attributes or tag in ("html", "body") or tag in ("article", "main") and "comment" not in attributes:
        return False
    return any(name.lower() in ("class", "id") and not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", value.lower()))
               for name, value in ATTRIBUTE.findall(attributes))


class _Named:
    """An element named as an aside: the next one around it, whether it holds an article, and its text outside links.

    In a form only text in paragraphs, headings and the like counts, since labels are no main text.
    """

    __slots__ = ("outer", "form", "article", "size", "kept")

    def __init__(self, outer: _Named | None, form: bool):
        self.outer, self.form, self.article, self.size, self.kept = outer, form, False, 0, False


class _Element:
    __slots__ = ("tag", "aside", "named", "link", "article", "in_prose", "first", "content", "prose")

    def __init__(self, tag: str, aside: bool, named: _Named | None, link: bool, article: bool, in_prose: bool, first: int):
        self.tag, self.aside, self.named, self.link, self.article, self.first = tag, aside, named, link, article, first
        self.content, self.prose, self.in_prose = [tag], tag in PROSE, in_prose


def read_page(source: str, template: frozenset[int] = frozenset()) -> tuple[str, set[int], int]:
    """Main text of a page, the hashes of its subtrees that could be template, and a hash of all its content.

    Subtrees whose hash is in ``template`` are left out of the text. Markup errors are taken as
    browsers take them: open elements end with their parent, stray end tags are ignored. The time
    grows with the page's length, however deep its elements are nested.
    """
    root = _Element("", False, None, False, False, False, 0)
    stack, subtrees = [root], set()
    # where in the stack each tag is open, and where containers are
    depths: defaultdict[str, list[int]] = defaultdict(list)
    containers = [0]
    asides: list[_Named] = []
    blocks: list[tuple[bool, list[tuple[_Element, str]]]] = []
    line: list[tuple[_Element, str]] = []

    def end_block() -> None:
        if any(not text.isspace() for _, text in line):
            blocks.append((stack[-1].article, line.copy()))
        line.clear()

    def close() -> None:
        element = stack[-1]
        if element.tag in BLOCKS:
            end_block()
        stack.pop()
        depths[element.tag].pop()
        if containers[-1] == len(stack):
            containers.pop()
        key = _content_hash(element)
        stack[-1].content.append(str(key))
        stack[-1].prose |= element.prose
        own = element.tag in ("article", "main", "body", "html") or element.article and element.prose
        if len(element.content) > 1 and element.tag in BLOCKS and not own:
            subtrees.add(key)
            if key in template:
                del blocks[element.first:]

    at = 0
    while at < len(source):
        token = TOKEN.search(source, at)
        text = source[at:token.start() if token else len(source)]
        if text and not stack[-1].aside:
            line.append((stack[-1], text))
        if text.strip():
            stack[-1].content.append(" ".join(text.split()))
        if not token:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            # the end of <b> or <a> doesn't end a container opened inside it
            if depths[tag] and (tag in BLOCKS or tag in ENDS or depths[tag][-1] > containers[-1]):
                depth = depths[tag][-1]
                while len(stack) > depth:
                    close()
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in SPACING and not stack[-1].aside:
            line.append((stack[-1], " "))
        ended = [depths[t][-1] for t in (*ENDS.get(tag, ()), *(("p",) if tag in BLOCKS else ())) if depths[t]]
        if ended and max(ended) > containers[-1]:
            depth = max(ended)
            while len(stack) > depth:
                close()
        if tag in BLOCKS:
            end_block()
        if tag not in VOID and not token[3].endswith("/"):
            parent = stack[-1]
            aside, named = parent.aside or is_aside(tag, token[3]), parent.named
            if not aside and is_named_aside(tag, token[3]):
                named = _Named(named, tag == "form")
                asides.append(named)
            elif not aside and tag in ("article", "main") and named:
                named.article = True
            depths[tag].append(len(stack))
            if tag in CONTAINERS:
                containers.append(len(stack))
            stack.append(_Element(tag, aside, named, parent.link or tag == "a", parent.article or tag in ("article", "main"),
                                  parent.in_prose or tag in PROSE, len(blocks)))
    while len(stack) > 1:
        close()
    end_block()
    _weigh(asides, [piece for _, pieces in blocks for piece in pieces])
    texts = [(article, " ".join(html.unescape("".join(text for e, text in pieces if not e.named or e.named.kept)).split()))
             for article, pieces in blocks]
    in_articles = [text for article, text in texts if article and text]
    # a page may tell its story outside the elements marked as articles, which then hold teasers
    beside = sum(_letters(text) for article, pieces in blocks if not article for e, text in pieces if not e.named and not e.link)
    if not in_articles or beside > TEASER_SHARE * sum(map(_letters, in_articles)):
        in_articles = [text for _, text in texts if text]
    return "\n\n".join(in_articles), subtrees, _content_hash(root)


def _content_hash(element: _Element) -> int:
    return xxhash.xxh64_intdigest("\0".join(element.content)) - (1 << 63)


def _letters(text: str) -> int:
    return len("".join(text.split()))


def _weigh(asides: list[_Named], pieces: list[tuple[_Element, str]]) -> None:
    """Decides which elements named as asides stay: those with an article or most of the text outside links."""
    if not asides:
        return
    total = 0
    for element, text in pieces:
        if not element.link:
            size = _letters(text)
            total += size
            if element.named and (not element.named.form or element.in_prose):
                element.named.size += size
    # outer elements come before those inside them
    for aside in reversed(asides):
        if aside.outer:
            aside.outer.size += aside.size
            aside.outer.article |= aside.article
    for aside in asides:
        aside.kept = (aside.article or 2 * aside.size > total) and (not aside.outer or aside.outer.kept)


def main_texts(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Main text of every page ``(page_id, url, html)``: ``page_id, url, text, n_chars``.

    Blocks are joined by an empty line, white space within one is a single space. The text is
    that of the page's articles or, if it has none, of the whole page. A null or empty page has
    an empty text. Pages without a host in their URL have no template; repeated rows are read
    like others. Other columns are ignored.
    """
    # a URL may hold anything, so its host is cut out by pattern
    host = F.nullif(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    # equal rows share a key, and with it their subtrees
    rows = rows.withColumn("page", F.xxhash64("page_id", "url", "html"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [read_page(page.as_py() or "")[1:] for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([content for _, content in found], pa.int64()),
                 pa.array([sorted(subtrees) for subtrees, _ in found], pa.list_(pa.int64()))], ["host", "page", "content", "subtrees"])

    read = Stager(pages.sparkSession, "page-text").stage(
        rows.filter("host IS NOT NULL").select("host", "page", "html").mapInArrow(
            hashed, "host string, page long, content long, subtrees array<long>"),
        "subtrees", pinned=True)

    def held_by(rows: DataFrame) -> DataFrame:
        # one number stands for a host's subtree, which keeps the rows of the join short
        return rows.select("host", "page", F.explode("subtrees").alias("subtree")).withColumn("key", F.xxhash64("host", "subtree"))

    held, different = held_by(read), read.dropDuplicates(["host", "content"])
    known = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= template_pages)
    repeated = held_by(different).groupBy("key", "host").agg(F.count(F.lit(1)).alias("found")).filter(F.col("found") >= template_pages)
    templates = Stager(pages.sparkSession, "page-text").stage(
        repeated.join(known, "host").filter(F.col("found") >= F.sqrt("pages")).select("key", "found"), "templates", pinned=True)
    matched = grid_join(held.select("key", "page", "subtree"), templates.select("key"), "key",
                        hot_keys_one_sided(templates, "key", "found", PAGES_PER_TASK), left_spread=["page"], right_spread=["key"])
    own = matched.groupBy("page").agg(F.collect_set("subtree").alias("template"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [read_page(page.as_py() or "", frozenset(template.as_py() or ()))[0]
                     for page, template in zip(batch.column("html"), batch.column("template"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = dict(rows.dtypes)["page_id"]
    return rows.join(own, "page", "left").select("page_id", "url", "html", "template").mapInArrow(
        extracted, f"page_id {kind}, url string, text string, n_chars long")


def corpus_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return main_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
