"""Main text of web pages: deduce what a host's pages are made from, and keep the rest.

A page's tags cut its text into blocks.  Tokens of a page are the words of its
blocks and the tags around them with their path.  Tokens that occur equally
often on every page of a host form an equivalence class.  A class of several
tokens that a good share of the host's pages show is part of the template; words
that authors chose do not keep such company.  The template's tokens cut a page
into slots, and slots are what a page has of its own.

The words of one block always occur together, so they are one row that counts
for all of them, and a token's occurrences on all pages are one checksum.  That
keeps templates of large hosts small: they are combined before any shuffle.

Tag names and class words say which slots hold the article.  Text inside an
article element is never taken for template.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksight.llm.textbytes import prepare_workers
from tracksight.llm.url_filter import url_host
from tracksight.session import fresh_workspace

# A class belongs to the template if this share of the host's pages show it, and at least so many:
# two pages can also share an article, say with its printed version.
TEMPLATE_SHARE = 0.5
LEAST_PAGES = 3
LEAST_TOKENS = 2
_ANY_TOKEN = -1  # counts the pages themselves

# Quoted values can hold a closing bracket.
_ATTRIBUTES = r"""(?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|textarea|title|svg|iframe)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements that never hold the article.
_ASIDE_TAGS = frozenset("nav footer aside button select dialog menu".split())
# Names made of these words and plain ones mark such a part: "share-buttons" does, "share-price" does not.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice popup promo promotion related replies reply respond share "
    "sharing sidebar social sponsor sponsored sponsors subscribe".split())
_PLAIN_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content footer global group header icons inner items js left "
    "links list main outer page panel post posts primary right secondary section site slot thread top unit widget wrap wrapper".split())
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_MAIN_TAGS = frozenset(("article", "main"))
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()) | _MAIN_TAGS
_VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())


# Start tags that end an open element of these names, looked for up to the element around both.
_ITEM_ENDS = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    **dict.fromkeys(("dd", "dt"), (frozenset(("dd", "dt")), frozenset(("dl",)))),
    **dict.fromkeys(("td", "th"), (frozenset(("td", "th")), frozenset(("tr", "table")))),
    "tr": (frozenset(("tr",)), frozenset(("table",))),
}
_PARAGRAPH = frozenset(("p",))
_NOT_PARAGRAPH = _BLOCK_TAGS - _PARAGRAPH
_TABLE = frozenset(("table",))
_CELL = frozenset(("td", "th", "caption", "table"))
_TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())
_PLAIN, _ASIDE, _MARKED, _MAIN = range(4)


def _names_aside(attributes: str) -> bool:
    """Whether a class, id or role names a part beside the article."""
    for value in _ROLE.findall(attributes):
        for name in value.strip("\"'").split():
            words = {w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()) if w}
            if words & _ASIDE_WORDS and words <= _ASIDE_WORDS | _PLAIN_WORDS:
                return True
    return False


class Block(NamedTuple):
    """Text between tags: whether it is in an article, in how many marked elements, and the tags around it."""

    in_main: bool
    marked: int
    path: str
    text: str


def page_parts(page: str):
    """(name, closing, attributes, text) in page order: a tag has a name, a text has none."""
    at = 0
    for found in _MARKUP.finditer(page):
        if text := page[at: found.start()]:
            yield "", False, "", text
        at = found.end()
        if found[3]:
            yield found[3].lower(), bool(found[2]), found[4], ""
    if text := page[at:]:
        yield "", False, "", text


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of text outside menus, adverts and the like, in page order."""
    blocks: list[Block] = []
    current: list[str] = []
    stack: list[tuple[str, int]] = []
    within = [0, 0, 0, 0]  # open elements of each kind

    def close_block():
        if text := " ".join(html.unescape("".join(current)).split()):
            blocks.append(Block(within[_MAIN] > 0, within[_MARKED], "/".join(name for name, _ in stack), text))
        current.clear()

    def end(names, around):
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in names:
                for _, kind in stack[i:]:
                    within[kind] -= 1
                del stack[i:]
                return
            if stack[i][0] in around:
                return

    for name, closing, attributes, text in page_parts(page):
        if not name:
            if not within[_ASIDE]:
                current.append(text)
            continue
        block = name in _BLOCK_TAGS
        if block:
            close_block()
        elif name == "br":
            current.append(" ")
        if name in ("html", "body"):
            continue
        if closing:
            if stack and stack[-1][0] == name:
                within[stack.pop()[1]] -= 1
            elif name == "p" or not block and name not in _ASIDE_TAGS:
                end((name,), _NOT_PARAGRAPH)
            else:
                end((name,), _TABLE if name in _TABLE_PARTS else _CELL)
            continue
        if block:
            end(_PARAGRAPH, _NOT_PARAGRAPH)
            if name in _ITEM_ENDS:
                end(*_ITEM_ENDS[name])
        if name in _VOID_TAGS:
            continue
        kind = _PLAIN
        if name in _MAIN_TAGS:
            kind = _MAIN
        elif name in _ASIDE_TAGS or name == "header" and not within[_MAIN]:
            close_block()
            kind = _ASIDE
        elif name == "form" or attributes and name not in _HEADINGS and _names_aside(attributes):
            kind = _MARKED
            if not block:
                close_block()
        stack.append((name, kind))
        within[kind] += 1
    close_block()
    return blocks


def content_blocks(page: str) -> list[Block]:
    """The blocks of the page that hold its article.

    An article or main element goes before the text around it.  A class word
    only tells parts of one level apart: if all text, or the longer text in an
    article, lies inside a marked element, that element is the page's layout.
    """
    blocks = page_blocks(page)

    def outermost(in_main: bool) -> tuple[int, list[Block]]:
        own = [b for b in blocks if b.in_main == in_main]
        level = min((b.marked for b in own), default=0)
        return level, [b for b in own if b.marked == level]

    (main_level, main), (level, rest) = outermost(True), outermost(False)
    size = lambda part: sum(len(b.text) for b in part)
    return main if main and (main_level <= level or size(main) > size(rest)) else rest


def _key(token: str) -> int:
    return xxhash.xxh64_intdigest(token.encode(errors="replace")) >> 1


def page_tokens(page: str) -> dict[int, tuple[int, int]]:
    """Occurrences and number of tokens, by key, of the blocks outside an article and of their paths."""
    found: dict[int, tuple[int, int]] = {}
    for block in content_blocks(page):
        if not block.in_main:
            for token, size in ((block.text, len(block.text.split())), (f"<{block.path}>", 1)):
                found[_key(token)] = found.get(_key(token), (0, 0))[0] + 1, size
    return found


def host_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """host and frame: keys of the tokens in those equivalence classes that make up the host's template.

    Pages with the same tokens count once, as copies of an article do not make
    it a template, and pages without any do not count.  A frame has at most the
    tokens of a few pages.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    names = ("token", "times", "size")

    def run(batches):
        for batch in batches:
            tokens = [sorted((key, *counts) for key, counts in page_tokens(page or "").items()) for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [[dict(zip(names, t)) for t in [*page, (_ANY_TOKEN, 1, 0)]] if page else [] for page in tokens],
                pa.list_(pa.struct([(name, pa.int64()) for name in names])))], names=["host", "tokens"])

    shown = (pages.select(url_host(F.col(url_col)).alias("host"), F.col(html_col))
             .mapInArrow(run, "host string, tokens array<struct<token:long,times:long,size:long>>")
             .where(F.size("tokens") > 0).distinct())
    folder = fresh_workspace(spark, "page_tokens")
    # Equal vectors of occurrences have equal checksums, whatever order pages come in.
    (shown.select("host", F.xxhash64("tokens").alias("page"), F.explode("tokens").alias("t")).groupBy("host", "t.token").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "t.times")).alias("vector"), F.max("t.size").alias("size"))
     .where(F.col("pages") >= LEAST_PAGES).write.parquet(folder))
    tokens = spark.read.parquet(folder)
    hosts = tokens.where(F.col("token") == _ANY_TOKEN).select("host", F.col("pages").alias("of"))
    classes = (tokens.where(F.col("token") != _ANY_TOKEN).join(hosts, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("of"))
               .groupBy("host", "vector").agg(F.sum("size").alias("tokens"), F.collect_set("token").alias("part")))
    return classes.where(F.col("tokens") >= LEAST_TOKENS).groupBy("host").agg(F.flatten(F.collect_list("part")).alias("frame"))


def main_text(page: str, frame: frozenset) -> str:
    """What the page has in the slots of its host's template, blocks joined by an empty line."""
    return "\n\n".join(b.text for b in content_blocks(page) if b.in_main or not frame or _key(b.text) not in frame)


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Add the main text of every page; all other columns stay.

    White space inside a block becomes one space and blocks are joined by an
    empty line.  Null, empty and contentless pages give an empty text.  Pages
    without a host share one template.  Repeated rows have equal texts, an empty
    table gives an empty result, and a column named like the new one gives way.  The templates are written to the
    session's workspace first, so Spark knows their size when it decides
    whether to broadcast them.
    """
    spark = pages.sparkSession
    folder = fresh_workspace(spark, "page_templates")
    host_templates(pages, url_col, html_col).write.parquet(folder)
    templates = spark.read.parquet(folder).withColumnRenamed("host", "_host").withColumnRenamed("frame", "_frame")
    fields = [f for f in pages.schema.fields if f.name.lower() != out_col.lower()]
    rows = (pages.select(*[f"`{f.name}`" for f in fields]).withColumn("_host", url_host(F.col(url_col)))
            .join(templates, "_host", "left").select(*[f"`{f.name}`" for f in fields], "_frame"))
    at = [f.name for f in fields].index(html_col)

    def run(batches):
        frames: dict = {}
        for batch in batches:
            texts = []
            for page, frame in zip(batch.column(at).to_pylist(), batch.column(len(fields))):
                key = frame.values.to_numpy().tobytes() if frame.is_valid else b""
                if key not in frames:
                    frames = {key: frozenset(frame.as_py() or ())}
                texts.append(main_text(page or "", frames[key]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             names=[*[f.name for f in fields], out_col])

    return rows.mapInArrow(run, T.StructType([*fields, T.StructField(out_col, T.StringType())]))
