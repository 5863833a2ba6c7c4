"""URL filters: host and path rules, carried over to aliases of a page.

A rule fits its host, all its subdomains and the paths that start with its
path; the longest fitting rule decides.  Pages that no rule fits follow their
aliases: redirects and canonical links connect URLs that serve one page, and
the rules of any URL of such a group count for all of it.  An explicit allow
in the group goes before a block; a page without either is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksight.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A link element that names the canonical URL, and a page that forwards at once, attributes in either order.
_CANONICAL = (r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""")
_REFRESH = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*?url\s*=\s*["']?([^"'\s>]+)""")


class Rule(NamedTuple):
    """``path`` starts with a slash; ``verdict`` is allow or block."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Between the first :// and the next slash, question mark, hash or the end; A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From the host's end up to the question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _deciding_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Name and verdict of the longest fitting rule, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """What two spellings of one URL share: scheme and fragment left out."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^#?]*(\?[^#]*)", 1), F.lit(""))
    return F.concat(url_host(url), url_path(url), query)


def _characters(text: Column) -> Column:
    """Text with its numbered and its five basic named character references replaced."""
    pieces = F.split(text, r"&#(?=[0-9]{1,7};|[xX][0-9a-fA-F]{1,6};)")

    def replaced(piece: Column) -> Column:
        number = F.regexp_extract(piece, r"^([xX]?[0-9a-fA-F]+);", 1)
        code = F.when(F.lower(number).startswith("x"), F.conv(F.substring(number, 2, 6), 16, 10)).otherwise(number).cast("int")
        known = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        character = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return F.when(known, F.concat(character, F.regexp_replace(piece, "^[^;]*;", ""))).otherwise(F.concat(F.lit("&#"), piece))

    out = F.when(text.contains("&#"), F.concat(
        pieces[0], F.array_join(F.transform(F.slice(pieces, 2, F.size(pieces)), replaced), ""))).otherwise(text)
    for name, character in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("apos", "'"), ("amp", "&")):
        out = F.replace(out, F.lit(f"&{name};"), F.lit(character))
    return out


def _without_dots(path: Column) -> Column:
    """A path with its . and .. steps taken."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    taken = F.aggregate(F.slice(steps, 2, F.size(steps)), F.slice(steps, 1, 1), lambda done, step: (
        F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step)))))
    return F.when(path.contains("/."), F.array_join(taken, "/")).otherwise(path)


def page_aliases(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Pairs (from_url, to_url) that the pages state: canonical links and immediate forwards.

    Relative links are resolved against the page's URL.
    """
    html, url = F.col(html_col), F.col(url_col)
    target = F.explode(F.array(F.regexp_extract(html, _CANONICAL, 1), F.regexp_extract(html, _REFRESH, 1)))
    small = F.lower(html)
    links = (pages.where(small.contains("canonical") | small.contains("refresh"))
             .select(url.alias("from_url"), target.alias("link")).where("link != ''")
             .select("from_url", _characters(F.col("link")).alias("link")))
    link, root, path = F.col("link"), F.regexp_extract("from_url", r"(?s)^(.*?://[^/?#]*)", 1), url_path(F.col("from_url"))
    folder = F.concat(F.regexp_extract(path, r"(?s)^(.*)/", 1), F.lit("/"))
    absolute = (F.when(link.rlike("^[a-zA-Z][a-zA-Z0-9+.-]*:"), F.when(link.contains("://"), link))
                .when(link.startswith("//"), F.concat(F.lit("http:"), link))
                .when(root == "", F.lit(None))
                .when(link.startswith("/"), F.concat(root, link))
                .when(link.startswith("?"), F.concat(root, path, link))
                .when(~link.startswith("#"), F.concat(root, folder, link)))
    found = links.select("from_url", absolute.alias("to_url")).where("to_url is not null")
    to = F.col("to_url")
    return found.select("from_url", F.concat(
        F.regexp_extract(to, r"(?s)^(.*?://[^/?#]*)", 1), _without_dots(url_path(to)),
        F.regexp_extract(to, r"(?s)^[^?#]*(.*)$", 1)).alias("to_url"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], aliases: DataFrame, url_col: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row; other columns stay.

    ``aliases`` has from_url and to_url: redirects, canonical links or both.
    A null URL, or one without ://, has an empty host and path, fits no rule
    and is allowed, whatever links to it.  Existing columns of the four names give way.  Rules are
    an argument of the query plan, so this suits lists of up to some hundred.
    """
    # An address without a host names no page, so it connects none.
    hosted = (url_host(F.col("from_url")) != "") & (url_host(F.col("to_url")) != "")
    edges = aliases.where(hosted).select(
        _address(F.col("from_url")).alias("a"), _address(F.col("to_url")).alias("b"))
    groups = connected_components(edges)
    host = F.regexp_extract("node", r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract("node", r"(?s)^[^/?#]*([^?#]*)", 1)
    own = groups.withColumn("_ruled", _deciding_rule(host, path, rules)["verdict"])
    shared = own.groupBy("component").agg(F.min("_ruled").alias("_shared"))  # allow sorts before block
    carried = own.join(shared.where("_shared is not null"), "component").select(F.col("node").alias("_address"), "_shared")

    url = F.col(url_col)
    judged = (pages.drop("host", "path", "rule", "verdict")
              .withColumn("host", url_host(url)).withColumn("path", url_path(url))
              .withColumn("_rule", _deciding_rule(F.col("host"), F.col("path"), rules))
              .withColumn("_address", _address(url)))
    return (judged.join(carried, "_address", "left")
            .withColumn("rule", F.col("_rule.name"))
            .withColumn("verdict", F.coalesce("_rule.verdict", "_shared", F.lit("allow")))
            .drop("_rule", "_address", "_shared"))
