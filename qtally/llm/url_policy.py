"""Allow or block web pages by host and path rules, and carry block decisions over to
the other addresses of the same page."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qtally.llm.components import connected_components


class Rule(NamedTuple):
    """Holds for a host and its subdomains where the path starts with `path`."""
    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark, hash or the end, in lower
    case; empty for null and for text without ://."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """Names the page behind a url: scheme and fragment do not matter. Null without a host."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(host(url) != "", F.concat(F.lit("://"), host(url), rest))


def _decide(url_host: Column, url_path: Column, rules: Sequence[Rule], value) -> Column:
    """`value` of the longest rule that fits; of two equally long ones the one that allows."""
    chosen = F.lit(None)
    for r in sorted(rules, key=lambda r: (len(str(r)), r.allow)):
        fits = ((url_host == r.host) | url_host.endswith(f".{r.host}")) & url_path.startswith(r.path)
        chosen = F.when(fits, F.lit(value(r))).otherwise(chosen)
    return chosen


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) for every canonical link and every redirect in the pages' html,
    relative targets resolved against the page's url."""
    tag = F.explode(F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0)))
    canonical = F.col("tag").rlike(r"""(?is)^<link\s(?:.*\s)?rel\s*=\s*["']?canonical\b""")
    redirect = F.col("tag").rlike(r"""(?is)^<meta\s(?:.*\s)?http-equiv\s*=\s*["']?refresh\b""")
    target = F.when(canonical, F.regexp_extract("tag", r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)""", 1)).when(
        redirect, F.regexp_extract("tag", r"""(?i)[\s;"']url\s*=\s*["']?([^"'\s>]+)""", 1))
    target, base = F.replace(target, F.lit("&amp;"), F.lit("&")), F.concat(F.lit("://"), host(F.col("url")))
    folder = F.coalesce(F.nullif(F.regexp_extract(path(F.col("url")), r"(?s)^.*/", 0), F.lit("")), F.lit("/"))
    return (
        pages.where(F.col("html").rlike("(?i)canonical|http-equiv")).select("url", tag.alias("tag"))
        .select("url", target.alias("target")).where("target != ''")
        .select("url", F.when(F.col("target").contains("://"), F.col("target"))
                .when(F.col("target").startswith("//"), F.concat(F.lit(":"), "target"))
                .when(F.col("target").startswith("/"), F.concat(base, "target"))
                .otherwise(F.concat(base, folder, "target")).alias("target"))
    )


def judge_pages(pages: DataFrame, rules: Sequence[Rule], links: DataFrame) -> DataFrame:
    """The pages (page_id, url) with host, path, the rule that decides and the verdict.

    Urls that `links` (url, target) connects over any number of redirects or canonical
    links are aliases of one page. A url that some rule fits gets that rule's verdict.
    Any other is blocked if one of its aliases is blocked by a rule and none is allowed
    by one, and allowed otherwise. `rules` is a policy kept by hand: it becomes one
    expression. A null url has no host, no aliases and is allowed; repeated pages are
    judged each."""
    aliases = connected_components(
        links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b")), "a", "b")
    allowed = _decide(host(F.col("node")), path(F.col("node")), rules, lambda r: r.allow)
    blocked = (
        aliases.withColumn("allowed", allowed).groupBy("component")
        .agg(F.coalesce(F.bool_and("allowed"), F.lit(True)).alias("all"), F.coalesce(F.bool_or("allowed"), F.lit(False)).alias("any"))
        .where("not all and not any").join(aliases, "component").select(F.col("node").alias("address"), F.lit("block").alias("inherited"))
    )
    judged = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), address(F.col("url")).alias("address"))
    own = lambda value: _decide(F.col("host"), F.col("path"), rules, value).cast("string")
    return judged.join(blocked, "address", "left").select(
        "page_id", "host", "path", own(str).alias("rule"),
        F.coalesce(own(lambda r: "allow" if r.allow else "block"), "inherited", F.lit("allow")).alias("verdict"))
