"""URL filter that follows redirects and canonical links.

Rules block or allow hosts and path prefixes. A blocked page often lives on under other
addresses, which redirect to it or name it as canonical. Addresses tied by such links are one
class, and an address without a rule of its own is blocked if its class holds a blocked address.
An allowed address in the class takes precedence and keeps it open.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.components import connected_components
from lakeloom.session import checkpointed


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null if none fits."""
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        on_host = F.concat(F.lit("."), host).endswith("." + r.host) & path.startswith(r.path)
        fit = F.when(on_host, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(fit)
    return fit


def _without_dots(path: Column) -> Column:
    """A path from the root with its ``.`` and ``..`` segments carried out."""
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")

    def walk(so_far: Column, part: Column) -> Column:
        up = F.slice(so_far, 1, F.greatest(F.size(so_far) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", so_far).otherwise(F.concat(so_far, F.array(part)))

    return F.array_join(F.aggregate(parts, F.array().cast("array<string>"), walk), "/")


def resolved(link: Column, page: Column) -> Column:
    """The full address of a ``link`` found on ``page``; one with a scheme of its own stays as it is."""
    site = F.regexp_extract(page, r"^([^/?#]*://[^/?#]*)", 1)
    path = url_path(page)
    folder = F.coalesce(F.nullif(F.regexp_extract(path, r"^(?s:.*)/", 0), F.lit("")), F.lit("/"))
    full = (
        F.when(link.startswith("//"), F.concat(F.regexp_extract(page, r"^([^/?#]*:)//", 1), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("?"), F.concat(site, path, link))
        .when(link.startswith("#"), F.concat(F.regexp_extract(page, r"^[^#]*", 0), link))
        .otherwise(F.concat(site, folder, link))
    )
    start = F.regexp_extract(full, r"^([^/?#]*://[^/?#]*)", 1)
    rest = F.regexp_extract(full, r"^[^?#]*((?s:.*))$", 1)
    return F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link).otherwise(F.concat(start, _without_dots(url_path(full)), rest))


def canonical_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Links from each page to the address that its HTML names as canonical or refreshes to.

    Relative links are resolved against the page's own address.
    """
    html = F.col(html_column)
    tag = F.regexp_extract(html, r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract(html, r"(?i)<meta\b[^>]*\bhttp-equiv=[\"']?refresh\b[^>]*?\burl=([^\"'>\s]+)", 1)
    to = F.explode(F.array(F.regexp_extract(tag, r"(?i)\bhref=[\"']?([^\"'>\s]+)", 1), refresh))
    links = pages.select(F.col(url_column).alias("url"), to.alias("to")).where("to <> ''")
    return links.select("url", resolved(F.col("to"), F.col("url")).alias("to")).where("to like '%://%'")


def judge_urls(
    pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...], id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """Verdict for every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``via_link``.

    ``links`` has two columns, an address and the one it redirects to or names as canonical;
    addresses that are no page count too. A rule of its own decides a page (``rule`` names it).
    Otherwise the page is blocked, with ``via_link`` true, if a rule blocks an address of its
    class and none allows one; else it is allowed. Null addresses link nothing and are allowed.
    Repeated pages are all judged; other columns are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    edges = links.toDF("url", "to").dropna()
    # Addresses are compared as 64-bit hashes: the rounds move numbers instead of long texts.
    members = checkpointed(
        edges.select(F.xxhash64("url").alias("a"), F.xxhash64("to").alias("b"), F.array("url", "to").alias("urls"))
    )
    classes = connected_components(members.select("a", "b"))
    ends = members.select(F.explode("urls").alias("url")).withColumn("node", F.xxhash64("url"))
    ruled = ends.withColumn("verdict", rule_of(host, path, rules)["verdict"]).where("verdict is not null").select("node", "verdict").distinct()
    ruled = ruled.join(classes, "node", "left").select(F.coalesce("component", "node").alias("component"), "verdict")
    blocked = ruled.groupBy("component").agg(F.bool_and(F.col("verdict") == "block").alias("blocked")).where("blocked")
    # The smallest node of a class isn't among the nodes, so it stands for itself.
    nodes = classes.unionByName(blocked.select(F.col("component").alias("node"), "component"))
    aliases = nodes.join(blocked, "component").select(F.col("node").alias("alias")).distinct()
    judged = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"))
    judged = judged.withColumn("own", rule_of(host, path, rules)).join(aliases, F.xxhash64("url") == F.col("alias"), "left")
    via = F.col("own").isNull() & F.col("alias").isNotNull() & F.col("url").isNotNull()
    return judged.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(via, "block").otherwise("allow")).alias("verdict"),
        via.alias("via_link"),
    )
