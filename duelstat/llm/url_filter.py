"""Allow or block pages by URL rules, and carry block decisions over to their aliases."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.llm.components import connected_components
from duelstat.llm.text import ascii_lower


@dataclass(frozen=True)
class UrlRule:
    """Applies to a host, all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """The host in lower case; empty without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def query_of(url: Column) -> Column:
    """The query with its question mark; empty if there is none or it holds nothing."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*(\?[^#]+)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses under which a site serves the same page.

    Drops the scheme, a leading ``www.`` or ``m.`` before a name with a dot, the fragment, a
    trailing slash and an ``.html`` ending. The query stays, as it may choose the page. Null without a host.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.(?=[^.]+\.[^.])", "")
    path = F.regexp_replace(path_of(url), r"(/|\.html?)$", "")
    return F.when(host != "", F.concat(host, path, query_of(url)))


def _without_dots(path: Column) -> Column:
    """A path that starts with a slash, with its ``.`` and ``..`` steps taken."""
    steps = F.slice(F.split(path, "/"), 2, F.lit(1 << 30))
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
    kept = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", up(done)).when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    last = F.when(path.rlike(r"/\.\.?$"), F.lit("/")).otherwise(F.lit(""))
    return F.concat(F.lit("/"), F.array_join(kept, "/"), F.when(F.size(kept) > 0, last).otherwise(F.lit("")))


def resolve_url(target: Column, page: Column) -> Column:
    """The absolute address that a link on a page leads to, without fragment; null if it leads to no host."""
    scheme, host = F.regexp_extract(page, r"(?s)^(.*?)://", 1), host_of(page)
    plain = F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    query = F.when((plain == "") & (query_of(target) == ""), query_of(page)).otherwise(query_of(target))
    folder = F.regexp_extract(path_of(page), r"(?s)^(.*/)", 1)
    path = (
        F.when(plain == "", path_of(page))
        .when(plain.startswith("/"), _without_dots(plain))
        .otherwise(_without_dots(F.concat(F.when(folder == "", F.lit("/")).otherwise(folder), plain)))
    )
    return (
        F.when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), target)
        .when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*:") | (host == ""), F.lit(None))
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .otherwise(F.concat(scheme, F.lit("://"), host, path, query))
    )


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges between addresses of the same page.

    Takes all canonical links and redirects of a page. Relative targets are
    resolved against the page's own address.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    links = F.regexp_extract_all(body, F.lit(r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""), F.lit(1))
    moves = F.regexp_extract_all(
        body, F.lit(r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\bcontent=["'][^"'>]*?url=\s*([^"'\s>]+)"""), F.lit(1)
    )
    return (
        pages.select(F.col(url).alias("page"), F.explode(F.concat(links, moves)).alias("target"))
        .select(canonical_url(F.col("page")).alias("address"), canonical_url(resolve_url(F.col("target"), F.col("page"))).alias("target"))
        .where("address is not null and target is not null and address != target")
    )


def filter_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...],
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    redirects: DataFrame | None = None,
) -> DataFrame:
    """Judge every page by the longest rule that fits it, else by its aliases.

    Pages with the same canonical address, or joined by redirects and canonical
    links, form one component. A page that no rule fits is blocked if a rule
    blocks a page of its component and none allows one: an explicit allow wins.
    All other pages are allowed. ``redirects`` may add links known from crawling,
    as ``address`` and ``target`` URLs.

    Decisions are combined per address before they are joined to pages, so a host
    or page that holds a third of all rows is no hot spot. Returns the key,
    ``host``, ``path``, ``rule`` and ``verdict`` for each input row. A null URL or
    one without ``://`` has no host, no alias and no rule.
    """
    host, path = F.col("host"), F.col("path")
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    fits = [(path.startswith(r.path)) & ((host == r.host) | host.endswith("." + r.host)) for r in ordered]
    judged = pages.select(
        key, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), canonical_url(F.col(url)).alias("address")
    ).withColumns(
        {
            "rule": F.coalesce(*[F.when(fit, F.lit(r.name)) for r, fit in zip(ordered, fits)], F.lit(None).cast("string")),
            "ruled": F.coalesce(*[F.when(fit, F.lit(r.verdict)) for r, fit in zip(ordered, fits)], F.lit(None).cast("string")),
        }
    )

    links = alias_links(pages, url, html)
    if redirects is not None:
        extra = redirects.select(canonical_url(F.col("address")).alias("address"), canonical_url(F.col("target")).alias("target"))
        links = links.union(extra)
    members = connected_components(links, "address", "target").toDF("address", "component")

    ruled = judged.where("ruled is not null and address is not null").groupBy("address").agg(
        F.bool_or(F.col("ruled") == "allow").alias("allowed"), F.bool_or(F.col("ruled") == "block").alias("blocked")
    )
    component = F.coalesce("component", "address")
    decided = (
        ruled.join(members, "address", "left")
        .groupBy(component.alias("component"))
        .agg((F.bool_or("blocked") & ~F.bool_or("allowed")).alias("block"))
        .where("block")
    )
    # Back from components to addresses: the smallest address of a component isn't among its members.
    reached = decided.join(members, "component").select("address").union(decided.select("component")).distinct()
    spread = reached.withColumn("spread", F.lit("block"))
    return judged.join(spread, "address", "left").select(
        key, "host", "path", "rule", F.coalesce("ruled", "spread", F.lit("allow")).alias("verdict")
    )


def rules_from_text(text: str) -> tuple[UrlRule, ...]:
    """Rules from lines such as ``block example.org/news/``; blank lines are skipped."""
    parts = [line.split(None, 1) for line in text.splitlines() if line.strip()]
    return tuple(UrlRule(verdict, *_halves(where.strip())) for verdict, where in parts)


def _halves(where: str) -> tuple[str, str]:
    host, slash, path = where.partition("/")
    return host.lower(), slash + path
