"""URL filtering by rules, and by trust and distrust that spread over links between hosts.

Pages that a rule fits are decided by it. The hosts of allowed pages are trusted seeds and those of blocked pages are
distrusted seeds. Trust follows links (a trusted host vouches for what it links to); distrust runs against them (a host
that links to blocked hosts is suspect). Pages without a rule are neutral and spread along links as well. All three are
personalised PageRanks; a host is blocked where distrust is more than a set share of its score.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Struct of rule and verdict of the longest rule that fits, else null. A rule covers its host's subdomains."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (src, dst) with their number, from the absolute links in ``html``."""
    links = pages.select(url_host(F.col("url")).alias("src"),
                         F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link"))
    target = url_host(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), F.col("link")))
                      .otherwise(F.col("link")))
    return (links.select("src", target.alias("dst")).filter("src != '' AND dst != '' AND src != dst")
            .groupBy("src", "dst").agg(F.count("*").alias("n")))


def spread(seeds: DataFrame, links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank of each kind: ``seeds`` (kind, host, seed), ``links`` (kind, src, dst, weight).

    Rounds end when the scores move by less than ``tolerance`` of their total. Each round moves at most ``damping`` times
    as much as the one before, so that they do end. Each is checkpointed: lost executors cost one round.
    """
    seeds = seeds.select("kind", "host", (F.col("seed") * (1 - damping)).alias("score")).checkpoint()
    scores = seeds
    while True:
        flow = (links.join(scores.withColumnRenamed("host", "src"), ["kind", "src"])
                .select("kind", F.col("dst").alias("host"), (F.col("score") * F.col("weight") * damping).alias("score")))
        new = seeds.unionByName(flow).groupBy("kind", "host").agg(F.sum("score").alias("score")).checkpoint()
        moved = (new.unionByName(scores.withColumn("score", -F.col("score")))
                 .groupBy("kind", "host").agg(F.abs(F.sum("score")).alias("moved")).agg(F.sum("moved")).first()[0])
        total = new.agg(F.sum("score")).first()[0]
        scores = new
        if (moved or 0.0) <= tolerance * (total or 0.0):
            return scores


def host_verdicts(judged: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
                  threshold: float = 0.5) -> DataFrame:
    """Blocked hosts: those whose distrust is more than ``threshold`` of all their score.

    ``judged`` has a row per page with host and the verdict of its rule, if any. A host's seeds are its numbers of
    allowed, blocked and neutral pages, so one blocked page doesn't condemn a large host.
    """
    kind = (F.when(F.col("verdict") == "allow", F.lit("trust")).when(F.col("verdict") == "block", F.lit("distrust"))
            .otherwise(F.lit("neutral")))
    seeds = (judged.filter("host != ''").groupBy(kind.alias("kind"), "host")
             .agg(F.count("*").cast("double").alias("seed")))
    forward = links.withColumn("kind", F.explode(F.array(F.lit("trust"), F.lit("neutral"))))
    ways = forward.select("kind", "src", "dst", "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "n"))
    out = ways.groupBy("kind", "src").agg(F.sum("n").alias("out"))
    weighted = ways.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("n") / F.col("out")).alias("weight"))
    scores = spread(seeds, weighted.checkpoint(), damping, tolerance)
    share = (F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0.0)) / F.sum("score"))
    return scores.groupBy("host").agg(share.alias("distrust")).filter(F.col("distrust") > threshold)


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], **options) -> DataFrame:
    """Judge every page: page_id, host, path, rule (null where none fits), verdict and the host's distrust.

    ``pages`` needs page_id, url and html; other columns are ignored. A null url, or one without ``://``, has an empty
    host and path, takes part in no link and is allowed. Null or empty html has no links. Repeated rows are judged
    each; an empty table gives no rows.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parsed = parsed.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    judged = parsed.select("page_id", "host", "path", "found.rule", "found.verdict")
    blocked = host_verdicts(judged, host_links(pages), **options)
    by_host = F.when(F.col("distrust").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return (judged.join(blocked, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"), "distrust"))
