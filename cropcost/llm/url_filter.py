"""Judge web pages by rules on their URLs, and their hosts by the company they keep.

Rules decide where they fit. Every other page takes the verdict of its host:
trust flows from hosts whose pages the rules allow along their links, as
personalised PageRank; distrust flows from hosts whose pages they block
backwards, to the hosts that link to them. A host is blocked if more distrust
than ``max_distrust`` of the whole reaches it over links. Hosts that nothing
reaches are allowed.

Everything is a DataFrame operation, and links are counted per pair of hosts
before they are joined, so a host with very many pages or links stays one row.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcost.config import cut_lineage

LINK = r"""(?i)<a\s[^>]{0,2000}?href\s{0,9}=\s{0,9}["']?(?:https?:)?//([^/?#"'\s<>]{1,255})"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allow or block a host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _after_scheme(url: Column) -> Column:
    """What follows the first "://"; null if there is none."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Name and verdict of the longest rule that fits, or null. Meant for policy lists of up to some hundred rules."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.name), r.name))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """How often the pages of one host link to another host."""
    linked = pages.select(
        host_of(F.col(url)).alias("source"), F.explode(F.regexp_extract_all(F.col(html), F.lit(LINK), 1)).alias("target")
    )
    linked = linked.withColumn("target", F.translate("target", UPPER, LOWER))
    return linked.where((F.col("source") != F.col("target")) & (F.col("source") != "")).groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("links")
    )


def spread(links: DataFrame, seeds: DataFrame, damping: float, tolerance: float, max_steps: int) -> DataFrame:
    """Personalised PageRank, for several kinds of flow at a time.

    ``links`` has (kind, source, target, links), ``seeds`` (kind, host, seed),
    whose seeds sum to 1 per kind. The flow goes on beyond ``max_steps`` while it
    reaches new hosts. Returns (kind, host, received): what reaches
    each host over links, without its own seed.
    """
    out = links.groupBy("kind", "source").agg(F.sum("links").alias("out"))
    shares = cut_lineage(
        links.join(out, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("links") / F.col("out")).alias("share"))
    )
    received = seeds.select("kind", "host", F.lit(0.0).alias("received"))
    for number in itertools.count(1):  # ends where it returns
        mass = (1 - damping) * F.coalesce("seed", F.lit(0.0)) + F.coalesce("received", F.lit(0.0))
        scores = received.join(seeds, ["kind", "host"], "full").select("kind", "host", mass.alias("mass"))
        moved = shares.join(scores, ["kind", "host"]).groupBy("kind", F.col("target").alias("host")).agg(
            (damping * F.sum(F.col("mass") * F.col("share"))).alias("next")
        )
        step = cut_lineage(
            moved.join(received, ["kind", "host"], "full").select(
                "kind", "host", F.coalesce("next", F.lit(0.0)).alias("received"),
                F.abs(F.coalesce("next", F.lit(0.0)) - F.coalesce("received", F.lit(0.0))).alias("change"),
                ((F.col("next") > 0) & (F.coalesce("received", F.lit(0.0)) == 0)).alias("new"),
            )
        )
        received = step.drop("change", "new")
        last = step.agg(F.sum("change").alias("change"), F.max("new").alias("new")).first()
        if not last["new"] and (number >= max_steps or (last["change"] or 0.0) < tolerance):
            return received


def host_scores(
    judged: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, max_steps: int = 30
) -> DataFrame:
    """Trust and distrust per host that any flow reaches; ``judged`` has host and verdict (null: no rule) per page."""
    kind = F.when(F.col("verdict") == "allow", "trust").otherwise("distrust")
    seeds = judged.where(F.col("verdict").isNotNull()).groupBy(kind.alias("kind"), "host").agg(F.count(F.lit(1)).alias("pages"))
    totals = seeds.groupBy("kind").agg(F.sum("pages").alias("total"))
    seeds = cut_lineage(seeds.join(totals, "kind").select("kind", "host", (F.col("pages") / F.col("total")).alias("seed")))
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "links").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links")
    )
    received = spread(both, seeds, damping, tolerance, max_steps)

    def part(name: str) -> Column:
        return F.sum(F.when(F.col("kind") == name, F.col("received")).otherwise(0.0)).alias(name)

    return received.groupBy("host").agg(part("trust"), part("distrust"))


def judge_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    max_distrust: float = 0.5,
) -> DataFrame:
    """Per page: host, path, the rule that decides (or null) and the verdict.

    A null URL, or one without "://", has an empty host and path; no rule fits
    it and no link reaches it, so it is allowed.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    judged = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("fit", fitting_rule(rules, F.col("host"), F.col("path"))).select(
        "page_id", "host", "path", F.col("fit")["rule"].alias("rule"), F.col("fit")["verdict"].alias("verdict")
    )
    links = cut_lineage(host_links(pages, url, html))
    if links.isEmpty():
        return judged.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    scores = host_scores(judged, links)
    distrusted = scores.where(F.col("distrust") > max_distrust * (F.col("trust") + F.col("distrust"))).select(
        "host", F.lit("block").alias("by_links")
    )
    verdict = F.coalesce("verdict", "by_links", F.lit("allow")).alias("verdict")
    return judged.join(distrusted, "host", "left").select("page_id", "host", "path", "rule", verdict)
