"""Which web pages to keep, by rules for hosts and by the company hosts keep.

Rules decide the pages they fit.  The others follow their host's standing in
the link graph: trust spreads from hosts with allowed pages along their
links, distrust spreads from hosts with blocked pages against the links, to
those that point at them.  Both are personalised PageRank over host edges,
run as Spark joins and sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.common import stage, staging

DAMPING = 0.85
# A host is blocked if distrust exceeds trust by more than this share of its pages.
THRESHOLD = 0.5
_ROUNDS, _STEPS = 6, 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Decides the urls of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_part(url: Column, part: int) -> Column:
    """The host (1, A-Z lower-cased) or path (2) of a url; empty for NULL or without ``://``."""
    found = F.coalesce(F.regexp_extract(url, _URL, part), F.lit(""))
    return F.translate(found, _UPPER, _LOWER) if part == 1 else found


def by_rule(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, and the ``rule`` and ``ruled`` verdict of the longest fitting rule."""
    rule = ruled = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(str(r)), len(r.host))):
        rule, ruled = F.when(r.fits(), F.lit(str(r))).otherwise(rule), F.when(r.fits(), r.verdict).otherwise(ruled)
    return (pages.select("page_id", url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"))
            .withColumn("rule", rule).withColumn("ruled", ruled))


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and the number of ``links``."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    return (pages.select(url_part(F.col("url"), 1).alias("source"), targets.alias("target"))
            .withColumn("target", F.translate("target", _UPPER, _LOWER))
            .where("source <> target AND source <> ''")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def host_standing(judged: DataFrame, edges: DataFrame, put, damping: float = DAMPING) -> DataFrame:
    """Per ``host`` its ``pages`` and the ``trust`` and ``distrust`` that reach it, counted in pages.

    ``judged`` has one row per page with ``host`` and ``ruled``.  A host
    without links of its own keeps what it receives.  ``put`` writes a table
    and reads it back.
    """
    hosts = put(judged.groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("ruled") == "allow").alias("allowed"),
        F.count_if(F.col("ruled") == "block").alias("blocked")), "hosts")
    edges = put(edges, "host-edges")
    seeds = hosts.select("host", F.inline(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("allowed").cast("double").alias("mass")),
        F.struct(F.lit("distrust").alias("kind"), F.col("blocked").cast("double").alias("mass"))))).where("mass > 0")
    moves = edges.select("links", F.inline(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to")),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to")))))
    totals = moves.groupBy("kind", "host").agg(F.sum("links").alias("total"))
    moves = put(moves.join(totals, ["kind", "host"]).select(
        "kind", "host", "to", (F.col("links") / F.col("total")).alias("share")), "host-moves")
    standing = seeds
    if not edges.isEmpty():
        for _ in range(_ROUNDS):
            for _ in range(_STEPS):
                moved = standing.join(moves, ["kind", "host"], "left").select(
                    F.coalesce("to", "host").alias("host"), "kind",
                    (F.lit(damping) * F.col("mass") * F.coalesce("share", F.lit(1.0))).alias("mass"))
                fresh = seeds.withColumn("mass", F.lit(1 - damping) * F.col("mass"))
                standing = moved.unionByName(fresh).groupBy("host", "kind").agg(F.sum("mass").alias("mass"))
            standing = put(standing, "standing")
    reached = standing.groupBy("host").agg(*[
        F.sum(F.when(F.col("kind") == k, F.col("mass")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")])
    return hosts.join(reached, "host", "left").select(
        "host", "pages", F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def judge(pages: DataFrame, rules=RULES, threshold: float = THRESHOLD) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  A page no rule fits is
    blocked if its host's distrust exceeds its trust by more than
    ``threshold`` of the host's pages, else allowed; so is a page without a
    host.  NULL html has no links.
    """
    judged = by_rule(pages, rules)
    with staging(pages.sparkSession) as put:
        standing = host_standing(judged, host_edges(pages), put)
        blocked = (standing.where(F.col("distrust") - F.col("trust") > threshold * F.col("pages"))
                   .select("host", F.lit("block").alias("by_host")))
        verdict = F.coalesce("ruled", "by_host", F.lit("allow"))
        verdicts, _ = stage(judged.join(blocked, "host", "left").select(
            "page_id", "host", "path", "rule", verdict.alias("verdict")), "page-verdicts")
    return verdicts
