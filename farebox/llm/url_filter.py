"""Judging web pages by their address and by the company their host keeps.

Rules for hosts and paths decide the pages that they fit.  For all other pages
the links between hosts do: trust starts at hosts with allowed pages and follows
their links, since good hosts rarely link to bad ones; distrust starts at hosts
with blocked pages and goes back along the links, to those that point to them.
Both are personalised PageRank.  A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.staging import staged
from farebox.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A link to another host in an attribute of an HTML tag, with or without quotes and scheme.
LINK = r"""(?i)<a\s[^<>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.endswith(F.col("host"), F.lit("." + self.host))
        return host & F.startswith(F.col("path"), F.lit(self.path))


# Which parts of the web are read: allowed and blocked top-level domains, languages and sections.
RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def with_address(pages: DataFrame) -> DataFrame:
    """pages with host, in lower case (A-Z), and path; both are empty where the url is null or has no ``://``."""
    rest = F.expr("coalesce(substring(url, locate('://', url) + 3), '')")
    rest = F.when(F.contains(F.col("url"), F.lit("://")), rest).otherwise("")
    return pages.withColumn("host", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)).withColumn(
        "path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    )


def ruled(addressed: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add rule, the longest one that fits, and its verdict; both are null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in reversed(ordered):
        name, verdict = F.when(r.fits(), r.name).otherwise(name), F.when(r.fits(), r.verdict).otherwise(verdict)
    return addressed.withColumns({"rule": name, "verdict": verdict})


def host_links(pages: DataFrame) -> DataFrame:
    """a, b and weight: the share of host a's links to other hosts that lead to b."""
    found = pages.where("host != ''").select(F.col("host").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("b"))
    counted = found.select("a", F.translate("b", UPPER, LOWER).alias("b")).where("a != b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("a").agg(F.sum("n").alias("total"))
    return counted.join(totals, "a").select("a", "b", (F.col("n") / F.col("total")).alias("weight"))


def reputation(links: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20) -> DataFrame:
    """host, trust and distrust after ``steps`` steps along the links.

    ``seeds`` has host, trust and distrust: how much of either starts there.
    In each step a host passes on ``damping`` of its trust, in shares of its
    links, and as much of its distrust, in equal shares to the hosts that link
    to it.  What reaches a host without a way onwards stays there.
    """
    back = links.join(links.groupBy("b").agg(F.count(F.lit(1)).alias("n")), "b")
    ways = links.select(F.lit("trust").alias("kind"), F.col("a").alias("host"), F.col("b").alias("to"), "weight")
    ways = staged(ways.union(back.select(F.lit("distrust"), "b", "a", 1 / F.col("n"))), "host-links")
    start = staged(seeds.unpivot(["host"], ["trust", "distrust"], "kind", "score").where("score > 0"), "seeds")
    found = start
    for step in range(0 if ways.isEmpty() else steps):
        moved = found.join(ways, ["kind", "host"]).select(F.col("to").alias("host"), "kind", (F.col("score") * F.col("weight") * damping).alias("score"))
        found = moved.union(start).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        if step % 5 == 4:  # short plans, and little to repeat after a loss
            found = staged(found, "reputation")
    return found.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")])


def judged(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page.

    The longest fitting rule decides.  Without one, the page is blocked if its
    host has gathered more distrust than trust, and allowed otherwise, also if
    nothing is known about the host or the url is null or has none.  Repeated
    rows each get their verdict; a null html has no links.
    """
    addressed = with_address(pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")))
    decided = ruled(addressed.drop("html"), rules)
    counts = [F.count_if(F.col("verdict") == verdict).cast("double").alias(name) for verdict, name in (("allow", "trust"), ("block", "distrust"))]
    seeds = decided.where("rule is not null").groupBy("host").agg(*counts)
    distrusted = staged(reputation(host_links(addressed), seeds).where("distrust > trust").select("host", F.lit("block").alias("by_links")), "distrusted-hosts")
    verdict = F.coalesce("verdict", "by_links", F.lit("allow"))
    return decided.join(distrusted, "host", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages of a data folder."""
    return judged(spark.read.parquet(table_path(data_dir, "pages")))
