"""URL filtering by explicit rules and, where none fits, by a tree of path templates.

Explicit rules name a host (with its subdomains) and the start of a path; the longest fitting
one decides, and its verdict also labels the page, unless the caller labels it. For all other
pages each host's paths are generalised to templates, one segment at a time from the host down:
a segment that few pages share becomes a wildcard, and so does a labelled branch whose share of
blocked pages is statistically no different from that of its siblings, so that they are judged
together. A template's share of blocked pages is smoothed towards that of the template above it.
One without labels is thus judged by the nearest one above that has some, and a host without
labels is allowed; the labels of one host say nothing about another.

The tree is built by grouped counts and grows as deep as pages share templates; what follows in a
path belongs to its last template. Null urls and urls without `://` have an empty host and path
and share one template. Repeated pages count, and are judged, as often as they occur. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A branch with fewer pages than this is no fixed part of a path.
SUPPORT = 3
#: Standard errors from which on a branch differs from its siblings.
DIFFERENCE = 2.0
#: Labelled pages that the wider template's share counts for when a share is smoothed.
SMOOTHING = 4.0


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a url; both empty without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(whole, pattern, 1), UPPER, LOWER), F.regexp_extract(whole, pattern, 2)


def matching_rule(rules: Sequence[Rule] = RULES) -> Column:
    """The longest fitting rule of (host, path) as a struct (name, verdict), or null."""

    def fits(rule: Rule) -> Column:
        own = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        return own & F.col("path").startswith(rule.path)

    longest = sorted(rules, key=lambda r: (-len(r.name), r.name))
    found = (F.when(fits(r), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in longest)
    return F.coalesce(*found) if longest else F.lit(None).cast("struct<name: string, verdict: string>")


def _smoothed(bad: Column, labelled: Column, wider: Column) -> Column:
    return (bad + SMOOTHING * wider) / (labelled + SMOOTHING)


def _grow(pages: DataFrame, level: int) -> DataFrame:
    """Extend the templates of `growing` pages by their next segment, literal or wildcard."""
    parent = ["host", "template"]
    pages = pages.withColumn("segment", F.when(F.col("growing"), F.get("segments", F.lit(level))))
    branches = pages.where("segment is not null").groupBy(*parent, "purity", "segment")
    branches = branches.agg(F.count("*").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"), F.count("blocked").alias("labelled"))
    sums = {c: F.sum(c).alias(f"all_{c}") for c in ("n", "bad", "labelled")}
    together = branches.groupBy(*parent).agg(*sums.values())
    common = branches.where(F.col("n") >= SUPPORT).join(together, parent)
    others = _smoothed(F.col("all_bad") - F.col("bad"), F.col("all_labelled") - F.col("labelled"), F.col("purity"))
    error = F.sqrt(others * (1 - others) / F.col("labelled"))
    differs = F.abs(F.col("bad") / F.col("labelled") - others) > DIFFERENCE * error
    common = common.withColumn("fixed", (F.col("labelled") == 0) | differs).where("fixed").checkpoint()
    own = common.select(*parent, "segment", "fixed", F.col("n").alias("own_n"), _smoothed(F.col("bad"), F.col("labelled"), F.col("purity")).alias("own"))
    # What isn't fixed is one branch, with the counts that the fixed ones leave.
    taken = common.groupBy(*parent).agg(*(F.sum(c).alias(c) for c in sums))
    rest = {c: F.col(f"all_{c}") - F.coalesce(c, F.lit(0)) for c in sums}
    merged = together.join(taken, parent, "left").select(*parent, rest["n"].alias("rest_n"), rest["bad"].alias("rest_bad"), rest["labelled"].alias("rest_labelled"))
    grown = pages.join(own, [*parent, "segment"], "left").join(merged, parent, "left")
    moves, fixed = F.col("segment").isNotNull(), F.col("fixed").isNotNull()
    part = F.when(fixed, F.col("segment")).when(moves, F.lit("*"))
    wild = _smoothed(F.col("rest_bad"), F.col("rest_labelled"), F.col("purity"))
    return grown.select(
        *("page_id", "host", "path", "rule", "blocked", "segments"),
        F.concat_ws("/", "template", part).alias("template"),
        F.when(fixed, F.col("own")).when(moves, wild).otherwise(F.col("purity")).alias("purity"),
        (moves & (F.when(fixed, F.col("own_n")).otherwise(F.col("rest_n")) >= SUPPORT)).alias("growing"),
    )


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES, blocked: Column | None = None) -> DataFrame:
    """page_id, host, path, rule, template, purity (smoothed share of blocked) and verdict.

    `blocked` labels pages, true or false; where it is null, the page's rule does.
    """
    host, path = split_url(F.col("url"))
    label = F.lit(None).cast("boolean") if blocked is None else blocked
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), label.alias("label"))
    rows = rows.withColumn("rule", matching_rule(rules)).select(
        *("page_id", "host", "path", "rule"),
        F.coalesce("label", F.col("rule.verdict") == "block").cast("int").alias("blocked"),
        F.array_remove(F.split("path", "/"), "").alias("segments"),
        F.lit("").alias("template"),
    )
    hosts = rows.groupBy("host").agg(F.coalesce(F.avg("blocked"), F.lit(0.0)).alias("purity"))
    # Each level reads the one above several times, so its rows are stored.
    rows, level = rows.join(hosts, "host").withColumn("growing", F.lit(True)).checkpoint(), 0
    while not rows.where(F.col("growing") & (F.size("segments") > level)).isEmpty():
        rows, level = _grow(rows, level).checkpoint(), level + 1
    verdict = F.coalesce("rule.verdict", F.when(F.col("purity") > 0.5, "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", F.col("rule.name").alias("rule"), "template", "purity", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and why."""
    return judge_pages(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"))
