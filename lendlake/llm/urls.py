"""Allowing and blocking pages by their URL: given rules first, path templates else.

Paths are generalised to templates host by host. A segment that holds a fair share of
its host's pages at that depth is part of the site's structure and stays; the others
(ids, titles, dates) become wildcards. Templates of one host that differ in fixed
segments only are branches of one node; a branch whose labelled pages are no better or
worse than those of the whole node, by a two-sided test, is merged with it and judged
by the node's labels. A template is rejected if the smoothed share of good pages among
its labelled ones is under one half; one without labels keeps the benefit of the doubt.

Everything is DataFrame expressions. Pages are counted before they are shuffled, and
what is learned about a host is one row, joined to its pages; adaptive execution can
split that join where one host has very many pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.tables import table
from lendlake.session import stored_copy

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Share of a host's pages at a depth, and number of them, that make a segment fixed.
FIXED_SHARE, FIXED_PAGES = 0.05, 3
# Smoothing: so many labelled pages are added, with this share of good ones.
PRIOR_PAGES, PRIOR_GOOD = 2.0, 0.75
# A branch differs from its node beyond this many standard errors.
DIFFERENT = 1.96

# (verdict, host and path)
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty if it is NULL or
    has no `://`. The path ends before a query or fragment."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or NULL. A rule fits its
    host and all subdomains, for paths that start with the rule's."""
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(slash + rule_path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def template(segments: Column, fixed: Column) -> Column:
    """The path with every segment that is not among the host's `fixed` ones, given as
    `depth/segment`, replaced by a wildcard."""
    keep = lambda s, depth: F.when(F.array_contains(fixed, F.concat_ws("/", depth, s)), s).otherwise("*")
    return F.array_join(F.transform(segments, keep), "/")


def learn_hosts(pages: DataFrame) -> DataFrame:
    """What is known of each host, from `pages` (host, segments, good: true, false or
    NULL if not labelled): one row (host, fixed, rejected), where `fixed` lists the
    segments that stay and `rejected` the templates to block."""
    paths = stored_copy(
        pages.groupBy("host", "segments").agg(
            F.count(F.lit(1)).alias("pages"), F.count("good").alias("labelled"), F.count_if("good").alias("good")
        ),
        "url-paths",
    )
    segments = paths.select("host", "pages", F.posexplode("segments").alias("depth", "segment"))
    at_depth = stored_copy(segments.groupBy("host", "depth").agg(F.sum("pages").alias("all_pages")), "url-depths")
    fixed = (
        segments.groupBy("host", "depth", "segment")
        .agg(F.sum("pages").alias("pages"))
        .where(F.col("pages") >= FIXED_PAGES)
        .join(at_depth, ["host", "depth"])
        .where(F.col("pages") >= FIXED_SHARE * F.col("all_pages"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.concat_ws("/", "depth", "segment"))).alias("fixed"))
    )
    fixed = stored_copy(fixed, "url-fixed-segments")
    templates = (
        paths.join(fixed, "host", "left")
        .withColumn("fixed", F.coalesce("fixed", F.array().cast("array<string>")))
        .groupBy("host", template(F.col("segments"), F.col("fixed")).alias("template"), F.size("segments").alias("depth"))
        .agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    )
    node = Window.partitionBy("host", "depth")
    labelled, good = F.sum("labelled").over(node), F.sum("good").over(node)
    share = good / labelled
    error = F.sqrt(share * (1 - share) / F.col("labelled"))
    similar = (F.col("labelled") > 0) & (F.abs(F.col("good") / F.col("labelled") - share) <= DIFFERENT * error)
    purity = lambda good, labelled: (good + PRIOR_PAGES * PRIOR_GOOD) / (labelled + PRIOR_PAGES)
    judged = templates.select(
        "host", "template", F.when(similar, purity(good, labelled)).otherwise(purity(F.col("good"), F.col("labelled"))).alias("purity")
    )
    rejected = judged.where("purity < 0.5").groupBy("host").agg(F.sort_array(F.collect_set("template")).alias("rejected"))
    return fixed.join(rejected, "host", "full")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, good: Column | None = None) -> DataFrame:
    """Judge `pages` (page_id, url) by `rules` and, where none fits, by templates
    learned from labelled pages.

    `good` is a boolean column of `pages` that labels some of them; by default the
    pages that a rule decides are the labelled ones. Returns page_id, host, path, rule
    (NULL if none fits) and verdict, `allow` or `block`. URLs without a host form a
    host of their own. Repeated rows are judged one by one; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), (good if good is not None else F.lit(None)).alias("good"))
    found = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    if good is None:
        found = found.withColumn("good", F.col("found.verdict") == "allow")
    found = found.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != ""))
    hosts = stored_copy(learn_hosts(found.select("host", "segments", "good")), "url-hosts")
    nothing = F.array().cast("array<string>")
    rejected = F.array_contains(
        F.coalesce("rejected", nothing), template(F.col("segments"), F.coalesce("fixed", nothing))
    )
    learned = hosts.withColumnRenamed("host", "of_host")
    return found.join(learned, F.col("host") == F.col("of_host"), "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(rejected, "block").otherwise("allow")).alias("verdict"),
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page with its host, path, fitting rule and verdict."""
    return judge_urls(table(spark, sf_dir, "pages"))
