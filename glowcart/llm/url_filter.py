"""Verdicts on web addresses from rules and from the path templates of each host.

Rules decide the addresses they cover. Their verdicts also label those addresses, and a tree of path
templates carries the labels to others. Level by level, a host's path segments that vary (they hold
digits, or hardly repeat among many siblings) become a wildcard. Sibling branches whose labels agree
statistically with their siblings' are merged into the wildcard too. A template is rejected if its purity, the
smoothed share of blocked labels below it, is high.

Each node's purity is smoothed towards that of the node above it, a host's towards its top-level domain's, and
that towards the share among all labels. So a template without labels is judged by the labels nearest to it.

Everything runs as DataFrame expressions and joins. Paths are counted once per host before the tree is
built, so a host with a large share of all pages costs as much as it has distinct paths.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.session import cut_lineage

# (verdict, host and path that the address must start with below that host or its subdomains).
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
DEPTH = 4              # segments told apart; what lies deeper shares a template
VARIED_SHARE = 0.5     # of distinct segments among the pages below a node: they vary
VARIED_PAGES = 20
ALIKE_Z = 2.0          # two label shares differ if they lie further apart, in standard errors
PRIOR_WEIGHT = 5.0     # labels that the purity of the node above counts as, for smoothing
REJECT_AT = 0.8


def split_address(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits; null if none does."""
    def fits(rule: str) -> Column:
        domain, slash, below = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + below)
    ordered = sorted(rules, key=lambda r: -len(r[1]))
    pick = lambda value: reduce(lambda chain, r: chain.when(fits(r[1]), F.lit(value(r))), ordered, F.when(F.lit(False), F.lit(None).cast("string")))
    return pick(lambda r: r[1]), pick(lambda r: r[0])


def _smoothed(above: Column) -> Column:
    """Purity of a node with ``blocked`` of ``labels`` labels, below one of purity ``above``."""
    return (F.col("blocked") + PRIOR_WEIGHT * above) / (F.col("labels") + PRIOR_WEIGHT)


def _host_purity(paths: DataFrame) -> DataFrame:
    """(host, purity) of each host."""
    sums = [F.sum(c).alias(c) for c in ("labels", "blocked")]
    hosts = cut_lineage(paths.groupBy("host", F.substring_index("host", ".", -1).alias("domain")).agg(*sums))
    overall = hosts.agg(((F.sum("blocked") + 1) / (F.sum("labels") + 2)).alias("overall"))
    domains = hosts.groupBy("domain").agg(*sums).join(F.broadcast(overall)).select("domain", _smoothed(F.col("overall")).alias("above"))
    return hosts.join(domains, "domain").select("host", _smoothed(F.col("above")).alias("purity"))


def path_templates(paths: DataFrame) -> DataFrame:
    """(host, path, template, purity) from (host, path, pages, labels, blocked)."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    tree = paths.join(_host_purity(paths), "host").withColumns({"segments": segments, "template": F.lit("")})
    for level in range(DEPTH):
        part = F.get("segments", F.lit(level))
        # Written out, since each level reads it twice.
        tree = cut_lineage(tree).withColumn("part", F.when(part.rlike(r"\d"), F.lit("*")).otherwise(F.coalesce(part, F.lit(""))))
        sums = [F.sum(c).alias(c) for c in ("pages", "labels", "blocked")]
        children = tree.groupBy("host", "template", "part").agg(*sums, F.max("purity").alias("above"))   # all below a node have its purity
        nodes = children.groupBy("host", "template").agg(
            *[F.sum(c).alias(f"all_{c}") for c in ("pages", "labels", "blocked")], F.count("*").alias("kinds"))
        other_labels, other_blocked = F.col("all_labels") - F.col("labels"), F.col("all_blocked") - F.col("blocked")
        pooled = F.col("all_blocked") / F.col("all_labels")
        error = F.sqrt((pooled * (1 - pooled) + 1e-6) * (1 / F.col("labels") + 1 / other_labels))
        alike = ((F.col("labels") > 0) & (other_labels > 0)
                 & (F.abs(F.try_divide("blocked", "labels") - F.try_divide(other_blocked, other_labels)) <= ALIKE_Z * error))
        varied = (F.col("all_pages") >= VARIED_PAGES) & (F.col("kinds") >= VARIED_SHARE * F.col("all_pages"))
        named = cut_lineage(children.join(nodes, ["host", "template"]).select(
            "host", "template", "part", "labels", "blocked", "above",
            F.when(F.col("part") == "", F.lit("")).when(F.coalesce(alike, F.lit(False)) | varied, F.lit("/*"))
            .otherwise(F.concat(F.lit("/"), F.col("part"))).alias("step")))
        merged = named.groupBy("host", "template", "step").agg(F.sum("labels").alias("labels"), F.sum("blocked").alias("blocked"), F.max("above").alias("above"))
        steps = named.select("host", "template", "part", "step").join(
            merged.select("host", "template", "step", _smoothed(F.col("above")).alias("below")), ["host", "template", "step"])
        # A path that ended further up keeps the purity that it has there.
        purity = F.when(F.size("segments") < level, F.col("purity")).otherwise(F.col("below"))
        tree = (tree.join(steps, ["host", "template", "part"])
                .withColumns({"template": F.concat("template", "step"), "purity": purity}).drop("part", "step", "below"))
    deep = F.when(F.size("segments") > DEPTH, F.lit("/**")).otherwise("")
    return tree.select("host", "path", F.concat("template", deep).alias("template"), "purity")


def judge_addresses(pages: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` (allow or block) to each page.

    The verdict is that of the longest rule that fits; without one, ``block`` if the template's purity, the smoothed
    share of blocked labels, reaches 0.8, else ``allow``. Null addresses have an empty host and path.
    Rows stay as they are; columns of the same names are replaced.
    """
    host, path = split_address(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    pages = pages.withColumns({"rule": rule, "verdict": verdict})
    blocked = (F.col("verdict") == "block").cast("long")
    paths = pages.groupBy("host", "path").agg(F.count("*").alias("pages"), F.count("verdict").alias("labels"),
                                              F.coalesce(F.sum(blocked), F.lit(0)).alias("blocked"))
    paths = cut_lineage(paths)
    judged = pages.drop("template", "purity").join(path_templates(paths), ["host", "path"], "left")
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(F.col("purity") >= REJECT_AT, "block").otherwise("allow")))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's address is worth fetching."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge_addresses(pages).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
