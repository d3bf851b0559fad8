"""URL filtering by given rules and by rules mined from labelled pages.

A given rule names a host with its subdomains and the start of a path; the longest that
fits decides.  Other URLs are judged by association rules: FP-growth finds combinations of
URL parts that go with blocked pages, and those with enough support and confidence block a
URL that has all their parts.  They are matched through an index from part to rules.  Without
other labels, the given rules' own verdicts are what the mined rules learn from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.llm.corpus import read_corpus_table, stored

# (host, start of the path, verdict)
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# A mined rule holds for at least this share of the labelled pages and this many of them.
MIN_SUPPORT = 0.002
MIN_PAGES = 20
MIN_CONFIDENCE = 0.8
_BAD = "label=bad"


def with_site(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url) with host (A-Z lower-cased) and path; empty without ``://``."""
    host = F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.select(
        "page_id", F.col("url").cast("string").alias("url")).select(
        "page_id", "url", F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"))


def site_rule(rules: list[tuple[str, str, str]]):
    """The longest rule that fits host and path, as struct (rule, verdict), else null."""
    ordered = sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), r))
    return reduce(lambda otherwise, r: F.when(
        ((F.col("host") == r[0]) | F.endswith("host", F.lit("." + r[0]))) & F.startswith("path", F.lit(r[1])),
        F.struct(F.lit(r[0] + r[1]).alias("rule"), F.lit(r[2]).alias("verdict"))).otherwise(otherwise),
        ordered, F.lit(None).cast("struct<rule string, verdict string>"))


def url_parts():
    """Distinct parts of a URL: host labels, path segments and query keys; digits read as 0."""
    return F.expr(r"""array_distinct(concat(
        transform(array_remove(split(host, '[.]'), ''), x -> concat('host:', x)),
        transform(array_remove(split(regexp_replace(path, '[0-9]+', '0'), '/'), ''), x -> concat('path:', x)),
        transform(regexp_extract_all(url, '[?&]([^=&#]+)=', 1), x -> concat('key:', x))))""")


def mined_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
                min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(rule_id, size, part): each part of each mined rule; ``labelled`` has page_id, parts and bad.

    Parts that always occur together count as one while rules are mined, so a long path on many
    pages is a single item and not a set with countless subsets.  Rare parts are left out first.
    """
    labelled = labelled.where("bad is not null and size(parts) > 0")
    pages = labelled.count()
    min_support = max(min_support, MIN_PAGES / max(pages, MIN_PAGES))
    split = labelled.select("page_id", "bad", "parts", F.explode("parts").alias("part"))
    # Two parts are on the same pages if these agree in number and in a hash over all of them.
    page = F.xxhash64("page_id", "parts")
    together = (split.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum(page.cast("decimal(38,0)")).alias("pages"))
                .where(F.col("n") >= min_support * pages))
    leaders = together.groupBy("n", "pages").agg(F.min("part").alias("leader"))
    members = together.join(leaders, ["n", "pages"]).select("part", "leader")
    items = (split.join(leaders.select(F.col("leader").alias("part")), "part").groupBy("page_id", "parts", "bad")
             .agg(F.collect_set("part").alias("items"))
             .select(F.when(F.col("bad"), F.array_append("items", F.lit(_BAD))).otherwise(F.col("items")).alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = stored(model.associationRules.where(F.array_contains("consequent", _BAD)).select(
        F.xxhash64(F.array_sort("antecedent")).alias("rule_id"), F.size("antecedent").alias("size"),
        F.explode("antecedent").alias("leader")), "rules")
    # A rule with all parts of a shorter one adds nothing.
    shorter = found.selectExpr("rule_id as other", "size as other_size", "leader")
    idle = (found.join(shorter, "leader").where("other_size < size").groupBy("rule_id", "other", "other_size").count()
            .where("count = other_size").select("rule_id").distinct())
    parts = found.join(idle, "rule_id", "left_anti").join(members, "leader").select("rule_id", "part")
    return stored(parts.join(parts.groupBy("rule_id").agg(F.count(F.lit(1)).alias("size")), "rule_id")
                  .select("rule_id", "size", "part"), "rule-parts")


def blocked_urls(urls: DataFrame, index: DataFrame) -> DataFrame:
    """The distinct ``url`` of ``urls`` (url, host, path) that have all parts of a rule in ``index``."""
    return (urls.select("url", "host", "path").distinct().select("url", F.explode(url_parts()).alias("part"))
            .join(index, "part").groupBy("url", "rule_id", "size").count().where("count = size").select("url").distinct())


def judged_urls(pages: DataFrame, labels: DataFrame | None = None, rules: list[tuple[str, str, str]] = SITE_RULES,
                min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``.

    ``labels`` has page_id and bad (boolean, null unknown); without it, pages that a given rule
    decides are the labelled ones.  URLs that no rule of either kind fits are allowed, null and
    empty ones too.  Rows that repeat a page are all judged and count once in mining.
    """
    sites = with_site(pages).withColumn("site", site_rule(rules))
    labelled = (sites.join(labels.select("page_id", "bad"), "page_id") if labels is not None else
                sites.where("site is not null").withColumn("bad", F.col("site.verdict") == "block"))
    index = mined_rules(labelled.select("page_id", url_parts().alias("parts"), "bad").distinct(), min_support, min_confidence)
    blocked = blocked_urls(sites.where("site is null and url is not null"), index).withColumn("mined", F.lit("block"))
    return sites.join(blocked, "url", "left").select(
        "page_id", "host", "path", "site.rule", F.coalesce("site.verdict", "mined", F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the given rules and by what else marks the sites that they block."""
    return judged_urls(read_corpus_table(spark, data_dir, "pages"))
