"""Judge page addresses by listed rules, and by token combinations mined from labelled pages."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.session import cut_lineage
from tapewatch.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Listed rules: host and path prefix, and the verdict for what they fit.
LISTED = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

MIN_CONFIDENCE = 0.8
#: Combinations on fewer unwanted pages than this say nothing, whatever the size of the table.
MIN_PAGES = 20
UNWANTED = "=unwanted"


def url_host(url: Column) -> Column:
    """Lower-case host of an address; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of an address, without query and fragment; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest listed rule that fits a host (subdomains included) and path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, prefix = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct labels of the host and words of the path; plain numbers are left out."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    words = F.transform(F.split(F.translate(path, UPPER, LOWER), r"[^a-z0-9\x{80}-\x{10FFFF}]+"),
                        lambda t: F.concat(F.lit("path:"), t))
    return F.array_distinct(F.filter(F.concat(labels, words), lambda t: ~t.rlike(r":\d*$")))


def mine_rules(labelled: DataFrame, min_pages: int = MIN_PAGES,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that point to unwanted pages, by FP-growth.

    ``labelled`` needs url and unwanted (boolean); rows with a null in either
    are left out. Returns rule (its tokens), confidence and support of each
    combination that reaches both bounds; no rows without labels. Only tokens on
    ``min_pages`` unwanted pages are mined, as no rule can hold another.
    """
    url = F.col("url")
    pages = cut_lineage(labelled.where("url is not null and unwanted is not null")
                        .select(F.monotonically_increasing_id().alias("page"), "unwanted",
                                url_tokens(url_host(url), url_path(url)).alias("tokens")))
    tokens = pages.select("page", "unwanted", F.explode("tokens").alias("token"))
    telling = tokens.where("unwanted").groupBy("token").count().where(F.col("count") >= min_pages)
    baskets = cut_lineage(tokens.join(telling, "token", "left_semi").groupBy("page", "unwanted").agg(F.collect_list("token").alias("items"))
                          .select(F.concat("items", F.when(F.col("unwanted"), F.array(F.lit(UNWANTED))).otherwise(F.array())).alias("items")))
    mined, labelled_count = max(baskets.count(), 1), max(pages.count(), 1)
    # Half a page less than the bound, so that rounding never asks for one page more.
    model = FPGrowth(itemsCol="items", minSupport=min((min_pages - 0.5) / mined, 1.0), minConfidence=min_confidence).fit(baskets)
    return (model.associationRules.where(F.col("consequent") == F.array(F.lit(UNWANTED)))
            .select(F.array_sort("antecedent").alias("rule"), "confidence", (F.col("support") * mined / labelled_count).alias("support")))


def matching_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Addresses that hold all tokens of a mined rule, found from an index of tokens to rules.

    Returns a hash of the address (``url_key``) and its most confident rule.
    """
    index = rules.select("rule", "confidence", F.size("rule").alias("needed"), F.explode("rule").alias("token"))
    url = F.col("url")
    tokens = urls.where("url is not null").select(
        F.xxhash64("url").alias("url_key"), F.explode(url_tokens(url_host(url), url_path(url))).alias("token"))
    return (tokens.distinct().join(index, "token")
            .groupBy("url_key", "rule", "confidence", "needed").count().where("count = needed")
            .groupBy("url_key").agg(F.max(F.struct("confidence", "rule")).alias("best"))
            .select("url_key", F.array_join("best.rule", " ").alias("mined_rule")))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] = LISTED) -> DataFrame:
    """Allow or block every page address.

    ``pages`` needs page_id and url; ``labelled`` is as for :func:`mine_rules`.
    A listed rule decides where one fits, else mined rules block and the rest is
    allowed. Null and malformed addresses have an empty host and path and are
    allowed; repeated rows are judged alike. Returns page_id, host, path, rule,
    verdict and mined_rule (the mined combination that fits, else null).
    """
    mined = cut_lineage(mine_rules(labelled))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    found = matching_urls(pages.select("url"), mined)
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"), F.xxhash64("url").alias("url_key"))
              .withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
              .join(found, "url_key", "left"))
    listed = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        listed = F.when(F.col("rule") == rule, verdict).otherwise(listed)
    verdict = F.coalesce(listed, F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "mined_rule")


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label pages by the document their address ends in: unwanted if of low quality or toxic."""
    document = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.html)?/?$", 1)
    return pages.select("url", document.try_cast("bigint").alias("doc_id")).join(
        labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")), "doc_id"
    ).select("url", "unwanted")


def run_judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every page's address."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return judge_urls(pages, labelled_pages(pages, labels))
