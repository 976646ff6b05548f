"""URL filter: host rules first, then a list of blocked URLs behind a blocked Bloom filter.

Only DataFrame functions are used. URLs whose bits are all set in the filter
may be listed, and an exact join with the list removes the false ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bloom import block_count, bloom_blocks, bloom_place

#: (verdict, host, start of the path). A rule holds for its host and all subdomains; the longest that fits wins.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Words of gambling sites' host names.
LISTED_HOST_WORDS = ["bet", "bets", "casino", "jackpot", "poker", "slots"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """Host without a leading ``www.`` or ``m.``, and path without its trailing slashes or ``.html``."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(\.html|/+)$", ""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null if none does."""
    cases = None
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        cases = F.when(fits, found) if cases is None else cases.when(fits, found)
    return F.lit(None).cast("struct<rule: string, verdict: string>") if cases is None else cases


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """All rows of ``pages`` with host, path, rule and verdict (``allow`` or ``block``).

    ``pages`` has page_id and url; ``listed`` has canonical URLs in a column
    ``listed``, repeats and nulls allowed. A fitting rule decides; else a URL is
    blocked if the list has it. Null URLs and those without ``://`` are allowed.
    """
    listed = listed.where("listed is not null").distinct()
    blocks = block_count(listed.count())
    bloom = F.broadcast(bloom_blocks(listed, "listed", blocks))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "_rule", matching_rule(F.col("host"), F.col("path"), rules))
    block, own = bloom_place(F.col("_url"), blocks)
    tested = (
        urls.withColumn("_url", F.when(F.col("_rule").isNull() & (F.col("host") != ""), canonical_url(F.col("host"), F.col("path"))))
        .withColumn("_block", F.when(F.col("_url").isNotNull(), block)).withColumn("_own", own)
        .join(bloom, "_block", "left")
        .withColumn("_hit", F.coalesce(F.col("_bits").bitwiseAND(F.col("_own")) == F.col("_own"), F.lit(False)))
    )
    columns = ["page_id", "host", "path", F.col("_rule.rule").alias("rule")]
    clear = tested.where(~F.col("_hit")).select(*columns, F.coalesce("_rule.verdict", F.lit("allow")).alias("verdict"))
    exact = tested.where("_hit").join(listed, F.col("_url") == F.col("listed"), "left").select(
        *columns, F.when(F.col("listed").isNotNull(), "block").otherwise("allow").alias("verdict"))
    return clear.union(exact)


def gambling_urls(pages: DataFrame) -> DataFrame:
    """Canonical URLs of the pages whose host name has a gambling word, in the column ``listed``."""
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    return pages.where(F.arrays_overlap(F.split(host, r"[^a-z]+"), F.array(*map(F.lit, LISTED_HOST_WORDS)))).select(
        canonical_url(host, path).alias("listed"))


def filter_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page; the list holds the gambling sites among the pages."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, gambling_urls(pages))
