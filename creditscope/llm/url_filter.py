"""URL filter: allow and block rules by host and path, and a list of blocked pages.

The list may hold many millions of pages.  A blocked Bloom filter of their
canonical URLs (one 64-bit word per block, all bits of a URL in one word) first
passes the few possible hits; an exact hash join with the list then removes the
false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditscope.llm.tables import checkpointed, small_side

URLS_PER_BLOCK = 4   # 16 bits a URL
BITS_PER_URL = 6     # about 1% false positives at that load

#: (action, host and path): holds for the host and its subdomains, and for paths that start with the path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TRACKING = r"(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(&|$)"


def url_host(url: Column) -> Column:
    """Host of a URL in lower case; empty for NULL and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty for NULL and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for all addresses of a page; NULL without a host.

    Leaves out scheme, fragment, tracking parameters and a last slash.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), r"[?&]+$", "")
    host = url_host(url)
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), query))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Text and action of the longest rule that fits; NULL where none does."""
    rule = action = F.lit(None).cast("string")
    for act, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, _, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        rule, action = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(act)).otherwise(action)
    return rule, action


def _block_and_bits(canonical: Column, blocks: int) -> tuple[Column, Column]:
    bits = F.lit(0).cast("long")
    second = F.xxhash64(canonical, F.lit(1))
    for k in range(BITS_PER_URL):
        at = F.shiftright(second, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return F.pmod(F.xxhash64(canonical), F.lit(blocks)), bits


def listed(urls: DataFrame, listing: DataFrame) -> DataFrame:
    """``urls`` with a boolean ``listed``: its ``canonical`` is one of ``listing.canonical``.

    NULLs are never listed; repeated rows on either side change nothing.
    """
    listing = checkpointed(listing.select("canonical").filter("canonical is not null").distinct())
    blocks = max(1, listing.count() // URLS_PER_BLOCK)
    block, bits = _block_and_bits(F.col("canonical"), blocks)
    bloom = listing.groupBy(block.alias("_block")).agg(F.bit_or(bits).alias("_word"))
    probed = (urls.withColumn("_block", F.coalesce(block, F.lit(-1))).withColumn("_bits", bits)
              .join(small_side(bloom, blocks), "_block", "left")
              .withColumn("_possible", F.col("canonical").isNotNull()
                          & F.coalesce(F.col("_word").bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False)))
              .drop("_block", "_bits", "_word"))
    found = listing.withColumn("_found", F.lit(True)).hint("shuffle_hash")
    hits = probed.filter("_possible").join(found, "canonical", "left").withColumn("listed", F.col("_found").isNotNull())
    rest = probed.filter("not _possible").withColumn("listed", F.lit(False))
    return hits.drop("_found", "_possible").unionByName(rest.drop("_possible"))


def judge_urls(pages: DataFrame, listing: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, listed)``, one row per row of ``pages`` (columns ``page_id``, ``url``).

    The longest fitting rule decides.  Without one, a page on the list
    (``listing.url``) is blocked and any other allowed, also one without a
    readable URL.
    """
    urls = pages.select("page_id", "url", canonical_url(F.col("url")).alias("canonical"))
    judged = listed(urls, listing.select(canonical_url(F.col("url")).alias("canonical")))
    judged = judged.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    rule, action = matching_rule(F.col("host"), F.col("path"), rules)
    by_list = F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(action, by_list).alias("verdict"), "listed")
