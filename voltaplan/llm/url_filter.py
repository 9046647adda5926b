"""Filtering pages by URL: ordered host and path rules, then a list of blocked URLs.

A blocked Bloom filter of the listed canonical URLs passes possible hits on to an exact hash
join with the list, which removes the false positives. So only a small share of the pages is
shuffled, however long the list. A filter block is one row of 256 bits; a URL sets one bit
in each of its block's eight words, so a look-up is one join row and four comparisons.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaplan.llm.common import free_name

BITS_PER_URL = 12
# Largest filter that is broadcast, in blocks of about 60 bytes; a longer list is joined directly.
MOST_BLOCKS = 1_000_000


class Rule(NamedTuple):
    """``verdict`` holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"),
         Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"),
         Rule("block", "net", "/fr/"))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return F.coalesce(_lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the first ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.``, path without closing slash, query without tracking fields.

    Scheme and fragment are dropped. Null for a null URL or one without ``://``.
    """
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref)="))), "&")
    return F.when(F.instr(url, "://") > 0, F.concat(
        F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""),
        F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else null."""
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.host, r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return rule, verdict


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _masks(url: Column) -> list[Column]:
    """The bits of a URL: two words of 32 bits in each of four integers, one bit per word."""
    bits = F.xxhash64(url, F.lit(1))

    def bit(word: int) -> Column:
        return F.shiftrightunsigned(bits, 5 * word).bitwiseAND(31).cast("int")

    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, bit(2 * i)).bitwiseOR(
        F.call_function("shiftleft", one, bit(2 * i + 1) + 32)) for i in range(4)]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """Filter rows ``block, m0..m3`` of the column ``url`` of ``listed``."""
    masks = _masks(F.col("url"))
    return (listed.select(_block(F.col("url"), blocks).alias("block"),
                          *(m.alias(f"m{i}") for i, m in enumerate(masks)))
            .groupBy("block").agg(*(F.bit_or(f"m{i}").alias(f"m{i}") for i in range(4))))


def filter_urls(pages: DataFrame, listed: DataFrame, rules=RULES) -> DataFrame:
    """Judge every row of ``pages`` by its ``url``.

    ``listed`` has a column ``url`` of blocked URLs. Adds ``host``, ``path``, ``rule`` and
    ``verdict`` (``allow`` or ``block``); columns of those names are replaced. A rule decides
    first, then the list; a null URL is allowed. Repeated rows are each judged, and repeated,
    null or malformed list entries have no further effect.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    known, block, maybe = (free_name(pages, n) for n in ("canonical", "block", "possible"))
    url = F.col("url").cast("string")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.withColumn("host", url_host(url)).withColumn("path", url_path(url))
              .withColumn("rule", rule).withColumn("verdict", verdict)
              .withColumn(known, F.when(F.col("verdict").isNull(), canonical_url(url))))
    listed = listed.select(canonical_url(F.col("url").cast("string")).alias("url")).filter(
        "url is not null").distinct()
    blocks = listed.count() * BITS_PER_URL // 256 + 1
    if blocks <= MOST_BLOCKS:
        bloom = F.broadcast(bloom_filter(listed, blocks)).alias("bloom")
        fits = None
        for i, mask in enumerate(_masks(F.col(known))):
            own = F.col(f"bloom.m{i}").bitwiseAND(mask) == mask
            fits = own if fits is None else fits & own
        looked_up = judged.withColumn(block, _block(F.col(known), blocks)).alias("page").join(
            bloom, F.col(f"page.{block}") == F.col("bloom.block"), "left").withColumn(
            maybe, F.coalesce(F.col(known).isNotNull() & fits, F.lit(False)))
        columns = [F.col(f"page.{c}").alias(c) for c in judged.columns]
        possible = looked_up.filter(F.col(maybe)).select(*columns)
        clear = looked_up.filter(~F.col(maybe)).select(*columns)
    else:
        possible, clear = judged.filter(F.col(known).isNotNull()), judged.filter(F.col(known).isNull())
    hits = possible.join(listed.select(F.col("url").alias(block)), F.col(known) == F.col(block), "left")
    hits = hits.withColumn("verdict", F.when(F.col(block).isNotNull(), "block").otherwise("allow"))
    clear = clear.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    return hits.drop(known, block).unionByName(clear.drop(known))
