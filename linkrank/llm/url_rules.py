"""Allow and block rules for URLs, looked up through a blocked Bloom filter.

A rule names a host and the start of a path.  It fits its host and all subdomains of
it.  Every URL yields the few listed entries it could fit; a Bloom filter of the
list drops nearly all that are not listed, and an exact hash join with the list
removes the rest.  The filter has a fixed greatest size, so it can go to every task
whatever the length of the list.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most so many 64-bit blocks: one megabyte.
MAX_BLOCKS = 1 << 17
KEYS_PER_BLOCK = 4


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), blocks).cast("int")


def _bits(key: Column) -> Column:
    """Five bits of the key's block, from a second hash."""
    second = F.xxhash64(key, F.lit(1))
    bits = F.lit(0).cast("long")
    for i in range(5):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(second, 6 * i).bitwiseAND(63).cast("int")))
    return bits


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with ``bloom``, an array of 64-bit blocks that covers every ``key``."""
    set_bits = keys.groupBy(_block(F.col("key"), F.lit(blocks)).alias("id")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("id")).join(set_bits, "id", "left")
    held = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return every.agg(F.transform(held, lambda b: b["bits"]).alias("bloom"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``; one row per row.

    ``rules`` has ``host``, ``path`` (with its leading ``/``) and ``verdict``.  Of the
    rules that fit, the longest (host and path together) decides, at equal length the
    one with the longer host; ``rule`` is that host and path.  A URL that fits none,
    is null or has no ``://`` gets a null rule and the verdict ``otherwise``.  A rule
    listed twice counts once, and blocks if either entry blocks.  Columns of ``pages``
    with the added names are replaced.
    """
    spark = pages.sparkSession
    listed = (
        rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
        .select(F.lower("host").alias("host"), "path", "verdict")
        .groupBy(F.concat("host", "path").alias("key"))
        .agg(F.max("verdict").alias("verdict"), F.max(F.length("host")).alias("host_length"), F.max(F.length("path")).alias("path_length"))
    )
    size, *_ = listed.agg(F.count("*")).first()
    blocks = min(MAX_BLOCKS, 1 << (size // KEYS_PER_BLOCK).bit_length())
    bloom = bloom_filter(listed.select("key"), blocks).scalar()
    lengths = listed.select("path_length").distinct().agg(F.sort_array(F.collect_list("path_length"))).scalar()

    urls = pages.select("url").distinct().select("url", host_of("url").alias("host"), path_of("url").alias("path"))
    urls = urls.select("url", "host", "path", F.split("host", r"\.").alias("names"), lengths.alias("lengths"), bloom.alias("bloom"))
    keys = F.expr(
        "flatten(transform(filter(lengths, n -> n <= length(path)), n -> transform(sequence(1, size(names)),"
        " i -> concat(array_join(slice(names, i, size(names)), '.'), left(path, n)))))"
    )
    maybe = F.filter(
        "keys",
        lambda key: F.get(F.col("bloom"), _block(key, F.lit(blocks))).bitwiseAND(_bits(key)) == _bits(key),
    )
    hits = urls.where("host <> ''").withColumn("keys", keys).select("url", F.explode(maybe).alias("key"))
    best = (
        hits.join(listed, "key")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("key").alias("length"), "host_length", "key", "verdict")).alias("best"))
        .select(F.col("url").alias("__url"), F.col("best.key").alias("__rule"), F.col("best.verdict").alias("__verdict"))
    )
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.join(best, F.col("url") == F.col("__url"), "left").select(
        *kept,
        host_of("url").alias("host"),
        path_of("url").alias("path"),
        F.col("__rule").alias("rule"),
        F.coalesce("__verdict", F.lit(otherwise)).alias("verdict"),
    )
