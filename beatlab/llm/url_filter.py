"""Judges urls by host and path rules, then by exact membership of their host in a block list.

The list is held as a cascade of Bloom filters. The first encodes the listed hosts; the next the other
hosts of the corpus that the first takes for listed; the next the listed hosts that this one takes for
those, and so on until no host of the corpus is mistaken. A url is then judged exactly, without a join.
Everything is DataFrame functions: filters are built by bitmap aggregates and read with substring.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlab.llm.saving import saved

#: (host, path, verdict). A rule fits its host and all subdomains if the path starts with the rule's.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Words of unwanted pages, and the share of a host's pages with one of them that puts it on the block list.
UNWANTED_WORDS = ("adult", "bets", "casino", "jackpot", "pills", "viagra")
UNWANTED_SHARE = 0.5
#: Listed hosts of one cascade. Longer lists are split by a hash into blocks, each judged by its own.
BLOCK_KEYS = 4_000_000
#: Bits of one aggregated bitmap, and how many of each byte are used, so that a byte is a plain character.
BITMAP, USED_BITS = 32_768, 7


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ://, A-Z lower-cased) and path (up to ? or #); both empty for a null url or one without ://."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def hosts_with_unwanted_pages(pages: DataFrame, words: tuple[str, ...] = UNWANTED_WORDS, share: float = UNWANTED_SHARE) -> DataFrame:
    """Hosts to block: those of whose pages at least the share has one of the words in its html."""
    found = F.coalesce(F.col("html").rlike(rf"(?i)\b({'|'.join(words)})\b"), F.lit(False))
    counted = pages.groupBy(host_and_path(F.col("url"))[0].alias("host")).agg(F.avg(found.cast("int")).alias("unwanted"))
    return counted.where((F.col("host") != "") & (F.col("unwanted") >= share)).select("host")


def _places(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    """The bits that a key sets in the filter of a level."""
    return [F.pmod(F.xxhash64(F.lit(level * 64 + i), key), F.lit(bits)) for i in range(hashes)]


def _contains(key: Column, level: int, bits: int, hashes: int, content: bytes) -> Column:
    """Whether all bits of the key are set."""
    found = F.lit(True)
    for place in _places(key, level, bits, hashes):
        byte = F.ascii(F.substring(F.lit(content), (F.floor(place / USED_BITS) + 1).cast("int"), F.lit(1)).cast("string"))
        found = found & (F.getbit(byte.cast("long"), F.pmod(place, F.lit(USED_BITS)).cast("int")) == 1)
    return found


def _filter(keys: DataFrame, level: int, bits: int, hashes: int) -> bytes:
    """The Bloom filter of the keys, from one aggregated bitmap for each BITMAP bits."""
    place = F.explode(F.array(*_places(F.col("key"), level, bits, hashes)))
    bit = keys.select(place.alias("place")).select((F.floor(F.col("place") / USED_BITS) * 8 + F.pmod("place", F.lit(USED_BITS)) + 1).alias("bit"))
    parts = bit.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")).collect()
    size = BITMAP // 8
    content = bytearray((bits // USED_BITS // size + 1) * size)
    for row in parts:
        content[(row.part - 1) * size : row.part * size] = row.bitmap
    return bytes(content)


def cascade(keys: DataFrame, most: int = BLOCK_KEYS) -> Column:
    """An expression over a column `key` that is true for listed keys and false for all others of the table.

    keys: every key that will be asked for (distinct, not null), and whether it is `listed`.
    """
    listed = keys.where("listed").count()
    blocks = max(1, math.ceil(listed / most))
    out = F.lit(False)
    for block in range(blocks):
        inside = F.pmod(F.xxhash64(F.lit(-1), F.col("key")), F.lit(blocks)) == block
        out = out | (inside & _levels(keys.where(inside)))
    return out


def _levels(keys: DataFrame) -> Column:
    levels: list[Column] = []
    encoded, others = keys.where("listed").select("key"), keys.where("not listed").select("key")
    n_encoded, n_others = encoded.count(), others.count()
    while n_encoded:
        level = len(levels)
        # The first filter leaves about as many false keys as it has true ones; the later ones an eighth.
        hashes = max(1, round(math.log2(max(n_others, 1) / n_encoded))) if level == 0 else 3
        bits = max(64, math.ceil(n_encoded * hashes / math.log(2)))
        test = _contains(F.col("key"), level, bits, hashes, _filter(encoded, level, bits, hashes))
        levels.append(test)
        encoded, others = others.where(test), encoded
        n_encoded, n_others = encoded.count(), n_encoded
    out = F.lit(False)
    for test in reversed(levels):
        out = test & ~out
    return out


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every row.

    pages: page_id and url; others are ignored. blocked: the block list, a column host. The longest rule that fits decides; a url that none fits is
    blocked if its host is listed. A url without a host fits no rule and is allowed. Rows that repeat are judged each.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    asked = split.select(F.col("host").alias("key"), F.lit(False).alias("listed")).distinct()
    known = blocked.where("host is not null").select(F.col("host").alias("key"), F.lit(True).alias("listed"))
    keys = saved(asked.union(known).groupBy("key").agg(F.max("listed").alias("listed")))
    listed = cascade(keys)
    found = split.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("key", F.col("host"))
    verdict = F.coalesce("found.verdict", F.when(listed, "block").otherwise("allow"))
    return found.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page of the folder; hosts with mostly unwanted pages are blocked where no rule fits."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages, hosts_with_unwanted_pages(pages))
