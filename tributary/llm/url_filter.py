"""Judge addresses by a list of hosts and paths of any length.

The list's entries set bits in a blocked Bloom filter: one 64-byte block per entry, one bit in each of its eight words. The few
entries that an address could match are looked up there, and only possible hits go on to an exact join with the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import materialize

WORDS = 8
#: Blocks of the largest filter, 8 MB. A longer list fills it more, which lets more false hits through to the join.
MOST_BLOCKS = 1 << 17

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bit(key: Column, word: int) -> Column:
    """The bit that a key sets in a word of its block."""
    bit = F.shiftrightunsigned(F.xxhash64(F.lit("bits"), key), 6 * word).bitwiseAND(F.lit(63))
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))


def bloom_filter(entries: DataFrame, key: str, blocks: int) -> DataFrame:
    """One row with the filter's words as an array, eight to a block."""
    words = [F.bit_or(_bit(F.col(key), k)).alias(f"w{k}") for k in range(WORDS)]
    full = entries.groupBy(_block(F.col(key), blocks).alias("block")).agg(*words)
    every = entries.sparkSession.range(blocks).select(F.col("id").alias("block")).join(full, "block", "left")
    row = F.struct("block", F.array(*[F.coalesce(F.col(f"w{k}"), F.lit(0).cast("long")) for k in range(WORDS)]).alias("words"))
    return every.agg(F.flatten(F.transform(F.array_sort(F.collect_list(row)), lambda x: x["words"])).alias("words"))


def may_hold(words: Column, key: Column, blocks: int) -> Column:
    """False only for keys that the filter was not given."""
    found = F.lit(True)
    for k in range(WORDS):
        found &= F.get(words, (_block(key, blocks) * WORDS + k).cast("int")).bitwiseAND(_bit(key, k)) != 0
    return found


def judged(spark: SparkSession, pages: DataFrame, entries: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages; columns of these names are replaced.

    ``entries`` has ``host``, ``path`` and ``verdict``. An entry fits its host and all hosts under it, where the path starts with the
    entry's. The longest entry that fits gives the verdict and is named in ``rule``; without one, ``rule`` is NULL and the verdict is ``default``. Of entries that repeat a host and path the
    smallest verdict counts, so ``allow`` before ``block``. A NULL url has an empty host and path, which no entry fits.

    Each distinct address is judged once, however many pages have it.
    """
    listed = entries.select(F.concat(F.translate("host", _UPPER, _LOWER), "path").alias("rule"), F.length("path").alias("size"), "verdict").filter("rule IS NOT NULL AND NOT startswith(rule, '/')")
    listed = materialize(spark, listed.groupBy("rule", "size").agg(F.min("verdict").alias("verdict")), "entries")
    sizes = [row["size"] for row in listed.select("size").distinct().collect()]  # at most one per character of the longest path
    blocks = min(MOST_BLOCKS, max(1, listed.count() // 20))
    words = materialize(spark, bloom_filter(listed, "rule", blocks), "filter")

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(*kept, url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    suffixes = F.transform(F.sequence(F.lit(1), F.size(F.split("host", r"\."))), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    each = pages.select("host", "path").distinct().withColumn("suffix", F.explode(suffixes))
    starts = F.explode(F.array(*[F.lit(n) for n in sizes]).cast("array<int>"))
    probes = each.withColumn("size", starts).filter(F.length("path") >= F.col("size")).select("host", "path", F.concat("suffix", F.expr("left(path, size)")).alias("rule"))
    possible = probes.filter(may_hold(words.scalar(), F.col("rule"), blocks))
    exact = possible.join(listed.select("rule", "verdict"), "rule")
    best = exact.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    best = materialize(spark, best.select("host", "path", "best.rule", "best.verdict"), "verdicts")
    return pages.join(best, ["host", "path"], "left").select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
