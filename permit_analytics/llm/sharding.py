"""Shards of near equal size: sampled splitters cut the keys into ranges, and the ranges are dealt to shards.

The key puts equal texts next to each other. Keys are drawn with a chance in proportion to a record's size, so their
quantiles cut the data, not the rows, into equal ranges. Splitters fall between texts; a range that still holds too
much, such as one text with very many copies, is subdivided between records. The ranges of one text go to one shard
unless they are more than a shard's share.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permit_analytics.session import checkpoint_root

# Ranges per shard, keys drawn per range. Both bound what the splitting brings to the driver.
RANGES_PER_SHARD, KEYS_PER_RANGE = 64, 16
# Low bits of a key that tell records with equal texts apart.
RECORD_BITS = 24


def _draw(rows: DataFrame, total: int, wanted: int, seed: int) -> list[int]:
    """About ``wanted`` keys in ascending order, drawn in proportion to size by a hash, so that reruns agree."""
    chance = F.pmod(F.xxhash64(F.lit(seed), "row", "key"), F.lit(1 << 30)) / (1 << 30)
    return sorted(r[0] for r in rows.where(chance < F.col("size") * wanted / total).select("key").collect())


def _range_of(splitters: list[int]) -> Column:
    """The number of splitters at or below the key."""
    if not splitters:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, splitters)), lambda s: s <= F.col("key")))


def _sizes(rows: DataFrame, splitters: list[int]) -> dict[int, tuple[int, int]]:
    found = rows.groupBy(_range_of(splitters).alias("range")).agg(F.sum("size"), F.count("*")).collect()
    return {r[0]: (r[1], r[2]) for r in found}


def shard_by_size(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Deal every row to one of ``shards`` shards with near equal sums of size.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard, and slot (0, 1, ... within the shard).
    Null texts count as empty. Equal texts share a shard unless they are more than its share; then they are divided, also
    where whole rows are repeated. One record is never cut, so a record larger than a shard's share makes its shard larger.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    low = (1 << RECORD_BITS) - 1
    numbered = docs.select("doc_id", text.alias("text")).withColumn("row", F.monotonically_increasing_id())
    key = F.xxhash64("text").bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(F.lit(seed), "row").bitwiseAND(F.lit(low)))
    rows = numbered.select("doc_id", "row", (F.octet_length("text") + 1).cast("bigint").alias("size"),
                           F.crc32(F.col("text").cast("binary")).alias("text_crc32"), key.alias("key")).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES_PER_SHARD
    drawn = _draw(rows, total, ranges * KEYS_PER_RANGE, seed)
    splitters = sorted({drawn[i * len(drawn) // ranges] & ~low for i in range(1, ranges)} if drawn else set())
    sizes = _sizes(rows, splitters)
    full, large = [r for r, (size, n) in sizes.items() if size > 2 * total / ranges and n > 1], set()
    if full:
        inside = rows.where(_range_of(splitters).isin(full))
        held = sum(sizes[r][0] for r in full)
        pieces = max(1, ranges * held // total)
        drawn = _draw(inside, held, pieces * KEYS_PER_RANGE, seed + 1)
        # Only texts that fill ranges of their own are cut between records; their edges keep the neighbours whole.
        texts = Counter(k & ~low for k in drawn)
        large = {t for t, n in texts.items() if n > KEYS_PER_RANGE}
        splitters = sorted({*splitters, *large, *(min(t + low + 1, (1 << 63) - 1) for t in large),
                            *(k if k & ~low in large else k & ~low
                              for k in drawn[KEYS_PER_RANGE // 2::KEYS_PER_RANGE])})
        sizes = _sizes(rows, splitters)
    # Ranges that hold parts of one text are dealt together, the largest deals first, each to the emptiest shard.
    deals: dict[int, list[int]] = {}
    for number in sizes:
        text_key = splitters[number - 1] & ~low if number else None
        deals.setdefault(text_key if text_key in large else ~number, []).append(number)
    whole = [deal for deal in deals.values() if sum(sizes[n][0] for n in deal) <= total / shards]
    parts = [[number] for deal in deals.values() if deal not in whole for number in deal]
    placed, filled, slots = [], [0] * shards, [0] * shards
    for deal in sorted(whole + parts, key=lambda deal: (-sum(sizes[n][0] for n in deal), deal)):
        shard = filled.index(min(filled))
        for number in deal:
            placed.append((number, shard, slots[shard]))
            filled[shard] += sizes[number][0]
            slots[shard] += sizes[number][1]
    lookup = F.create_map(*[F.lit(x) for n, s, o in placed for x in (n, s)]) if placed else F.lit(None)
    offset = F.create_map(*[F.lit(x) for n, s, o in placed for x in (n, o)]) if placed else F.lit(None)
    order = Window.partitionBy("range").orderBy("key", "row")
    ranged = rows.withColumn("range", _range_of(splitters))
    if not placed:
        return ranged.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))
    return ranged.select("doc_id", "size", "text_crc32", lookup[F.col("range")].alias("shard"),
                         (offset[F.col("range")] + F.row_number().over(order) - 1).cast("bigint").alias("slot"))
