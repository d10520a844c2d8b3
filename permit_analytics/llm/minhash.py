"""MinHash fingerprints: the smallest values of many universal hash functions over a text's word shingles.

The share of equal components estimates the Jaccard similarity of two texts' shingle sets. Bands of components bring
similar texts together in Spark, and the similarity is then checked on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from permit_analytics.llm.texts import as_bytes, slices, word_hashes
from permit_analytics.session import checkpoint_root

SHINGLE_WORDS, SIMILARITY = 5, 0.8
COMPONENTS = 128
# 32 bands of 4 components: two texts with a similarity of 0.8 miss all bands with a chance below 1e-7.
BAND_COMPONENTS = 4
# Shingles hashed at once; their values fit the processor's cache.
BLOCK = 512

_random = np.random.default_rng(20)
_FACTORS = _random.integers(1 << 63, size=COMPONENTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(1 << 63, size=COMPONENTS, dtype=np.uint64)
_WORD_FACTORS = _random.integers(1 << 63, size=SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """Hashes of all runs of five words; of the whole text if it has fewer; none if it has no words."""
    words = word_hashes(text.split())
    last = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    total = np.zeros(last, dtype=np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        total += (words[i:i + last] ^ (words[i:i + last] >> np.uint64(29))) * _WORD_FACTORS[i]
    return total ^ (total >> np.uint64(32))


# Texts up to this size are remembered with their fingerprints, so the memory for them is bounded.
REMEMBERED_BYTES = 1 << 20


def signature(text: bytes) -> bytes:
    """The fingerprint of a text: per hash function the upper half of the smallest value, big-endian."""
    return _remembered(text) if len(text) <= REMEMBERED_BYTES else _signature(text)


def _signature(text: bytes) -> bytes:
    least = np.full(COMPONENTS, ~np.uint64(0))
    found = shingles(text)
    for i in range(0, len(found), BLOCK):
        np.minimum(least, (found[i:i + BLOCK, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(">u4").tobytes()


_remembered = lru_cache(maxsize=64)(_signature)


def fingerprint_columns(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each text column by its fingerprint, as binary; null texts count as empty. Other columns stay."""
    names = docs.columns

    def run(batches):
        for batch in batches:
            for part in slices([batch], columns[0]):
                # Row by row: a text that stands again in one of the next rows is found in the cache.
                marks = [[signature(t) for t in row] for row in zip(*(as_bytes(part, c) for c in columns))]
                found = {c: pa.array(m, pa.binary()) for c, m in zip(columns, zip(*marks))}
                yield pa.RecordBatch.from_arrays([found.get(c, part.column(c)) for c in names], names)

    return docs.mapInArrow(run, StructType([StructField(c, BinaryType()) if c in columns else docs.schema[c]
                                            for c in names]))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal components of two fingerprints."""
    same = F.filter(F.sequence(F.lit(0), F.lit(COMPONENTS - 1)),
                    lambda i: F.substring(a, i * 4 + 1, F.lit(4)) == F.substring(b, i * 4 + 1, F.lit(4)))
    return F.size(same) / F.lit(float(COMPONENTS))


def similar_pairs(docs: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Links between different texts, and which rows hold which text.

    Returns (links, members): links (a, b, jaccard) between the smallest doc_ids of two different texts whose shingle
    sets are at least ``similarity`` alike, and members (doc_id, text_id) with the smallest doc_id of an equal text.
    Texts that share a band are joined and their shingles compared, so every link is exact. Null texts count as empty;
    texts without words link to nothing; rows without a doc_id take no part.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    copies = rows.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("key")).checkpoint()
    members = copies.join(copies.groupBy("key").agg(F.min("doc_id").alias("text_id")), "key").select(
        "doc_id", "text_id")
    texts = rows.join(members.where("doc_id = text_id").distinct(), "doc_id").select("doc_id", "text")
    marked = fingerprint_columns(texts.where(F.trim("text") != ""), ["text"])
    bands = F.transform(F.sequence(F.lit(0), F.lit(COMPONENTS // BAND_COMPONENTS - 1)), lambda i: F.xxhash64(
        i, F.substring("text", i * 4 * BAND_COMPONENTS + 1, F.lit(4 * BAND_COMPONENTS))))
    banded = marked.select("doc_id", F.explode(bands).alias("band")).checkpoint()
    pairs = (banded.withColumnRenamed("doc_id", "a").join(banded.withColumnRenamed("doc_id", "b"), "band")
             .where("a < b").select("a", "b").distinct())
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b"))

    def verify(batches):
        for part in slices(batches, "text_a"):
            found = []
            for a, b in zip(as_bytes(part, "text_a"), as_bytes(part, "text_b")):
                left, right = np.unique(shingles(a)), np.unique(shingles(b))
                shared = len(np.intersect1d(left, right, assume_unique=True))
                found.append(shared / max(len(left) + len(right) - shared, 1))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(found, pa.float64())],
                                             ["a", "b", "jaccard"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    links = both.mapInArrow(verify, f"a {kind}, b {kind}, jaccard double").where(F.col("jaccard") >= similarity)
    return links, members
