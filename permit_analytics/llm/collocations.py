"""Phrases whose words keep company far more often than they stand alone, per language.

Words and phrases are known by 64-bit fingerprints. Each hash partition keeps a Misra-Gries summary of its phrases: with
more counters than its occurrences divided by the threshold, no phrase that reaches the threshold can be lost. What
survives is marked in a bitmap of fixed size. Phrases of three and four words are summarized only where all their word
pairs survived. A last pass over the texts counts the marked phrases exactly, by their spelling.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permit_analytics.llm.texts import as_bytes, slices
from permit_analytics.session import new_run_folder
from permit_analytics.sources.sinks import write_table

LONGEST = 4
THRESHOLD = 30
UNKNOWN = "und"
SPACE, BREAK = 0x20, 0xFF  # UTF-8 text holds no 0xFF
_PUNCTUATION = b".,;:!?\n\x0b\x0c\r"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_PLAIN = bytes.maketrans(_UPPER + _PUNCTUATION + b"\t", _UPPER.lower() + bytes([BREAK]) * len(_PUNCTUATION) + b" ")
_WORD_END = re.compile(rb"[ \xff]")
_NEXT_WORDS = re.compile(rb"(?:[ \xff]*[^ \xff]+){0,%d}" % (LONGEST - 1))

# Bytes of text whose fingerprints are computed at once, and fingerprints collected before they leave a task.
BLOCK_BYTES, SENT_KEYS = 2 << 20, 4 << 20
# Bits of the bitmap of surviving phrases: 32 MB whatever the input. If it fills up, more is counted, nothing is lost.
FILTER_BITS = 1 << 28
# Phrase occurrences of one hash partition, on average.
PARTITION_MASS = 8 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LETTERS = np.frombuffer(b"".join(xxhash.xxh64_digest(bytes([b])) for b in range(256)), dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number modulo 2^64, and their inverses."""
    def row(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    return (values ^ (values >> np.uint64(32))) * _MIX


class Filter:
    """A bitmap of fingerprints: what was put in is always found, little else is."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - (FILTER_BITS.bit_length() - 1))
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


class Block:
    """The words of a stretch of plain text: places, piece numbers and fingerprints.

    Phrases that begin at or after byte ``own`` belong to the next block; the words there only complete earlier ones.
    """

    def __init__(self, data: bytes, own: int, language: bytes):
        letters = np.frombuffer(data, dtype=np.uint8)
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = (letters != SPACE) & (letters != BREAK)
        edges = np.flatnonzero(np.diff(inside))
        self.data, self.starts, self.ends = data, edges[::2], edges[1::2]
        self.own = int(np.searchsorted(self.starts, own))
        self.pieces = np.cumsum(letters == BREAK)[self.starts]
        powers, inverses = _powers(1 << max(21, len(data).bit_length()))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[letters] * powers[:len(data)], out=sums[1:])
        self.words = _mixed((sums[self.ends] - sums[self.starts]) * inverses[self.starts])
        self.salt = np.uint64(xxhash.xxh64_intdigest(language))

    def phrases(self, length: int, beyond: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First words and fingerprints of the phrases of ``length`` words among this block's own, or a few beyond."""
        last = max(0, min(self.own + beyond, len(self.words) - length + 1))
        first = np.flatnonzero(self.pieces[:last] == self.pieces[length - 1:length - 1 + last])
        keys = np.full(len(first), self.salt + np.uint64(length), dtype=np.uint64)
        for step in range(length):
            keys = _mixed(keys) + self.words[first + step]
        return first, _mixed(keys)

    def possible(self, length: int, pairs: Filter | None) -> tuple[np.ndarray, np.ndarray]:
        """The phrases of ``length`` words whose word pairs may all be frequent."""
        first, keys = self.phrases(length)
        if length > 2 and pairs:
            frequent = np.zeros(len(self.words), dtype=bool)
            starts, found = self.phrases(2, beyond=length)
            frequent[starts] = pairs.holds(found)
            kept = np.logical_and.reduce([frequent[first + step] for step in range(length - 1)])
            first, keys = first[kept], keys[kept]
        return first, keys

    def spelled(self, first: int, length: int) -> bytes:
        return b" ".join(self.data[self.starts[first]:self.ends[first + length - 1]].split())


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, Block]]:
    """The texts of a batch by language, in blocks that may cut a text but no word."""
    texts: dict[str, list[bytes]] = {}
    for language, text in zip(batch.column("lang").to_pylist(), as_bytes(batch)):
        texts.setdefault(language, []).append(text)
    for language, rows in texts.items():
        data, start = bytes([BREAK]).join(rows).translate(_PLAIN), 0
        while start < len(data):
            end = _WORD_END.search(data, start + BLOCK_BYTES)
            own = end.start() if end else len(data)
            yield language, Block(data[start:_NEXT_WORDS.match(data, own).end()], own - start, language.encode())
            start = own


class Summary:
    """Misra-Gries counters: no count is too high, and none is too low by more than ``missed``."""

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else []
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(keys) else counts
        if len(self.keys) > self.capacity:
            # Taking the largest count beyond the capacity from every counter frees all but ``capacity`` of them.
            excess = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            kept = self.counts > excess
            self.keys, self.counts = self.keys[kept], self.counts[kept] - excess
            self.missed += int(excess)

    def may_reach(self, threshold: int) -> np.ndarray:
        return self.keys[self.counts + self.missed >= threshold]


def _packed(keys: np.ndarray, shift: int) -> Iterator[tuple[int, int, int, bytes, bytes, bytes]]:
    """Rows for the hash partitions: first each partition's mass, then its keys: those seen once, others, counts."""
    keys, counts = np.unique(keys, return_counts=True)
    buckets = (keys >> np.uint64(shift)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        part, times = keys[start:end], counts[start:end]
        bucket, once = int(buckets[start]), times == 1
        yield bucket, 0, int(times.sum()), b"", b"", b""
        yield bucket, 1, 0, part[once].tobytes(), part[~once].tobytes(), times[~once].tobytes()


SENT = "bucket int, part int, mass bigint, once binary, repeated binary, counts binary"


def frequent_phrases(docs: DataFrame, lengths: tuple[int, ...], mass: int, threshold: int = THRESHOLD,
                     pairs: Filter | None = None) -> Filter:
    """A filter that holds every phrase of the given lengths that occurs ``threshold`` times or more in its language.

    ``mass`` is about the number of words in ``docs`` (text, lang). With ``pairs``, only phrases whose word pairs it
    holds are looked at. The filter's size doesn't depend on the input.
    """
    spark = docs.sparkSession
    levels = min(FILTER_BITS.bit_length() - 10, max(4, (mass * len(lengths) // PARTITION_MASS).bit_length()))
    known = spark.sparkContext.broadcast(pairs.bits) if pairs else None

    def collect(batches):
        waiting, size = [], 0

        def send():
            rows = list(_packed(np.concatenate(waiting), 64 - levels))
            for at in range(0, len(rows), 500):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[at:at + 500]), types)], names)

        names = [c.split()[0] for c in SENT.split(", ")]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        for batch in slices(batches):
            for _, block in _blocks(batch):
                for length in lengths:
                    waiting.append(block.possible(length, Filter(known.value) if known else None)[1])
                    size += len(waiting[-1])
                if size >= SENT_KEYS:
                    yield from send()
                    waiting, size = [], 0
        if size:
            yield from send()

    def summarize(batches):
        width = FILTER_BITS >> levels
        current, summary, mass, keys, counts, pending = None, None, 0, [], [], 0

        def merge():
            if keys:
                summary.merge(np.concatenate(keys), np.concatenate(counts))
                keys.clear()
                counts.clear()

        def finished():
            merge()
            found = summary.may_reach(threshold) >> np.uint64(64 - (FILTER_BITS.bit_length() - 1))
            bits = np.zeros(width, dtype=bool)
            bits[(found & np.uint64(width - 1)).astype(np.int64)] = True
            return pa.RecordBatch.from_pydict(
                {"bucket": pa.array([current], pa.int32()),
                 "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

        for batch in batches:
            for bucket, part, weight, once, repeated, times in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current:
                    if summary:
                        yield finished()
                    current, summary, mass, pending = bucket, None, 0, 0
                if part == 0:
                    mass += weight
                    continue
                summary = summary or Summary(mass // threshold + 1)
                keys += [np.frombuffer(once, np.uint64), np.frombuffer(repeated, np.uint64)]
                counts += [np.ones(len(keys[-2]), np.int64), np.frombuffer(times, np.int64)]
                pending += len(keys[-1]) + len(keys[-2])
                if pending > max(summary.capacity, 1 << 20):
                    merge()
                    pending = 0
        if summary:
            yield finished()

    sent = docs.select("text", "lang").mapInArrow(collect, SENT)
    slots = (sent.repartition("bucket").sortWithinPartitions("bucket", "part")
             .mapInArrow(summarize, "bucket int, bits binary"))
    bits, width = np.zeros(FILTER_BITS >> 3, dtype=np.uint8), FILTER_BITS >> levels >> 3
    for row in slots.collect():  # the whole bitmap, of fixed size
        bits[row.bucket * width:(row.bucket + 1) * width] = np.frombuffer(row.bits, dtype=np.uint8)
    return Filter(bits)


def count_words(docs: DataFrame) -> DataFrame:
    """Words per language (lang, n)."""
    def run(batches):
        for batch in slices(batches):
            found = [(language, block.own) for language, block in _blocks(batch)]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.int64())], ["lang", "n"])

    return docs.select("text", "lang").mapInArrow(run, "lang string, n bigint").groupBy("lang").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, pairs: Filter, longer: Filter, threshold: int = THRESHOLD) -> DataFrame:
    """Exact counts of all words and phrases that occur ``threshold`` times or more (lang, phrase, f)."""
    broadcast = docs.sparkSession.sparkContext.broadcast
    short_bits, long_bits = broadcast(pairs.bits), broadcast(longer.bits)

    def run(batches):
        short, long = Filter(short_bits.value), Filter(long_bits.value)
        for batch in slices(batches):
            for language, block in _blocks(batch):
                for length in range(1, LONGEST + 1):
                    first, keys = block.possible(length, short)
                    kept = (short if length < 3 else long).holds(keys)
                    _, at, counts = np.unique(keys[kept], return_index=True, return_counts=True)
                    spelled = [block.spelled(f, length) for f in first[kept][at].tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(at), pa.string()), pa.array(spelled, pa.binary()).cast(pa.string()),
                         pa.array(counts, pa.int64())], ["lang", "phrase", "f"])

    found = docs.select("text", "lang").mapInArrow(run, "lang string, phrase string, f bigint")
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= threshold)


def _cheapest_cuts(phrases: DataFrame, counted: DataFrame) -> DataFrame:
    """Each phrase with the cut into two parts that scores lowest; among equal scores, the earliest cut."""
    part = [F.array_join(p, " ") for p in (F.slice("words", 1, F.col("k")),
                                           F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))]
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", part[0].alias("left_part"), part[1].alias("right_part"))
    for side, count in (("left_part", "l"), ("right_part", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    # Decimals: the product may pass 64 bits.
    score = F.expr("CAST(2000000 AS DECIMAL(10, 0)) * CAST(a AS DECIMAL(20, 0)) div CAST(l + r AS DECIMAL(20, 0))")
    return (cuts.withColumn("score", score).groupBy("lang", "phrase")
            .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*"))


def _inside_longer(phrases: DataFrame) -> DataFrame:
    """Phrases that mostly occur inside one longer phrase: at least four times in five."""
    size = F.size("words")
    inner = phrases.where(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
    most = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase")).agg(
        F.max("a").alias("longer"))
    wide = "DECIMAL(20, 0)"
    return phrases.join(most, ["lang", "phrase"]).where(
        F.col("longer").cast(wide) * 100 >= F.col("a").cast(wide) * 80).select("lang", "phrase")


def mine_collocations(docs: DataFrame, per_language: int, threshold: int = THRESHOLD) -> DataFrame:
    """The best-scoring phrases of two to four words in every language of ``docs`` (text, lang).

    A phrase never spans punctuation or a line break, and A-Z count as lower case. Its score is twice its count over the
    summed counts of its two parts, in millionths, at the worst place to cut it. Phrases that mostly occur inside one
    longer phrase are left out. Null texts hold no words, and a null language is ``und``; repeated rows count
    repeatedly, other columns are ignored.

    Returns lang, rank, phrase, a (its count), l and r (its parts' counts), n (words of the language) and score.
    """
    folder = new_run_folder(docs.sparkSession, "collocations")
    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    words = write_table(count_words(texts), f"{folder}/words")
    mass = words.agg(F.sum("n")).first()[0] or 0
    pairs = frequent_phrases(texts, (1, 2), mass, threshold)
    longer = frequent_phrases(texts, (3, 4), mass, threshold, pairs)
    counted = write_table(count_phrases(texts, pairs, longer, threshold), f"{folder}/phrases")
    phrases = counted.withColumn("words", F.split("phrase", " ")).withColumnRenamed("f", "a").where(F.size("words") > 1)
    scored = _cheapest_cuts(phrases, counted).join(_inside_longer(phrases), ["lang", "phrase"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language)
            .join(words, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"))
