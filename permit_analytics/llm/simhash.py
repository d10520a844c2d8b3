"""SimHash near-duplicates: fingerprints that differ in few bits are linked, and links form components.

Pairs are found by the generalised pigeonhole principle. The 64 bits are split into parts, correlated bits in the same
part, and each part i gets a threshold t_i such that the sum of (t_i + 1) exceeds the allowed distance. Two
fingerprints within that distance then agree in some part up to its threshold. Thresholds are chosen by dynamic
programming on the candidates they are expected to bring; a threshold of -1 leaves a part out. The estimate affects
speed alone: every link is found with any choice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permit_analytics.llm.components import connected_components
from permit_analytics.llm.texts import as_bytes, slices
from permit_analytics.session import checkpoint_root

BITS = 64
SEED = 42
SHINGLE_WORDS, MAX_DISTANCE = 3, 3
# Fingerprints sampled to estimate how bits correlate and how many candidates a part brings.
SAMPLE = 20_000
# A group up to this size is compared directly; a larger one is split by the same principle first.
DIRECT = 4096
# Cost of one more probe row, in compared pairs.
ROW_COST = 50


def simhash(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: each bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()  # for bytes: lowers A-Z alone and splits at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - size + 1, 1)
    spans = list(zip(starts[:last].tolist(), ends[min(size, len(words)) - 1:].tolist()))
    digest, total = xxhash.xxh64_digest, np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(spans), 1 << 16):
        hashes = b"".join([digest(joined[s:e], SEED) for s, e in spans[i:i + (1 << 16)]])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every whole text; 0 for null or wordless texts."""
    def run(batches):
        for part in slices(batches):
            values = np.array([simhash(t, shingle_words) for t in as_bytes(part)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Split the columns of a 0/1 matrix into equal parts: each part grows by the bit closest to those it has."""
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
    alike = np.abs(spread.T @ spread) / np.outer(scale, scale)
    left, out = list(range(bits.shape[1])), []
    for size in (len(c) for c in np.array_split(np.arange(bits.shape[1]), parts)):
        part = [left.pop(0)]
        while len(part) < size:
            part.append(left.pop(int(np.argmax(alike[np.ix_(part, left)].sum(axis=0)))))
        out.append(sorted(part))
    return out


def allocate(costs: list[dict[int, float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, one of each part's ``costs``, whose (t + 1) sum up to ``distance`` + 1."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for threshold, extra in part.items():
                now = used + threshold + 1
                if now <= distance + 1 and (now not in reached or cost + extra < reached[now][0]):
                    reached[now] = (cost + extra, [*chosen, threshold])
        best = reached
    return best[distance + 1]


def choose_masks(sample: np.ndarray, rows: int, distance: int) -> list[tuple[int, list[int]]]:
    """For each part in use: the mask of its bits, and the bit flips within its threshold."""
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64)
    grown = (rows / max(len(sample), 1)) ** 2
    options = []
    for count in range(2, distance + 2):
        parts = correlated_parts(bits, count)
        masks = [sum(1 << (BITS - 1 - b) for b in part) for part in parts]
        costs = []
        for part, mask in zip(parts, masks):
            values, n = np.unique(sample & np.uint64(mask), return_counts=True)
            # Chance pairs in parts too wide to show any in the sample, and the pairs that the sample does show.
            pairs = max(float((n * (n - 1.0)).sum()) / 2 * grown, rows ** 2 / 2 / 2.0 ** len(part))
            width = len(part)
            costs.append({-1: 0.0} | {t: sum(comb(width, k) for k in range(t + 1)) * (pairs + ROW_COST * rows)
                                      for t in range(distance + 1)})
        cost, thresholds = allocate(costs, distance)
        options.append((cost, count, [
            (mask, [sum(1 << (BITS - 1 - b) for b in flipped) for k in range(t + 1)
                    for flipped in combinations(part, k)])
            for part, mask, t in zip(parts, masks, thresholds) if t >= 0]))
    return min(options)[2]


def links(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Positions of linked pairs of distinct ``values`` that connect all that is within ``distance``, and no more
    pairs than it takes to connect them, except that split groups may repeat a connection."""
    if len(values) <= max(DIRECT, 1 << (distance + 1)):
        left = np.arange(len(values))
        while len(left):
            waiting, left = [left[0]], left[1:]
            while waiting and len(left):
                at = waiting.pop()
                near = np.bitwise_count(values[left] ^ values[at]) <= distance
                for other in left[near]:
                    yield at, other
                waiting += left[near].tolist()
                left = left[~near]
        return
    # Only bits that vary in the group can tell its members apart: deal them into distance + 1 parts.
    varying = int(np.bitwise_or.reduce(values) & ~np.bitwise_and.reduce(values))
    positions = [b for b in range(BITS) if varying >> b & 1]
    for part in range(distance + 1):
        keys = values & np.uint64(sum(1 << b for b in positions[part::distance + 1]))
        order = np.argsort(keys, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            if len(group) > 1:
                yield from ((group[a], group[b]) for a, b in links(values[group], distance))


def near_edges(nodes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between nodes (node, fingerprint; fingerprints distinct) that connect all near fingerprints."""
    rows = nodes.count()
    sample = nodes.select("fingerprint").sample(min(1.0, SAMPLE / max(rows, 1)), 3).limit(2 * SAMPLE).collect()
    if rows < 2 or not sample:
        return nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    masks = choose_masks(np.array([r[0] for r in sample], dtype=np.int64).view(np.uint64), rows, distance)

    def signed(value: int) -> int:
        return value - (1 << 64) if value >> 63 else value

    def keys(number: int, mask: int, flips: list[int]) -> Column:
        part = F.col("fingerprint").bitwiseAND(F.lit(signed(mask)))
        return F.transform(F.array(*[F.lit(signed(f)) for f in flips]),
                           lambda flip: F.xxhash64(F.lit(number), part.bitwiseXOR(flip)))

    probes = F.flatten(F.array(*[keys(i, mask, flips) for i, (mask, flips) in enumerate(masks)]))
    dealt = (nodes.select(F.explode(probes).alias("key"), "node", "fingerprint")
             .repartition("key").sortWithinPartitions("key", "fingerprint"))

    def link(batches):
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                now = [batch.column("key").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64),
                       batch.column("node").to_numpy()]
                rest = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
            if rest is None:
                return
            keys, values, ids = rest
            # The last key may go on in the next batch.
            edge = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            rest = [x[edge:] for x in rest]
            cuts = np.flatnonzero(np.diff(keys[:edge])) + 1
            bounds = np.concatenate([[0], cuts, [edge]])
            pairs = [(ids[s + a], ids[s + b]) for s, e in zip(bounds[:-1], bounds[1:]) if e - s > 1
                     for a, b in links(values[s:e], distance)]
            if pairs:
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.mapInArrow(link, "a bigint, b bigint").distinct()


def _with_end(batches):
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint and component_id (smallest doc_id reachable over links) of every row.

    Copies share a fingerprint and are compared once. Texts without words have fingerprint 0 and link like others.
    A row without a doc_id belongs to the component of its fingerprint; the component is null where no row has one.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    edges = near_edges(nodes.where("node IS NOT NULL"), distance)
    labels = connected_components(edges)
    components = nodes.join(labels, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id and text_key (a hash of the text) of one text for each group of near copies, that of the smallest doc_id.

    Groups link fingerprints, so different texts under one doc_id stay apart. Rows without a doc_id take no part.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.where("doc_id IS NOT NULL").select(
        F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc_id"), "text")
    nodes = fingerprints(rows, shingle_words).groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    labels = connected_components(near_edges(nodes.select("fingerprint", F.col("fingerprint").alias("node")), distance))
    return (nodes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select("first.*"))
