"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is filed under its leaf. A query walks the tree best bin
first: a priority queue holds the branches seen so far, and the most promising one is opened next. How many leaves a
query visits is calibrated on sampled queries, whose true neighbours are known: visits are widened until the wanted
recall is reached. Neighbouring leaves form blocks, in which queries and vectors meet in Spark: a query goes once to each block
that holds leaves it visits, and leaves with its best vectors of all of them. A leaf with very many vectors is dealt to
as many blocks as it needs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permit_analytics.session import checkpoint_root

NEIGHBOURS = 20
RECALL = 0.97
# Vectors that the tree is fitted on and queries that the visits are calibrated on, at most.
SAMPLE_VECTORS, SAMPLE_QUERIES = 50_000, 400
BRANCHES = 8
# Sampled vectors below which a node stays a leaf.
LEAF_SAMPLE = 256
# Vectors of one block at most, and blocks at least, so that small tables are searched in parallel too.
BLOCK_ROWS, LEAST_BLOCKS = 50_000, 16
# Queries and vectors multiplied at once.
QUERY_SLICE, ROW_SLICE = 1024, 2048


class VectorTree:
    """Nodes with a centre each; ``children[i]`` lists the nodes below node i, and a leaf has none."""

    def __init__(self, sample: np.ndarray, seed: int = 1):
        self.random = np.random.default_rng(seed)
        self.centres = [sample.mean(axis=0)]
        self.children: list[list[int]] = [[]]
        self._grow(0, sample)
        self.centres = np.array(self.centres)

    def _grow(self, node: int, rows: np.ndarray) -> None:
        if len(rows) < 2 * LEAF_SAMPLE:
            return
        centres = rows[self.random.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(12):
            nearest = self._nearest(rows, centres)
            sums = [rows[nearest == k] for k in range(BRANCHES)]
            centres = np.array([s.mean(axis=0) if len(s) else c for s, c in zip(sums, centres)])
        nearest = self._nearest(rows, centres)
        parts = [(c, rows[nearest == k]) for k, c in enumerate(centres) if (nearest == k).any()]
        if len(parts) < 2:  # copies of one vector can't be told apart
            return
        for centre, part in parts:
            self.children[node].append(len(self.centres))
            self.centres.append(centre)
            self.children.append([])
            self._grow(len(self.centres) - 1, part)

    @staticmethod
    def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf each row is filed under: the closest centre at every level."""
        at = np.zeros(len(rows), dtype=np.int32)
        pending = [(0, np.arange(len(rows)))]
        while pending:
            node, members = pending.pop()
            below = np.array(self.children[node], dtype=np.int32)
            if not len(below) or not len(members):
                at[members] = node
                continue
            nearest = self._nearest(rows[members], self.centres[below])
            pending += [(int(child), members[nearest == k]) for k, child in enumerate(below)]
        return at

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if not below:
                yield node
            else:
                for score, child in zip(self.centres[below] @ query, below):
                    heapq.heappush(queue, (-score, child))


def calibrate(tree: VectorTree, rows: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
    """The fewest leaves to visit so that the ``k`` nearest of ``rows`` are found with the wanted mean recall."""
    leaves, needed = tree.leaf_of(rows), []
    for query in queries:
        order = {leaf: i for i, leaf in enumerate(tree.visit(query))}
        best = np.argsort(-(rows @ query))[:k + 1]
        needed += [order[leaf] + 1 for leaf in leaves[best]]
    return int(np.quantile(needed, recall, method="higher"))


def usable(vector: Column) -> Column:
    """Whether a vector can be searched: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def place_leaves(sizes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """The first block of each leaf and the number of blocks it is dealt to; small neighbouring leaves share one."""
    most = min(BLOCK_ROWS, -(-sum(sizes.values()) // LEAST_BLOCKS))
    places, block, filled = {}, 0, 0
    for leaf, size in sorted(sizes.items()):
        if filled and filled + size > most:
            block, filled = block + 1, 0
        parts = -(-size // most)
        places[leaf] = block, parts
        block, filled = (block, filled + size) if parts == 1 else (block + parts, 0)
    return places


class Block:
    """The vectors of one block by leaf, searched for many queries at once."""

    def __init__(self, leaves: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int):
        # Equal vectors score the same and ties go to smaller ids, so k + 1 of them are all that a query can need.
        _, vector = np.unique(rows + 0.0, axis=0, return_inverse=True)
        order = np.lexsort((ids, vector, leaves))
        repeated = (np.diff(leaves[order]) == 0) & (np.diff(vector[order]) == 0) & (np.diff(ids[order]) == 0)
        order = order[np.concatenate([[True], ~repeated])]
        place = np.arange(len(order))
        starts = np.concatenate([[True], (np.diff(leaves[order]) != 0) | (np.diff(vector[order]) != 0)])
        order = order[place - np.maximum.accumulate(np.where(starts, place, 0)) <= k]
        self.leaves, self.ids, self.rows, self.k = leaves[order], ids[order], rows[order], k

    def search(self, own: np.ndarray, queries: np.ndarray, asked: np.ndarray,
               leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, vector ids and scores of the best vectors; query ``asked[i]`` visits leaf ``leaves[i]``.

        Matrix products only narrow the choice: their rounding depends on a row's place, and equal vectors must score
        the same.
        """
        k, found = self.k, [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        best = np.full((len(own), k), -np.inf)
        order = np.argsort(leaves, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(leaves[order])) + 1):
            at, (start, end) = asked[group], np.searchsorted(self.leaves, [leaves[group[0]], leaves[group[0]] + 1])
            for i in range(start, end, ROW_SLICE):
                j = min(i + ROW_SLICE, end)
                rough = queries[at] @ self.rows[i:j].T
                rough[self.ids[i:j] == own[at, None]] = -np.inf
                top = np.concatenate([best[at], rough], axis=1)
                best[at] = np.partition(top, -k, axis=1)[:, -k:]
                query, row = np.nonzero((rough >= _floor(best[at])) & (rough > -np.inf))
                found.append((at[query], i + row, rough[query, row]))
        query, row, rough = (np.concatenate(x) for x in zip(*found))
        near = rough >= _floor(best)[query, 0]
        query, row = query[near], row[near]
        scores = np.concatenate([(self.rows[row[i:i + 65536]] * queries[query[i:i + 65536]]).sum(axis=1)
                                 for i in range(0, max(len(row), 1), 65536)])
        order = np.lexsort((self.ids[row], -scores, query))
        query, row, scores = query[order], row[order], scores[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        return own[query[kept]], self.ids[row[kept]], scores[kept]


def _floor(best: np.ndarray) -> np.ndarray:
    """The score from which on a vector may be among the best of each query, with room for rounding."""
    least = best.min(axis=1, keepdims=True)
    return np.where(np.isfinite(least), least - 1e-9 * (1 + np.abs(least)), -np.inf)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, recall: float = RECALL,
                       seed: int = 1) -> DataFrame:
    """The ``k`` nearest rows by inner product for every row of ``vectors`` (vec_id, embedding) that is a query.

    Returns query_id, rank (from 1), vec_id and score. A row is no neighbour of its own vec_id; ties go to the smaller
    vec_id. Vectors that are null, all zero or hold a null or non-finite component take no part, nor do rows without a
    vec_id. All vectors must have one length. With fewer than ``k`` others, all are returned.
    """
    checkpoint_root(vectors.sparkSession)
    rows = (vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
            .select(F.col("vec_id").cast("bigint"), "embedding", is_query.alias("is_query")))
    count = rows.count()
    result = "query_id bigint, vec_id bigint, score double"
    if not count:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = rows.sample(min(1.0, SAMPLE_VECTORS / count), seed).limit(2 * SAMPLE_VECTORS).toArrow()
    sampled = _matrix(sample.column("embedding").combine_chunks()) if sample.num_rows else np.ones((1, 1))
    tree = VectorTree(sampled, seed)
    picked = np.random.default_rng(seed).permutation(len(sampled))[:SAMPLE_QUERIES]
    visits = calibrate(tree, sampled, sampled[picked], k, recall) if sample.num_rows else 1
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def file(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shared.value.leaf_of(_matrix(batch.column("embedding"))))],
                [*batch.schema.names, "leaf"])

    kind = rows.schema["embedding"].dataType.simpleString()
    filed = rows.mapInArrow(file, f"vec_id bigint, embedding {kind}, is_query boolean, leaf int").checkpoint()
    # One row per leaf; the tree has a bounded number of them.
    places = place_leaves({r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()})
    blocks = max(first + parts for first, parts in places.values())
    placed = rows.sparkSession.createDataFrame([(leaf, *place) for leaf, place in places.items()],
                                               "leaf int, first int, parts int")
    block = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    stored = filed.join(F.broadcast(placed), "leaf").select(
        block.alias("block"), F.lit(False).alias("asks"), F.array("leaf").alias("leaves"), "vec_id", "embedding")

    def walk(batches):
        for batch in batches:
            queries = _matrix(batch.column("embedding"))
            for i in range(0, len(queries), QUERY_SLICE):
                at, where, leaves = [], [], []
                for j, query in enumerate(queries[i:i + QUERY_SLICE], i):
                    by_block: dict[int, list[int]] = {}
                    for leaf in islice(shared.value.visit(query), visits):
                        first, parts = places.get(leaf, (0, 0))
                        for number in range(first, first + parts):
                            by_block.setdefault(number, []).append(leaf)
                    at += [j] * len(by_block)
                    where += by_block
                    leaves += by_block.values()
                took = pa.array(at, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(where, pa.int32()), pa.array([True] * len(at), pa.bool_()),
                     pa.array(leaves, pa.list_(pa.int32())), batch.column("vec_id").take(took),
                     batch.column("embedding").take(took)], ["block", "asks", "leaves", "vec_id", "embedding"])

    layout = f"block int, asks boolean, leaves array<int>, vec_id bigint, embedding {kind}"
    asked = filed.where("is_query").select("vec_id", "embedding").mapInArrow(walk, layout)

    def search(batches):
        place, held, block = None, [], None
        for batch in batches:
            numbers, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asks"))
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(start, end - start)
                if numbers[start] != place:
                    place, held, block = numbers[start], [], None
                if not asks[start]:
                    held.append((part.column("leaves").flatten().to_numpy(), part.column("vec_id").to_numpy(),
                                 _matrix(part.column("embedding"))))
                    continue
                if block is None:
                    if not held:  # no vector of the leaf was dealt to this block
                        continue
                    block, held = Block(*(np.concatenate(x) for x in zip(*held)), k), []
                for i in range(0, part.num_rows, QUERY_SLICE):
                    some = part.slice(i, QUERY_SLICE)
                    leaves = some.column("leaves")
                    asked_by = np.repeat(np.arange(some.num_rows), pc.list_value_length(leaves).to_numpy())
                    found = block.search(some.column("vec_id").to_numpy(), _matrix(some.column("embedding")), asked_by,
                                         leaves.flatten().to_numpy())
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    met = (stored.unionByName(asked).repartition(blocks, "block")
           .sortWithinPartitions("block", "asks").mapInArrow(search, result))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
