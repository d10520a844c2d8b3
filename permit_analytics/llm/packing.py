"""Packing of tokenized documents into fixed-length training sequences.

Documents are dealt at random into groups, and each group is packed on its own: first-fit decreasing, with a
tournament tree over the bins' free room that finds the first bin with enough of it in a logarithmic number of
steps. Bins left with notable room are emptied again and their contents cut to fill whole sequences; what then
remains of a group is cut at powers of two, lengths that need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permit_analytics.llm.texts import as_bytes, forget_library_ids, library_ids, slices

SEQUENCE_TOKENS = 4096
# Tokens packed together; bounds the memory of a task.
GROUP_TOKENS = 4_000_000
# A bin with at most this share of free room stays as it is.
ROOM_LEFT = 1 / 128
END_OF_DOCUMENT = 2

Piece = tuple[int, int, int]  # row, first id, number of ids


class RoomTree:
    """Tournament tree of free room: each inner node holds the larger room of its two children."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put ``size`` into the first bin that has room for it and return the bin."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        room[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def pack_group(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[Piece]]:
    """Pack rows of at most ``capacity`` ids each; returns the pieces of every sequence in order."""
    order = sorted(range(len(lengths)), key=lambda row: -lengths[row])
    tree = RoomTree(len(lengths), capacity)
    bins: dict[int, list[Piece]] = {}
    for row in order:
        if lengths[row]:
            bins.setdefault(tree.place(lengths[row]), []).append((row, 0, lengths[row]))
    filled, loose = [], []
    for number, pieces in bins.items():
        if tree.room[tree.leaves + number] <= capacity * ROOM_LEFT:
            filled.append(pieces)
        else:
            loose += pieces
    return filled + list(_cut(loose, capacity))


def _cut(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Fill sequences one after another, then powers of two, cutting pieces where a sequence is full."""
    left = sum(size for _, _, size in pieces)
    waiting = pieces[::-1]
    while left:
        room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            row, start, size = waiting.pop()
            taken = min(size, room)
            sequence.append((row, start, taken))
            if taken < size:
                waiting.append((row, start + taken, size - taken))
            room -= taken
        yield sequence


def pack_documents(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, seed: int = 5) -> DataFrame:
    """Pack every document's ids, each followed by the end-of-document id, into sequences of ``capacity`` ids.

    Returns one row per piece: doc_id, start (ids of the document before it), ids (binary, little-endian unsigned
    32-bit), doc_tokens, sequence_id and offset (position in the sequence). Null and empty texts are one end id.
    Rows are packed as they come, so repeated rows are packed repeatedly; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Ids travel as two bytes each where the vocabulary allows it.
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def tokenize(batches):
        encoder = library_ids(definition)
        for part in slices(batches, max_bytes=2 << 20):
            rows = [np.frombuffer(encoder.joined(text.split()) + end, dtype="<u4") for text in as_bytes(part)]
            cuts = [(i, s) for i, ids in enumerate(rows) for s in range(0, len(ids), capacity)]
            small = all(int(ids.max()) < 1 << 16 for ids in rows)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array([i for i, _ in cuts], pa.int64())),
                pa.array([s for _, s in cuts], pa.int64()),
                pa.array([len(rows[i]) for i, _ in cuts], pa.int64()),
                pa.array([small] * len(cuts), pa.bool_()),
                pa.array([rows[i][s:s + capacity].astype("<u2" if small else "<u4").tobytes() for i, s in cuts],
                         pa.binary())], ["doc_id", "first", "doc_tokens", "small", "ids"])

    def pack(batches):
        # Workers are reused: this one may still hold the words of the encoding tasks, which all ended before.
        forget_library_ids()
        task, group, tokens, number = TaskContext.get().partitionId() << 36, [], 0, 0

        def packed():
            nonlocal number
            out = []
            for sequence in pack_group([len(ids) for *_, ids in group], capacity):
                offset = 0
                for row, start, size in sequence:
                    doc_id, first, doc_tokens, ids = group[row]
                    out.append((doc_id, first + start, ids[start:start + size].astype("<u4").tobytes(), doc_tokens,
                                task + number, offset))
                    offset += size
                number += 1
            for i in range(0, len(out), 1000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out[i:i + 1000]), types)],
                    ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        types = None
        for batch in batches:
            types = types or [batch.schema.field("doc_id").type, pa.int64(), pa.binary(), pa.int64(), pa.int64(),
                              pa.int64()]
            columns = [batch.column(c).to_pylist() for c in ("doc_id", "first", "doc_tokens", "small", "ids")]
            for doc_id, first, doc_tokens, small, ids in zip(*columns):
                group.append((doc_id, first, doc_tokens, np.frombuffer(ids, dtype="<u2" if small else "<u4")))
                tokens += len(group[-1][3])
                if tokens >= GROUP_TOKENS:
                    yield from packed()
                    group, tokens = [], 0
        if group:
            yield from packed()

    pieces = docs.select("doc_id", "text").mapInArrow(
        tokenize, f"doc_id {kind}, first bigint, doc_tokens bigint, small boolean, ids binary")
    # The order inside a task fixes its groups, so a task that runs again packs the same sequences.
    dealt = (pieces.withColumn("deal", F.xxhash64(F.lit(seed), "doc_id", "first"))
             .repartition("deal").sortWithinPartitions("deal", "doc_id", "first", "ids").drop("deal"))
    return dealt.mapInArrow(pack, f"doc_id {kind}, start bigint, ids binary, doc_tokens bigint, "
                                  "sequence_id bigint, offset bigint")
