"""Token counts that follow edits: only the words near an edit are encoded again.

A document's words are kept in segments under a tree of sums (code points and tokens). Segments begin with white
space, where no token can span, so each has a count of its own. An edit replaces the segments it touches; where it
takes away the white space a segment began with, the segment before it is encoded again too. Then the sums on the path
to the root are brought up to date.

The segments' sizes and counts are a column that is stored beside the text, so the next round of edits starts from them
and encodes nothing else.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from permit_analytics.llm.texts import library_ids, slices

# Code points per segment, up to the next white space.
SEGMENT = re.compile(r"(?s).{1,256}[^ \t\n\r\f\v]*")
SPACES = " \t\n\r\f\v"
# Code points from which a segment is divided before it is stored.
LONG_SEGMENT = 1024


class CountTree:
    """Segments of one text with sums of their code points and tokens; node i has the children 2i and 2i + 1.

    ``known`` holds the code points and tokens of each segment, if they have been counted before.
    """

    def __init__(self, text: str, count, known: list[tuple[int, int]] | None = None):
        self.count, self.encoded = count, 0
        if known:
            ends = list(accumulate(chars for chars, _ in known))
            self.segments = [text[end - chars:end] for (chars, _), end in zip(known, ends)]
        else:
            self.segments = SEGMENT.findall(text) or [""]
        self.leaves = 1 << (len(self.segments) - 1).bit_length()
        self.segments += [""] * (self.leaves - len(self.segments))
        self.chars, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        for leaf, segment in enumerate(self.segments):
            self.chars[self.leaves + leaf] = len(segment)
            self.tokens[self.leaves + leaf] = known[leaf][1] if known and leaf < len(known) else count(segment)
        for node in range(self.leaves - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The segment that holds code point ``at``, or the end of the last one, and the place in it."""
        at, node = min(at, self.chars[1]), 1
        while node < self.leaves:
            node *= 2
            if at > self.chars[node] or at == self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.leaves, at

    def _put(self, leaf: int, segment: str) -> None:
        node = self.leaves + leaf
        self.segments[leaf], self.chars[node], self.tokens[node] = segment, len(segment), self.count(segment)
        self.encoded += self.tokens[node]
        while node > 1:
            node //= 2
            self._sum(node)

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` code points from ``start`` by ``inserted``."""
        first, left = self._find(start)
        last, right = self._find(start + removed)
        changed = self.segments[first][:left] + inserted + self.segments[last][right:]
        for leaf in range(first + 1, last + 1):
            self._put(leaf, "")
        # Boundary context: words that now run together with what stands before or after them.
        while first and changed[:1] not in SPACES:
            self._put(first, "")
            first -= 1
            changed = self.segments[first] + changed
        self._put(first, changed)

    def text(self) -> str:
        return "".join(self.segments)

    def counted(self) -> list[tuple[int, int]]:
        """Code points and tokens of each segment, to go on from; what an edit has made long is divided again."""
        found = []
        for leaf, segment in enumerate(self.segments):
            if len(segment) > LONG_SEGMENT:
                found += [(len(part), self.count(part)) for part in SEGMENT.findall(segment)]
            elif segment:
                found.append((len(segment), self.tokens[self.leaves + leaf]))
        return found


SEGMENTS = "array<struct<chars: int, tokens: int>>"


def _map_texts(docs: DataFrame, columns: list[str], work, definition: str, result: str) -> DataFrame:
    """Apply ``work(count, text, ...)`` to the named columns of each row; its results follow the doc_id."""
    fields = [field.split(" ", 1) for field in result.split("; ")]
    schema = StructType([docs.schema["doc_id"], *(StructField(name, DataType.fromDDL(kind)) for name, kind in fields)])

    def run(batches):
        encoder = library_ids(definition)

        def count(text: str) -> int:
            return len(encoder.joined(text.encode().split())) // 4

        types = [field.type for field in to_arrow_schema(schema)][1:]
        for part in slices(batches):
            out = [work(count, text or "", *others) for text, *others in zip(*(part.column(c).to_pylist() for c in columns))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out), types))], schema.names)

    return docs.select("doc_id", *columns).mapInArrow(run, schema)


def count_segments(docs: DataFrame, definition: str) -> DataFrame:
    """Encode every whole text once: doc_id, text and segments (code points and tokens of each). Null texts are empty."""
    def work(count, text):
        return text, [{"chars": c, "tokens": t} for c, t in CountTree(text, count).counted()]

    return _map_texts(docs, ["text"], work, definition, f"text string; segments {SEGMENTS}")


def apply_edits(counted: DataFrame, definition: str) -> DataFrame:
    """Edit texts whose segments have been counted (doc_id, text, segments, edits); only what an edit touches is encoded.

    ``edits`` is an array of (start, removed, inserted) in code points of the text as it then is. Null edits change
    nothing; a null start is the beginning, a null ``removed`` or ``inserted`` nothing; what lies behind the end of the
    text is ignored. Repeated rows are counted repeatedly, other columns are ignored.

    Returns doc_id, the new text and segments, from which the next edits can go on, n_tokens (before), n_tokens_edited
    and n_reencoded (tokens encoded for the edits).
    """
    def work(count, text, segments, edits):
        tree = CountTree(text, count, [(s["chars"], s["tokens"]) for s in segments or ()])
        before = tree.tokens[1]
        for edit in filter(None, edits or ()):
            tree.edit(edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "")
        known = [{"chars": c, "tokens": t} for c, t in tree.counted()]
        return tree.text(), known, before, tree.tokens[1], tree.encoded

    return _map_texts(counted, ["text", "segments", "edits"], work, definition,
                      f"text string; segments {SEGMENTS}; n_tokens bigint; n_tokens_edited bigint; n_reencoded bigint")


def count_after_edits(docs: DataFrame, definition: str) -> DataFrame:
    """Token counts of texts (doc_id, text, edits) that have not been counted before, as :func:`apply_edits` gives them."""
    return apply_edits(docs.withColumn("segments", F.lit(None).cast(SEGMENTS)), definition).drop("text", "segments")
