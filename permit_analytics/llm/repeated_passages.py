"""Removal of long passages that an earlier document already holds.

Every word starts a suffix of its document, and a repeat of ``window`` words is an inner node at that depth of the
suffix tree over all documents. The tree is never built whole:

* Suffixes are split by prefixes of variable length. A suffix's prefix runs up to the end of the phrase with the
  smallest hash among the phrases in its first ``window`` words. Equal passages choose the same phrase, so all
  suffixes below one deep node meet in one group, and a run of neighbouring suffixes shares its phrase and travels as
  one row.
* Each task cuts its subtrees at depth ``window``. A node is identified by a fingerprint of the words on its path, so
  sorting the fingerprints brings the leaves of each node together. A node whose leaves lie in several documents is a
  repeat, and its smallest doc_id is the copy to keep.

The first pass over the texts settles repeats among the documents of a task, so a passage copied into very many
documents reaches its group once per task, not once per copy. Where very many documents go on differently around a
shared phrase, its group is divided by the fingerprints of the windows: equal windows still meet, and no task has to
hold all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from permit_analytics.llm.texts import as_bytes, slices, word_hashes

WINDOW_WORDS = 50
PHRASE_WORDS = 8
# Words of text whose suffixes are compared before they leave a task, and suffixes joined per step after that.
TASK_WORDS = 1_000_000
# Windows wanted in one group at most, and the share of documents (one in so many) from which large groups are foreseen.
GROUP_WINDOWS = 1_000_000
COUNTED_SHARE = 8
# Low bits that hold a position while phrases compete for the smallest hash.
POSITION_BITS = 26

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def path_labels(words: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Fingerprints of every run of that many consecutive words, for each size."""
    n = len(words)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, n))])
    shift = _powers(_INVERSE, n)
    return [_mixed((sums[k:] - sums[:n + 1 - k]) * shift[:n + 1 - k]) for k in sizes]


def leading_phrases(phrases: np.ndarray, reach: int) -> np.ndarray:
    """For each position, where the smallest of the next ``reach`` phrases starts; the first one on a tie."""
    low = np.uint64((1 << POSITION_BITS) - 1)
    best = (phrases & ~low) | np.arange(len(phrases), dtype=np.uint64)
    span = 1
    while 2 * span <= reach:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if span < reach:
        best = np.minimum(best[:len(best) - (reach - span)], best[reach - span:])
    return (best & low).astype(np.int64)


def _repeated(labels: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Marks the leaves whose node also has a leaf of a smaller owner."""
    order = np.lexsort((owners, labels))
    first = np.concatenate([[True], np.diff(labels[order]) != 0])
    least = owners[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    out = np.empty(len(order), dtype=bool)
    out[order] = owners[order] > least
    return out


def _runs(*same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end positions of the stretches in which no array changes."""
    cuts = np.flatnonzero(np.logical_or.reduce(same)) + 1
    return np.concatenate([[0], cuts]).astype(np.int64), np.concatenate([cuts, [len(same[0]) + 1]]).astype(np.int64)


_FIELDS = ["group", "doc_id", "text_key", "start", "n", "labels"]
_LEAVES = "group bigint, doc_id bigint, text_key bigint, start bigint, n bigint, labels binary"


def _divided(phrases: np.ndarray, labels: np.ndarray, parts: dict[int, int]) -> np.ndarray:
    """The group of each window: its phrase or, for a phrase in ``parts``, one of that many (a power of two) parts."""
    if not parts:
        return phrases
    large = np.sort(np.array(list(parts), dtype=np.int64).view(np.uint64))
    masks = np.array([parts[int(p)] - 1 for p in large.view(np.int64)], dtype=np.uint64)
    at = np.minimum(np.searchsorted(large, phrases), len(large) - 1)
    return np.where(large[at] == phrases, _mixed(phrases + (labels & masks[at]) * np.uint64(_BASE)), phrases)


def _suffixes(doc_ids: list[int], keys: list[int], words: list[np.ndarray], window: int,
              parts: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Rows for one load of documents: repeats settled here (no labels), and the other suffixes for their groups."""
    phrase_words = min(PHRASE_WORDS, window)
    flat = np.concatenate(words)
    lengths = np.array([len(w) for w in words])
    ends = np.repeat(np.cumsum(lengths), lengths)
    labels, phrases = path_labels(flat, (window, phrase_words))
    lead = leading_phrases(phrases, window - phrase_words + 1)
    at = np.flatnonzero(np.arange(len(labels)) + window <= ends[:len(labels)])  # windows inside one document
    labels, lead = labels[at], lead[at]
    row = np.repeat(np.arange(len(words)), lengths)[at]
    first = (np.cumsum(lengths) - lengths)[row]
    owner, key = np.array(doc_ids, dtype=np.int64), np.array(keys, dtype=np.int64)
    settled = _repeated(labels, owner[row])
    group = np.where(settled, np.uint64(0), _divided(phrases[lead], labels, parts))
    starts, stops = _runs(np.diff(at) != 1, np.diff(row) != 0, np.diff(group) != 0, np.diff(settled))
    # The whole label travels: a phrase shared by very many documents brings millions of different windows together.
    sent = labels.astype("<u8")
    # Settled rows need no group, so they are spread over all tasks.
    spread = _mixed(owner[row].view(np.uint64) * np.uint64(_BASE) + at.astype(np.uint64))
    group = np.where(settled, spread, group).view(np.int64)
    for i in range(0, len(starts), 50_000):
        s, e = starts[i:i + 50_000], stops[i:i + 50_000]
        yield pa.RecordBatch.from_arrays([
            pa.array(group[s]), pa.array(owner[row[s]]), pa.array(key[row[s]]),
            pa.array(at[s] - first[s]), pa.array(e - s),
            pa.array([None if done else sent[a:b].tobytes() for a, b, done in zip(s, e, settled[s])], pa.binary())],
            _FIELDS)


def _grouped(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray | list]]:
    """Columns of rows sorted by group, in loads that never divide a group."""
    rest: pa.Table | None = None
    for batch in batches:
        rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        groups = rest.column("group").to_numpy()
        edge = int(np.searchsorted(groups, groups[-1]))
        if edge and rest.nbytes > 32 << 20:
            yield rest.slice(0, edge)
            rest = rest.slice(edge)
    if rest is not None and rest.num_rows:
        yield rest


def _deep_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats (doc_id, text_key, start, n) among the suffixes of each group, besides those settled before."""
    for load in _grouped(batches):
        columns = {c: load.column(c).to_numpy() for c in _FIELDS[:-1]}
        done = load.column("labels").is_null().to_numpy()
        ids, keys, starts, sizes = (columns[c][done] for c in ("doc_id", "text_key", "start", "n"))
        if not done.all():
            open_ = {c: v[~done] for c, v in columns.items()}
            label = np.frombuffer(b"".join(load.column("labels").drop_null().to_pylist()), dtype="<u8")
            row = np.repeat(np.arange(len(open_["n"])), open_["n"])
            start = open_["start"][row] + np.arange(len(row)) - (np.cumsum(open_["n"]) - open_["n"])[row]
            found = np.flatnonzero(_repeated(label, open_["doc_id"][row]))
            if len(found):
                s, e = _runs(np.diff(start[found]) != 1, np.diff(row[found]) != 0)
                lead = found[s]
                ids, keys = (np.concatenate([a, open_[c][row[lead]]]) for a, c in ((ids, "doc_id"), (keys, "text_key")))
                starts, sizes = np.concatenate([starts, start[lead]]), np.concatenate([sizes, e - s])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, keys, starts, sizes)],
                                         ["doc_id", "text_key", "start", "n"])


def _exploded(texts: DataFrame, window: int, parts: dict[int, int]) -> DataFrame:
    def explode(batches):
        ids, keys, words, total = [], [], [], 0
        for part in slices(batches):
            for doc_id, key, text in zip(part.column("doc_id").to_pylist(), part.column("text_key").to_pylist(),
                                         as_bytes(part)):
                found = text.split()
                if len(found) < window:
                    continue
                if words and total + len(found) > TASK_WORDS:
                    yield from _suffixes(ids, keys, words, window, parts)
                    ids, keys, words, total = [], [], [], 0
                ids.append(doc_id)
                keys.append(key)
                words.append(word_hashes(found))
                total += len(found)
        if words:
            yield from _suffixes(ids, keys, words, window, parts)

    return texts.mapInArrow(explode, _LEAVES)


def grouped_suffixes(docs: DataFrame, window: int = WINDOW_WORDS, group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """All suffixes with the group in which each meets its equals.

    Some of the documents are counted first, to divide the phrases that would bring more than about ``group_windows``
    windows together. The count decides only how windows are spread, never which are compared.
    """
    texts = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
             .select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text"))
    counted = texts.where(F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(COUNTED_SHARE)) == 0)
    large = (_exploded(counted, window, {}).where("labels IS NOT NULL").groupBy("group").agg(F.sum("n").alias("n"))
             .where(F.col("n") * COUNTED_SHARE > group_windows).collect())
    parts = {r["group"]: 1 << (r["n"] * COUNTED_SHARE // group_windows).bit_length() for r in large}
    return _exploded(texts, window, parts)


def find_repeats(docs: DataFrame, window: int = WINDOW_WORDS, group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """Windows that also start in a document with a smaller doc_id, as stretches of consecutive window starts.

    Returns doc_id, text_key (a hash of the text), start and n. Rows without a doc_id take no part.
    """
    return (grouped_suffixes(docs, window, group_windows).repartition("group").sortWithinPartitions("group")
            .mapInArrow(_deep_nodes, "doc_id bigint, text_key bigint, start bigint, n bigint"))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Drop every word that lies in a window of words which also starts in a document with a smaller doc_id.

    Returns the ``keep`` columns, n_words, n_removed and kept (the words left, one space between them). Null texts
    have no words. Rows without a doc_id keep all words; repeated rows are treated alike.
    """
    covers = (find_repeats(docs, window).groupBy("doc_id", "text_key")
              .agg(F.collect_set(F.struct("start", "n")).alias("_covers"))
              .withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"}))
    rows = docs.select(*keep, F.col("text").alias("_text"), F.col("doc_id").cast("bigint").alias("_id"))
    joined = (rows.join(covers, (F.col("_id") == F.col("_doc_id")) & (F.xxhash64("_text") == F.col("_text_key")), "left")
              .select(*keep, "_text", "_covers"))

    def cut(batches):
        for part in slices(batches, "_text"):
            counts, removed, kept = [], [], []
            for text, covers_ in zip(as_bytes(part, "_text"), part.column("_covers").to_pylist()):
                words = text.split()
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                for cover in covers_ or ():
                    gone[cover["start"]] += 1
                    gone[cover["start"] + cover["n"] + window - 1] -= 1
                stays = np.cumsum(gone)[:-1] == 0
                left = [words[i] for i in np.flatnonzero(stays)] if covers_ else words
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], [*keep, "n_words", "n_removed", "kept"])

    schema = StructType([*(docs.schema[c] for c in keep), StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept", StringType())])
    return joined.mapInArrow(cut, schema)
