"""Shared pieces of the text operators: bounded Arrow slices, word fingerprints and cached token ids."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

# Bytes of text worked on at once in a Python task.
SLICE_BYTES = 8 << 20
# Cached words of one Python worker, and the longest word worth caching.
CACHE_WORDS, CACHED_WORD_BYTES = 1_000_000, 64
# Fingerprints are quick to compute again, so fewer are kept.
CACHE_HASHES = 200_000
TOKENIZER_FILE, BYTE_TOKENIZER_FILE = "word_bpe_49k.json", "byte_bpe_50k.json"


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds at most ``max_bytes`` of ``column``, or a single row."""
    for batch in batches:
        sizes = np.array([0 if v is None else v for v in
                          pc.binary_length(batch.column(column)).to_pylist()], dtype=np.int64)
        start, total = 0, 0
        for i, size in enumerate(sizes):
            if total and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


def as_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return [v or b"" for v in batch.column(column).cast(pa.binary()).to_pylist()]


class WordCache(dict):
    """Maps a word to a computed value and forgets everything when full, so memory stays bounded."""

    def __init__(self, compute: Callable[[bytes], bytes], limit: int = CACHE_WORDS):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: bytes) -> bytes:
        value = self.compute(word)
        if len(word) <= CACHED_WORD_BYTES:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

    def joined(self, words: list[bytes]) -> bytes:
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _word_hashes() -> WordCache:
    return WordCache(xxhash.xxh64_digest, CACHE_HASHES)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit fingerprint per word."""
    return np.frombuffer(_word_hashes().joined(words), dtype=np.uint64)


def read_tokenizer(path: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer definition as text; the driver reads it, and tasks receive it with their function.

    ``path`` is the file or its folder, by default the folder named by TOKENIZER_DIR.
    """
    file = Path(path or os.environ["TOKENIZER_DIR"])
    return (file / name if file.is_dir() else file).read_text(encoding="utf-8")


class LibraryIds(WordCache):
    """Token ids (little-endian unsigned 32-bit) per white-space-free chunk, by the tokenizers library.

    The word-end vocabulary never joins text across white space, so chunks are encoded by themselves. Those not seen
    before go to the library as one text, with a NUL between them whose token shows where each ends.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        super().__init__(lambda chunk: self._encode(chunk).tobytes())
        self.mark_id, = self._encode(b"\0")

    def _encode(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, dtype="<u4")

    def joined(self, words: list[bytes]) -> bytes:
        new = [w for w in set(words) if w not in self and len(w) <= CACHED_WORD_BYTES and b"\0" not in w]
        if len(self) + len(new) > self.limit:
            self.clear()
        elif new:
            ids = self._encode(b" \0 ".join(new))
            ends = [*(4 * np.flatnonzero(ids == self.mark_id)).tolist(), 4 * len(ids)]
            packed, start = ids.tobytes(), 0
            for word, end in zip(new, ends):
                self[word] = packed[start:end]
                start = end + 4
        return super().joined(words)


@lru_cache(maxsize=1)
def library_ids(definition: str) -> LibraryIds:
    return LibraryIds(definition)


def forget_library_ids() -> None:
    """Free the encoder and its cached words, for a worker whose next tasks encode nothing."""
    if library_ids.cache_info().currsize:
        library_ids.cache_clear()
        # The encoder refers to itself, so only the collector frees it.
        gc.collect()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
