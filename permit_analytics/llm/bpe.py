"""Byte-pair encoding by an automaton over tokens, and decoding by its arc labels.

The merges are compiled in order. The automaton starts with one state per base symbol, each with an arc to every
symbol. The gadget of a merge ``a b -> ab``

* adds the token ``ab``: its arc starts wherever an arc ``a`` starts, and its state begins as a copy of ``b``'s;
* takes the arc ``b`` away from the state of ``a``, because that pair is now always merged.

A path through the finished automaton is exactly a sequence of tokens that no merge would change, and each word has
one such path. States are kept as "a copy of that state as of this merge" instead of copied arc lists, so compiling
takes one step per merge, and an arc is looked up once and then stored in the transition table.

Since every beginning of a word has one path too, a word is read once from left to right: at each symbol, one of the
tokens that end there continues the path of the symbols before it. Nothing is tried and taken back. A second table, over
the symbols, names the tokens that end at each position.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from permit_analytics.llm.texts import WordCache, as_bytes, slices

# Stands for the end-of-word suffix inside the automaton; the byte alphabet has no line feed.
END = "\n"
TABLE_ARCS = 4_000_000
NEVER = 1 << 60


class MergeAutomaton:
    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        def inner(token: str) -> str:
            return token.removesuffix(suffix) + END if suffix and token.endswith(suffix) else token

        self.end = END if suffix else ""
        self.ids = {inner(token): i for token, i in vocab.items()}
        self.sizes = {i: len(token) for token, i in self.ids.items()}
        # Per token: the token whose exits its state copied, or whose entries its arc copied, and at which merge.
        self.exits: dict[int, tuple[int, int]] = {}
        self.entries: dict[int, tuple[int, int]] = {}
        # Arcs taken away, with the number of the merge that did it.
        self.removed: dict[int, dict[int, int]] = {}
        self.table: dict[tuple[int, int], bool] = {}
        # Recognises, symbol by symbol, the tokens that end at each position: base symbols, and what merges make.
        self.endings = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if len(token.removesuffix(self.end)) == 1:
                self.endings.add_word(token, (i, len(token)))
        for step, (a, b) in enumerate(merges):
            self._add_gadget(step, inner(a), inner(b))
        self.endings.make_automaton()

    def _add_gadget(self, step: int, a: str, b: str) -> None:
        first, second, merged = self.ids[a], self.ids[b], self.ids[a + b]
        if a not in self.endings or b not in self.endings or not self._has_arc(first, second):
            return  # earlier merges never leave this pair side by side
        self.endings.add_word(a + b, (merged, len(a + b)))
        self.exits[merged] = (second, step)
        self.entries[merged] = (first, step)
        self.removed.setdefault(first, {})[second] = step

    def _has_arc(self, state: int, token: int) -> bool:
        origin, before = state, NEVER
        while True:
            gone = self.removed.get(origin)
            if gone:
                entry, until = token, NEVER
                while True:
                    step = gone.get(entry)
                    if step is not None and step < before and step <= until:
                        return False
                    if entry not in self.entries:
                        break
                    entry, until = self.entries[entry]
            if origin not in self.exits:
                return True
            origin, before = self.exits[origin]

    def arc(self, state: int, token: int) -> bool:
        key = (state, token)
        found = self.table.get(key)
        if found is None:
            if len(self.table) >= TABLE_ARCS:
                self.table.clear()
            found = self.table[key] = self._has_arc(state, token)
        return found

    def encode(self, word: str) -> list[int]:
        """The ids on the word's only path, whose last token is known at every position once it is read."""
        text = word + self.end
        last: list[int | None] = [None] * (len(text) + 1)
        for end, (token, size) in self.endings.iter(text):
            end += 1
            if last[end] is None and (end == size or (
                    (before := last[end - size]) is not None and self.arc(before, token))):
                last[end] = token
        path, at = [], len(text)
        while at:
            if (token := last[at]) is None:
                raise ValueError("the vocabulary lacks a symbol of the word")
            path.append(token)
            at -= self.sizes[token]
        return path[::-1]


class BpeCodec:
    """Encodes and decodes whole texts with a vocabulary file; normalising and pre-splitting follow the file."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model = spec["model"]
        tokenizer = Tokenizer.from_str(definition)
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        labels = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.labels = [labels.get(i, "") for i in range(max(labels) + 1)]
        self.words = WordCache(self._encode_word)
        self.chunks = WordCache(self._encode_chunk)

    def _encode_word(self, word: bytes) -> bytes:
        return np.array(self.automaton.encode(word.decode()), dtype="<u4").tobytes()

    def _encode_chunk(self, chunk: bytes) -> bytes:
        out = []
        text = chunk.decode()
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], dtype="<u4").tobytes())
            elif part:
                out += [self.words[w.encode()] for w, _ in self.split(self.normalize(part))]
        return b"".join(out)

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers. No token spans white space."""
        return self.chunks.joined(text.split())

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs taken, one space between them: the file names no decoder that would join them."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def codec(definition: str) -> BpeCodec:
    return BpeCodec(definition)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Encode and decode each whole text.

    Returns doc_id, ids (binary, little-endian unsigned 32-bit) and decoded. Null and empty texts have no ids and an
    empty decoded text; repeated rows give repeated rows; other columns of ``docs`` are ignored.
    """
    def run(batches):
        bpe = codec(definition)
        for part in slices(batches, max_bytes=1 << 20):
            ids = [bpe.encode(text) for text in as_bytes(part)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")
