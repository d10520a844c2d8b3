"""Token codec, packing and edited counts against the tokenizers library, over odd texts."""

from __future__ import annotations

import random
import subprocess
import sys
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from permit_analytics.llm import bpe, packing, token_counts
from permit_analytics.llm.texts import library_ids, read_tokenizer
from tests.llm.rows import empty_documents, odd_documents, prose

DEFINITION = read_tokenizer()
LIBRARY = Tokenizer.from_str(DEFINITION)


def expected(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60) | st.text("aaelnoth'! \n", max_size=80))
def test_any_text_is_encoded_and_decoded_like_the_library(text):
    codec = bpe.codec(DEFINITION)
    ids = codec.encode(text.encode())
    assert np.frombuffer(ids, "<u4").tolist() == expected(text)
    assert codec.decode(ids) == LIBRARY.decode(expected(text), skip_special_tokens=False)
    assert np.frombuffer(library_ids(DEFINITION).joined(text.encode().split()), "<u4").tolist() == expected(text)


def test_whole_tables_are_encoded(spark):
    docs = odd_documents(spark)
    got = sorted(((r["doc_id"] is None, r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist())
                 for r in bpe.encode_documents(docs, DEFINITION).collect())
    assert got == sorted(((r["doc_id"] is None, r["doc_id"]), expected(r["text"])) for r in docs.collect())
    assert bpe.encode_documents(empty_documents(spark), DEFINITION).count() == 0


def test_packed_pieces_rebuild_every_document(spark):
    docs = odd_documents(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    docs = docs.unionByName(spark.createDataFrame([(100 + i, prose(i, 5 + 7 * i)) for i in range(300)],
                                                  "doc_id bigint, text string"), allowMissingColumns=True)
    pieces = packing.pack_documents(docs, DEFINITION).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist(), p["doc_tokens"]))
        of_sequence[p["sequence_id"]].append((p["offset"], len(p["ids"]) // 4))
    for row in docs.collect():
        parts = sorted(of_doc[row["doc_id"]])
        ids = [i for _, part, _ in parts for i in part]
        assert ids == [*expected(row["text"]), packing.END_OF_DOCUMENT]
        assert all(n == len(ids) for *_, n in parts)
    padding = 0
    for spans in of_sequence.values():
        at = 0
        for offset, size in sorted(spans):
            assert offset == at
            at += size
        assert at <= packing.SEQUENCE_TOKENS
        padding += 0 if at & (at - 1) == 0 else packing.SEQUENCE_TOKENS - at
    assert padding < 0.01 * sum(len(p["ids"]) / 4 for p in pieces)
    assert packing.pack_documents(empty_documents(spark), DEFINITION).count() == 0


# One task at a time, so that encoding, packing and the last look share one Python worker.
ONE_WORKER = """
from pyspark.sql import SparkSession
from permit_analytics.llm import packing, texts

def look(batches):
    import pyarrow as pa
    for _ in batches:
        yield pa.RecordBatch.from_pydict({"encoders": [texts.library_ids.cache_info().currsize]})

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string").coalesce(1)
definition = texts.read_tokenizer()
encoded = docs.mapInArrow(lambda b: (texts.library_ids(definition), look(b))[1], "encoders bigint").first()[0]
pieces = packing.pack_documents(docs, definition).count()
print("found", encoded, pieces, spark.range(1).mapInArrow(look, "encoders bigint").first()[0])
spark.stop()
"""


def test_packing_frees_the_words_of_the_encoder():
    run = subprocess.run([sys.executable, "-c", ONE_WORKER], capture_output=True, text=True, check=True)
    assert "found 1 2 0" in run.stdout


def test_the_room_tree_finds_the_first_bin_with_room():
    rng, tree, room = random.Random(3), packing.RoomTree(40, 100), [100] * 64
    for _ in range(80):
        size = rng.randrange(1, 60)
        first = next((i for i, r in enumerate(room) if r >= size), None)
        if first is not None:
            assert tree.place(size) == first
            room[first] -= size


def test_counts_follow_any_edits():
    rng = random.Random(8)

    def count(text: str) -> int:
        return len(expected(text))

    for turn in range(60):
        text = prose(turn, rng.choice([0, 1, 40, 400])).replace("1", rng.choice(["", "\n", "  "]))
        tree = token_counts.CountTree(text, count)
        for _ in range(5):
            start, gone = rng.randrange(len(text) + 5), rng.choice([0, 1, 30, 600])
            added = rng.choice(["", " ", "mid", " two words ", prose(turn, 90)])
            tree.edit(start, gone, added)
            text = text[:start] + added + text[start + gone:]
            assert tree.tokens[1] == count(text)


def test_edited_counts_of_a_table(spark):
    edits = F.array(F.struct(F.lit(2).alias("start"), F.lit(3).alias("removed"), F.lit("zz").alias("inserted")))
    docs = odd_documents(spark).withColumn("edits", F.when(F.col("doc_id") != 4, edits))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in token_counts.count_after_edits(docs, DEFINITION).collect():
        text = texts[r["doc_id"]]
        after = text if r["doc_id"] in (4, None) else text[:2] + "zz" + text[5:]
        assert (r["n_tokens"], r["n_tokens_edited"]) == (len(expected(text)), len(expected(after)))
    assert token_counts.count_after_edits(docs.limit(0), DEFINITION).count() == 0


def test_a_vocabulary_that_lacks_a_symbol_is_refused():
    with pytest.raises(ValueError):
        bpe.MergeAutomaton({"a": 0}, [], "").encode("b")


def merged_in_order(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """The definition of byte-pair encoding: apply each merge in turn, from left to right."""
    parts = list(word)
    for a, b in merges:
        at = 0
        while at < len(parts) - 1:
            if parts[at:at + 2] == [a, b]:
                parts[at:at + 2] = [a + b]
            at += 1
    return parts


@pytest.mark.parametrize("seed", range(30))
def test_every_path_is_what_the_merges_give(seed):
    rng = random.Random(seed)
    tokens, merges = list("abc"), []
    while len(merges) < 25:
        a, b = rng.choices(tokens, k=2)
        if a + b not in tokens:
            tokens.append(a + b)
            merges.append((a, b))
    automaton = bpe.MergeAutomaton({t: i for i, t in enumerate(tokens)}, merges, "")
    for size in [*range(8), 50, 400]:
        word = "".join(rng.choices("abc", k=size))
        assert [tokens[i] for i in automaton.encode(word)] == merged_in_order(word, merges)


def test_null_edits_change_what_they_name(spark):
    """Null texts, edits and fields of edits have a defined result; the texts are made up."""
    schema = "doc_id bigint, text string, edits array<struct<start: int, removed: int, inserted: string>>"
    docs = spark.createDataFrame([(1, None, [(None, None, "two words")]), (2, "two words", [None, (None, 4, None)]),
                                  (3, "two words", None), (4, "two words", [(400, None, None)])], schema)
    found = {r.doc_id: (r.n_tokens, r.n_tokens_edited) for r in token_counts.count_after_edits(docs, DEFINITION).collect()}
    two, one = found[3][0], found[2][1]
    assert found == {1: (0, two), 2: (two, one), 3: (two, two), 4: (two, two)}
    assert 0 < one < two


def test_a_second_round_of_edits_encodes_only_what_changed(spark):
    texts = {i: prose(i, 3000) for i in range(5)} | {5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    stored = token_counts.count_segments(docs, DEFINITION)
    for start in (40, 9000, 9010):
        edit = F.array(F.struct(F.lit(start).alias("start"), F.lit(7).alias("removed"), F.lit("new words").alias("inserted")))
        stored = token_counts.apply_edits(stored.withColumn("edits", edit), DEFINITION).checkpoint()
        texts = {i: text[:start] + "new words" + text[start + 7:] for i, text in texts.items()}
        for row in stored.collect():
            assert (row.text, row.n_tokens_edited) == (texts[row.doc_id], len(expected(texts[row.doc_id])))
            assert sum(s.tokens for s in row.segments) == row.n_tokens_edited
            assert row.n_reencoded < 400 and (row.doc_id == 5 or row.n_tokens > 5000)
