"""Token files are read back and compared with the tokenizers library; all texts are made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest

from permit_analytics.llm import token_files
from permit_analytics.llm.texts import BYTE_TOKENIZER_FILE, read_tokenizer
from tests.llm.rows import empty_documents, odd_documents


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(name=BYTE_TOKENIZER_FILE)


def library_rows(rows, definition):
    """doc_id, start, ids as the tokenizers library and a running sum give them."""
    from tokenizers import Tokenizer

    tokenizer, start, found = Tokenizer.from_str(definition), 0, []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_OF_DOCUMENT]
        found.append((doc_id, start, ids))
        start += len(ids)
    return found


def write(docs, definition, folder, **options):
    token_files.write_token_files(token_files.encode_in_order(docs, definition), folder,
                                  token_files.train_dictionary(docs, definition), **options)


def ids_of(row):
    return np.frombuffer(row.ids, dtype="<u4").tolist()


def test_round_trip_equals_the_library(spark, scratch_dir, definition):
    rows = [(r.doc_id, r.text) for r in odd_documents(spark).collect()]
    rows += [(100, "    x\u0085y \r\n\t z  "), (101, "it'S we'll 12½ ٣٤ é ‍👩‍🚀 <|endoftext|><|endoftext"),
             (102, "a" * 100_000), (103, " " * 100_000 + "b"), (104, "\0\x01 \x7f")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    write(docs, definition, f"{scratch_dir}/tokens")
    found = token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect()
    expected = library_rows(sorted(rows, key=lambda r: (r[0] is not None, r[0])), definition)
    assert sorted(((r.start, r.doc_id, ids_of(r)) for r in found), key=lambda r: r[0]) == [
        (start, doc_id, ids) for doc_id, start, ids in expected]
    assert all(r.n_tokens == len(ids_of(r)) for r in found)


def test_one_document_is_found_through_the_index(spark, scratch_dir, definition):
    rows = [(i, f"text number {i} " * (i % 7)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    write(docs, definition, f"{scratch_dir}/tokens", vocabulary=1 << 20)
    expected = {doc_id: (start, ids) for doc_id, start, ids in library_rows(rows, definition)}
    found = token_files.read_token_files(spark, f"{scratch_dir}/tokens", [7, 290, 999]).collect()
    assert {r.doc_id: (r.start, ids_of(r)) for r in found} == {i: expected[i] for i in (7, 290)}


def test_many_rows_with_one_id(spark, scratch_dir, definition):
    docs = spark.range(4000).selectExpr("7L AS doc_id", "concat('row ', id) AS text").repartition(4)
    write(docs, definition, f"{scratch_dir}/tokens")
    found = token_files.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    assert len(found) == 4000
    assert [r.start for r in found[1:]] == np.cumsum([r.n_tokens for r in found])[:-1].tolist()


def test_a_foreign_dictionary_is_refused(spark, scratch_dir, definition):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    write(docs, definition, f"{scratch_dir}/tokens")
    name, = (f for f in os.listdir(f"{scratch_dir}/tokens") if f.endswith(".dictionary"))
    with open(f"{scratch_dir}/tokens/{name}", "wb") as file:
        file.write(b"another dictionary")
    with pytest.raises(Exception, match="another dictionary"):
        token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect()


def test_an_empty_table(spark, scratch_dir, definition):
    write(empty_documents(spark), definition, f"{scratch_dir}/tokens")
    assert token_files.read_token_files(spark, f"{scratch_dir}/tokens").count() == 0
