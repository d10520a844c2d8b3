"""Near-duplicate groups, repeated passages and MinHash against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from permit_analytics.llm import minhash, repeated_passages, simhash
from permit_analytics.llm.components import connected_components
from tests.llm.rows import empty_documents, odd_documents, prose


def test_fingerprints_count_every_shingle():
    for text in ("", "One", "one TWO", prose(4, 300), "x " * 9):
        words = text.lower().split()
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text.encode()) == bits


@pytest.mark.parametrize("count", [2, 300, 6000])
def test_links_connect_what_is_near(count):
    rng = random.Random(count)
    values = [rng.getrandbits(64) for _ in range(count // 3 + 1)]
    while len(set(values)) < count:
        values.append(rng.choice(values) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values = np.array(sorted(set(values)), dtype=np.uint64)
    label = list(range(len(values)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in simhash.links(values, 3):
        assert int(values[a] ^ values[b]).bit_count() <= 3
        label[max(root(a), root(b))] = min(root(a), root(b))
    for i in range(0, len(values), max(1, count // 100)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3):
            assert root(i) == root(int(j))


def test_thresholds_are_the_cheapest_that_suffice():
    costs = [{-1: 0, 0: 5, 1: 50}, {-1: 0, 0: 1, 1: 3}, {-1: 0, 0: 9, 1: 10}]
    assert simhash.allocate(costs, 3) == (13, [-1, 1, 1])


def test_near_copies_share_the_smallest_id(spark):
    docs = odd_documents(spark)
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    marks = {r["doc_id"]: simhash.simhash((r["text"] or "").encode()) for r in docs.collect()}
    assert got[0] == got[1] == got[2] == 0 and got[None] == got[4]
    for a, mark in marks.items():
        for b, other in marks.items():
            if (mark ^ other).bit_count() <= 3:
                assert got[a] == got[b]
    assert simhash.near_duplicates(empty_documents(spark)).count() == 0


def test_components_of_paths_rings_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100)] + [(200, i) for i in range(201, 230)]
    edges += [(300, 300), (5, 4)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == ({i: 0 for i in range(1, 41)} | {101: 100, 102: 100} | {i: 200 for i in range(201, 230)})


@pytest.mark.parametrize("window", [6, 50])
def test_passages_are_removed_as_by_brute_force(spark, window):
    rng = random.Random(window)
    base = [prose(i, 120).split() for i in range(4)]
    texts = {i: " ".join(sum((rng.choice(base)[(s := rng.randrange(60)):s + rng.randrange(3, 60)] for _ in range(6)), []))
             for i in range(40)}
    rows = [*texts.items(), (50, None), (51, ""), (7, texts[7]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    first: dict[tuple, int] = {}
    for i in sorted(texts, reverse=True):
        words = texts[i].split()
        first |= {tuple(words[p:p + window]): i for p in range(len(words) - window + 1)}
    for r in repeated_passages.remove_repeats(docs, window).collect():
        words = (texts[3] if r["doc_id"] is None else texts.get(r["doc_id"], "")).split()
        gone = {q for p in range(len(words) - window + 1) if r["doc_id"] is not None
                and first[tuple(words[p:p + window])] < r["doc_id"] for q in range(p, p + window)}
        assert r["kept"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r["n_words"], r["n_removed"]) == (len(words), len(gone))


def test_passages_in_odd_tables(spark):
    kept = {r["doc_id"]: r["n_removed"] for r in repeated_passages.remove_repeats(odd_documents(spark)).collect()}
    assert kept[4] == kept[None] == 0 and kept[5] == kept[6] == 60
    assert repeated_passages.remove_repeats(empty_documents(spark)).count() == 0


def _footed(spark, documents: int):
    """Documents of 140 words that have only the 30 words in their middle in common."""
    own = "array_join(transform(sequence({}, {}), i -> concat('w', id, '_', i)), ' ')"
    return spark.range(0, documents, 1, 8).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", F.expr(own.format(1, 55)), F.lit(prose(12, 30)), F.expr(own.format(56, 110))).alias("text"))


def test_a_phrase_in_very_many_documents_removes_nothing_else(spark):
    assert repeated_passages.remove_repeats(_footed(spark, 20_000)).where("n_removed > 0").count() == 0


def test_large_groups_are_divided_and_equal_windows_still_meet(spark):
    docs = _footed(spark, 2_000)
    docs = docs.union(docs.where("doc_id % 100 = 0").select(F.col("doc_id") + 5_000, F.concat_ws(" ", F.lit("new"), "text")))
    groups = (repeated_passages.grouped_suffixes(docs, group_windows=1_000).where("labels IS NOT NULL")
              .groupBy("group").agg(F.sum("n").alias("n")))
    assert groups.agg(F.max("n")).first()[0] < 2_000
    found = repeated_passages.find_repeats(docs.repartition(7), group_windows=1_000).groupBy("doc_id").agg(F.sum("n")).collect()
    assert {tuple(r) for r in found} == {(i + 5_000, 140 - 50 + 1) for i in range(0, 2_000, 100)}


def test_minhash_links_are_exact(spark):
    base = prose(9, 200)
    rows = [(1, base), (2, base), (3, base + " one more end"), (4, prose(10, 200)), (5, None), (6, "")]
    links, members = minhash.similar_pairs(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = links.collect()
    assert [(r["a"], r["b"]) for r in found] == [(1, 3)]
    assert found[0]["jaccard"] == pytest.approx(196 / 199)
    assert {r["doc_id"]: r["text_id"] for r in members.collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5}


def test_likeness_estimates_the_similarity(spark):
    words = prose(11, 900).split()
    docs = odd_documents(spark).select("doc_id", "text", F.lit(" ".join(words[:600])).alias("a"),
                                       F.lit(" ".join(words[300:])).alias("b"))
    marked = minhash.fingerprint_columns(docs, ["text", "a", "b"])
    got = marked.select(minhash.likeness(F.col("a"), F.col("b")), minhash.likeness(F.col("text"), F.col("text"))).first()
    assert got[0] == pytest.approx(1 / 3, abs=0.15) and got[1] == 1.0
