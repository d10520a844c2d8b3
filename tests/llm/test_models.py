"""Languages, personal data, shards and vector search: held-out accuracy, brute force and odd rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from permit_analytics.llm import language_id, private_data, sharding, vector_search
from tests.llm.rows import empty_documents, odd_documents

ENGLISH = "the house and the garden with those three things that were there when she thought of it"
GERMAN = "das haus und der garten mit den drei dingen die dort waren als sie daran gedacht hat"


def test_languages_are_told_apart(spark):
    rows = [(i, " ".join(text.split()[i % 5:][:9]), lang) for i in range(20) for text, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    model = language_id.train(spark.createDataFrame([*rows, (99, "12 34", "en"), (98, None, "fr")],
                                                    "doc_id bigint, text string, lang string"))
    assert model.languages == ("de", "en")
    names, scores = language_id.predict(["with the things", "GEDACHT UND GARTEN!!", "42 ?!", ""], model)
    assert names == ["en", "de", "und", "und"]
    assert (scores[:2] > 0.5).all() and (scores[2:] == 0).all()


def test_very_long_texts_score_like_short_ones(spark, monkeypatch):
    rows = [(i, text, lang) for i in range(4) for text, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train(docs)
    texts = [GERMAN, "tee", ENGLISH * 3, "", GERMAN * 2]
    names, scores = language_id.predict(texts, model)
    monkeypatch.setattr(language_id, "LONG_TEXT", 40)
    found, found_scores = language_id.predict(texts, model)
    assert found == names and np.allclose(scores, found_scores, atol=0.01)


def test_every_row_gets_a_language(spark):
    docs = odd_documents(spark)
    got = language_id.identify(docs, language_id.train(docs), ("doc_id", "score", "kind")[:1])
    assert {r["doc_id"]: r["lang_pred"] for r in got.collect() if r["doc_id"] in (0, 1, 2, 7, 8)} == {
        0: "und", 1: "und", 2: "und", 7: "und", 8: "xx"}
    nothing = language_id.train(empty_documents(spark))
    assert {r["lang_pred"] for r in language_id.identify(docs, nothing).collect()} == {"und"}


# Made-up personal data: reserved names, documentation addresses and numbers without an owner.
PRIVATE = [
    ("write to a.b+c@mail.example.com.", "email:9:31"),
    ("x@a.b_y@c.d", "email:0:5,email:5:11"),
    ("é 192.0.2.7 and 1.2.3.999 and 1.2.3.4.5.6.7.8", "ip:2:11,ip:30:37,ip:38:45"),
    ("card 4111 1111-1111 1111 not 4111111111111112", "card:5:24"),
    ("call +1 (202) 555-0100 now", "phone:5:22"),
    ("nothing 12 here", ""), ("", ""), (None, ""),
]


def test_spans_follow_the_patterns(spark):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PRIVATE)], "doc_id int, text string")
    found = private_data.find_private_data(docs)
    base = private_data.describe(F.filter("spans", lambda s: s["form"]))
    assert [r[1] for r in found.select("doc_id", base).orderBy("doc_id").collect()] == [spans for _, spans in PRIVATE]
    assert private_data.find_private_data(empty_documents(spark)).count() == 0


def test_long_texts_full_of_spans(spark):
    text = "ü 10.0.0.1 " * 3000 + "a" * 50_000 + "@" + "1." * 5000
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    spans = private_data.find_private_data(docs).select(F.transform("spans", lambda s: s["start"])).first()[0]
    assert spans[:3000] == [m.start() for m in re.finditer(r"10\.0\.0\.1", text)][:3000]


def test_redacted_texts_keep_the_rest(spark):
    docs = spark.createDataFrame([("to a@b.example, +1 202 555 0100!",), ("plain",), (None,)], "text string")
    spans = F.filter(private_data.candidates(F.coalesce("text", F.lit(""))), lambda s: s["form"])
    assert [r[0] for r in docs.select(private_data.redact(F.col("text"), spans)).collect()] == [
        "to <EMAIL>, <PHONE>!", "plain", None]


# Made-up values that begin or end like real ones, and values that no issuer, country or network gives out.
LISTED = {
    "email": (["a@b.com", "a@b.co.uk", "a (at) b (dot) org"], ["a@b.example", "a@b.c0m", "a@localhost.x"]),
    "ip": (["8.8.4.4", "172.32.0.1", "100.1.1.1"], ["10.0.0.1", "127.0.0.1", "172.20.1.1", "192.168.3.4", "240.0.0.1"]),
    "card": (["4111 1111 1111 1111", "2720-9900-0000-0000", "3782 822463 10005"], ["2744757332971694", "9870157079875996"]),
    "phone": (["+1 202 555 0100", "+49 30 555 0100", "(202) 555-0100"], ["+0 202 555 0100", "+28 555 010 010", "211 555-0100"]),
}


@pytest.mark.parametrize("kind", LISTED)
def test_word_lists_know_real_values(spark, kind):
    rows = [(value, known) for known, values in zip((True, False), LISTED[kind]) for value in values]
    values = spark.createDataFrame(rows, "value string, known boolean")
    assert values.where(private_data.is_listed(kind, F.col("value")) != F.col("known")).collect() == []


def test_votes_that_agree_are_trusted():
    counts = {(True, True, True): 80, (False, False, False): 80, (True, True, False): 15, (False, False, True): 15}
    belief = private_data.estimate_reliability(counts)
    assert belief[True, True, False] > 0.9 and belief[False, False, True] < 0.1


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i % 900} " + "x" * (i % 900 % 97)) for i in range(3000)] + [(9000 + i, "hot") for i in range(2000)]
    got = sharding.shard_by_size(spark.createDataFrame(rows, "doc_id bigint, text string")).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    texts = got.merge(spark.createDataFrame(rows, "doc_id bigint, text string").toPandas(), on="doc_id")
    assert (texts[texts["text"] != "hot"].groupby("text")["shard"].nunique() == 1).all()
    assert sharding.shard_by_size(odd_documents(spark)).count() == odd_documents(spark).count()
    assert sharding.shard_by_size(empty_documents(spark)).count() == 0


def test_neighbours_are_found_and_ties_go_to_the_smaller_id(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1500, 8)) + rng.integers(0, 6, size=(1500, 1)) * 2
    points[40:80] = points[40]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(5000, None), (5001, [0.0] * 8), (5002, [None] * 8), (5003, [float("nan")] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = vector_search.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=5).toPandas()
    hits = 0
    for query in range(0, 1500, 20):
        scores = (points * points[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:5]
        found = got[got["query_id"] == query].sort_values("rank")
        assert len(found) == 5 and np.allclose(found["score"], scores[found["vec_id"]], rtol=0, atol=1e-12)
        hits += len(set(best) & set(found["vec_id"]))
    assert hits >= 0.9 * 5 * 75
    assert len(got) == 5 * 75


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_vectors_return_all_others(spark, count):
    frame = spark.createDataFrame([(20 * i, [1.0, float(i)]) for i in range(count)], "vec_id bigint, embedding array<float>")
    assert vector_search.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).count() == count * max(count - 1, 0)


def test_loads_of_one_row_fill_all_shards(spark):
    docs = spark.range(20_000).selectExpr("1L AS doc_id", "'the same row' AS text")
    counts = [r["count"] for r in sharding.shard_by_size(docs).groupBy("shard").count().collect()]
    assert len(counts) == 8 and max(counts) < 1.05 * min(counts)


def test_groups_that_fit_a_shard_stay_whole(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "concat('text ', 10 + id % 40) AS text")
    found = sharding.shard_by_size(docs)
    assert found.groupBy("text_crc32").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    counts = [r["count"] for r in found.groupBy("shard").count().collect()]
    assert counts == [5000] * 8
    assert found.groupBy("shard", "slot").count().where("count > 1").count() == 0
