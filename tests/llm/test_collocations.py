"""Collocations against a plain count of every phrase; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from permit_analytics.llm import collocations
from tests.llm.rows import empty_documents, odd_documents

THRESHOLD = 4


def plain_count(rows, top):
    """The same ranking from exact counts of all phrases."""
    found, words = defaultdict(Counter), Counter()
    for language, text in rows:
        language = language or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            spelled = re.findall(r"[^\x20\x09]+", piece)
            words[language] += len(spelled)
            found[language].update(tuple(spelled[i:i + n]) for n in range(1, 5) for i in range(len(spelled) - n + 1))
    ranked = []
    for language, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= THRESHOLD}
        scored = []
        for p, a in phrases.items():
            longer = [b for q, b in phrases.items() if len(q) > len(p) and
                      any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if 100 * max(longer, default=0) < 80 * a:
                score, cut = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        ranked += [(language, i, p.decode(), -a, left, right, words[language], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(ranked)


def texts():
    rng = random.Random(7)
    vocabulary = ["Ab", "ab", "cé", "dd", "e\x00e", "<i>", "東京", "g"]
    rows = [("xx" if i % 3 else None, " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", "\n", "\t", "  "])
                                              for _ in range(rng.randrange(60)))) for i in range(80)]
    return [*rows, ("xx", None), ("yy", ""), ("yy", "one two " * 500), *[("zz", "of the day")] * 9]


def test_equals_a_plain_count(spark):
    docs = spark.createDataFrame(texts(), "lang string, text string")
    found = collocations.mine_collocations(docs, 50, THRESHOLD)
    assert sorted(map(tuple, found.collect())) == plain_count(texts(), 50)


def test_blocks_cut_texts_but_lose_no_phrase(spark, monkeypatch):
    rows = [(language, text.encode() if text else b"") for language, text in texts()]
    text = " ".join(t.decode() for _, t in rows).translate(str.maketrans("", "", "\0"))
    plain = text.encode().translate(collocations._PLAIN)
    whole = collocations.Block(plain, len(plain), b"xx")
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 50)
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"lang": ["xx"], "text": [text]})
    blocks = [block for _, block in collocations._blocks(batch)]
    assert len(blocks) > 20
    for length in range(1, 5):
        parts = np.concatenate([block.phrases(length)[1] for block in blocks])
        assert parts.tolist() == whole.phrases(length)[1].tolist()


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(3)
    keys = np.concatenate([rng.integers(0, 1 << 60, 20_000), np.repeat(np.arange(40), 30)]).astype(np.uint64)
    rng.shuffle(keys)
    summary = collocations.Summary(len(keys) // 30 + 1)
    for some in np.array_split(keys, 50):
        summary.merge(*np.unique(some, return_counts=True))
        assert len(summary.keys) <= summary.capacity
    assert 0 < summary.missed < 30
    assert set(range(40)) <= set(summary.may_reach(30).tolist())


def test_odd_and_empty_tables(spark):
    assert collocations.mine_collocations(empty_documents(spark), 10).count() == 0
    rows = odd_documents(spark)
    expected = plain_count([(r.lang, r.text) for r in rows.collect()], 10)
    assert sorted(map(tuple, collocations.mine_collocations(rows, 10, THRESHOLD).collect())) == expected
