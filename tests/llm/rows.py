"""Made-up rows shared by the tests of the corpus operators."""

from __future__ import annotations

import random

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "ra", "st", "vel", "dim", "pok", "x")]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, score string, kind int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def odd_documents(spark):
    """Null and empty texts, one very long text, copies, a repeated row, a null id and clashing column names."""
    shared = prose(1, 60)
    texts = [None, "", " \t\n", prose(2, 30_000), shared, shared + " tail", "head " + shared + " more words",
             "!!! 123 ???", "<|endoftext|> It's Ünïcode, 東京 🎉🎉", "a" * 3000, prose(3, 49), prose(3, 50)]
    rows = [(i, t, None if i % 3 == 0 else "xx", None, len(t or ""), "x", None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, shared, None, None, 0, "x", None, 1)], SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
