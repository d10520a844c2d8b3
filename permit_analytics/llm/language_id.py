"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in Spark tasks and sums them in one aggregation; the matrix of log
probabilities has one row per hash bucket and one column per language, so it stays small at any corpus size and is
broadcast. Scoring gathers the rows of all n-grams of many texts at once and sums them per text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from permit_analytics.llm.texts import as_bytes, slices

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
SMOOTHING = 0.5
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# Line between two texts; wide enough that no n-gram reaches from one into the next.
GAP = "   "
# Characters from which on a text's n-grams are counted in blocks, so that memory does not grow with its length.
LONG_TEXT = 1 << 20

# ASCII characters other than letters count as a space, since digits and signs say nothing about a language.
_FOLD = np.array([c if chr(c).isalpha() else 32 for c in range(128)], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray


def ngram_buckets(texts: Sequence[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash buckets of the 1-, 2- and 3-grams of ``texts``, one array per order, and where each text starts."""
    lowered = [GAP + t.lower() for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in lowered])[:-1]]).astype(np.int64)
    codes = np.frombuffer(("".join(lowered) + GAP).encode("utf-32-le"), dtype="<u4")
    codes = np.where(codes < 128, _FOLD[np.minimum(codes, 127)], codes)
    out, grams = [], codes
    for order in range(3):
        if order:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[order:]
        out.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return out, starts


def bucket_counts(texts: Sequence[str]) -> np.ndarray:
    """How often each bucket occurs in ``texts``. Long ones are read in blocks."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for text in [t for t in texts if len(t) > LONG_TEXT]:
        for start in range(0, len(text), LONG_TEXT):
            total += bucket_counts([text[start:start + LONG_TEXT]])
    short = [t for t in texts if len(t) <= LONG_TEXT]
    for buckets in ngram_buckets(short)[0] if short else ():
        total += np.bincount(buckets, minlength=BUCKETS)
    return total


def train(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs`` that has a non-null lang and a letter in its text."""
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for part in slices(batches, max_bytes=1 << 20):
            by_language: dict[str, list[str]] = {}
            for text, lang in zip(as_bytes(part), part.column("lang").to_pylist()):
                if LETTER.search(decoded := text.decode()):
                    by_language.setdefault(lang, []).append(decoded)
            for lang, texts in by_language.items():
                # The last cell counts texts, for the prior.
                total = totals.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
                total[:-1] += bucket_counts(texts)
                total[-1] += len(texts)
        for lang, total in totals.items():
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(cells), pa.string()), pa.array(cells, pa.int32()), pa.array(total[cells])],
                ["lang", "bucket", "n"])

    counts = (docs.where(F.col("lang").isNotNull()).select("text", "lang")
              .mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n")))
    # At most languages x buckets rows, whatever the size of the corpus.
    rows = counts.collect()
    languages = tuple(sorted({r[0] for r in rows}))
    table = np.zeros((BUCKETS + 1, len(languages)))
    for lang, bucket, n in rows:
        table[bucket, languages.index(lang)] = n
    grams = table[:-1] + SMOOTHING
    return LanguageModel(languages, np.log(table[-1] / max(table[-1].sum(), 1)), np.log(grams / grams.sum(axis=0)))


def predict(texts: Sequence[str], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its posterior probability."""
    known = [i for i, t in enumerate(texts) if model.languages and LETTER.search(t)]
    known.sort(key=lambda i: len(texts[i]) > LONG_TEXT)
    short = [texts[i] for i in known if len(texts[i]) <= LONG_TEXT]
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if known:
        sums = np.empty((len(known), len(model.languages)))
        if short:
            orders, starts = ngram_buckets(short)
            sums[:len(short)] = sum(
                np.add.reduceat(model.log_prob.take(buckets, axis=0), starts, axis=0) for buckets in orders)
        for at in range(len(short), len(known)):
            sums[at] = bucket_counts([texts[known[at]]]) @ model.log_prob
        logs = model.log_prior + sums
        best = logs.argmax(axis=1)
        scores[known] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        for i, k in zip(known, best):
            names[i] = model.languages[k]
    return names, scores


def identify(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add lang_pred and score (0 to 1) to the ``keep`` columns of every row; only the text is looked at.

    Texts that are null or hold no letter get ``und`` and score 0, as does every text when nothing was learned.
    Names in ``keep`` must differ from the two results; carry a whole row as one struct where they may clash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for part in slices(batches, "_text", 1 << 20):
            names, scores = predict([t.decode() for t in as_bytes(part, "_text")], shared.value)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(names), pa.array(scores)],
                                             [*keep, "lang_pred", "score"])

    schema = StructType([*(docs.schema[c] for c in keep), StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(run, schema)
