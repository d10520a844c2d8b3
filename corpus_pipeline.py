"""From raw documents to packed training sequences, in five stages over a whole corpus.

Each stage takes (spark, docs, data_dir) and works on every document that the stage before it kept. All but the last
return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permit_analytics.llm import language_id, packing, private_data, repeated_passages, simhash
from permit_analytics.llm.texts import read_table, read_tokenizer
from permit_analytics.session import new_run_folder


def _changed(rows: DataFrame, docs: DataFrame, **values: Column) -> DataFrame:
    """The documents carried whole in ``row``, with some columns changed, whatever other columns they have."""
    return rows.select(*[values[c].alias(c) if c in values else F.col(f"row.`{c}`") for c in docs.columns])


def _with_text(rows: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    return _changed(rows, docs, text=text, n_chars=F.length(text).cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter, null texts included; fill in the language where it is missing.

    Where no document names its language, nothing can be learned, and every text with a letter stays as it is.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs.select(F.struct("*").alias("row"), "text"), model, ("row",))
    return _changed(found.where(F.col("lang_pred") != language_id.UNKNOWN), docs,
                    lang=F.coalesce("row.lang", "lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, one with the smallest doc_id; rows without a doc_id stay."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    # Rows loaded twice share doc_id and text.
    kept = rows.join(simhash.first_copies(docs), ["doc_id", "text_key"], "left_semi").dropDuplicates(
        ["doc_id", "text_key"])
    return _changed(kept, docs).union(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages that an earlier document holds. Documents left without a word go; untouched texts keep their
    line breaks."""
    cut = repeated_passages.remove_repeats(docs.select(F.struct("*").alias("row"), "doc_id", "text"), keep=("row",))
    return _with_text(cut.where("n_removed = 0 OR kept != ''"), docs,
                      F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text")))


def redact_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; no document goes."""
    marked = docs.select(F.struct("*").alias("row"),
                         private_data.candidates(F.coalesce("text", F.lit(""))).alias("candidates"))
    spans = F.filter("candidates", private_data.train(marked.select("candidates")).accepts)
    return _with_text(marked, docs, private_data.redact(F.col("row.text"), spans))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of equal length, one row per piece of a document."""
    return packing.pack_documents(docs, read_tokenizer())


STAGES = [
    ("keep_known_languages", keep_known_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("cut_repeated_passages", cut_repeated_passages),
    ("redact_private_data", redact_private_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored in the shared checkpoint folder."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_folder(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
