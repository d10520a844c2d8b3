"""The text and vector jobs as functions of (spark, data_dir), each over its whole table."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permit_analytics.llm import (bpe, collocations, conversation_repair, language_id, minhash, packing, private_data,
                                  repeated_passages, sharding, simhash, token_counts, token_files, vector_search)
from permit_analytics.llm.texts import BYTE_TOKENIZER_FILE, read_table, read_tokenizer
from permit_analytics.session import new_run_folder
from permit_analytics.sources.sinks import write_table

# One document in HELD_OUT_FOLDS is kept from training, so that the accuracy of the predictions can be measured.
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2


def encode_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    coded = bpe.encode_documents(read_table(spark, data_dir, "documents"), read_tokenizer())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold == HELD_OUT_FOLD)
    return language_id.identify(docs, language_id.train(docs.where(~F.col("held_out"))), ("doc_id", "held_out"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer())
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier document holds."""
    cut = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    grouped = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                          "component_id")


# Every so many vectors, one is searched for.
QUERY_STEP = 20


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all vectors."""
    return vector_search.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def store_token_counts(docs: DataFrame) -> DataFrame:
    """The texts of documents (doc_id, text) with the token counts of their segments, stored to go on from."""
    return write_table(token_counts.count_segments(docs, read_tokenizer()), new_run_folder(docs.sparkSession, "token_counts"))


def count_edited_tokens(counted: DataFrame) -> DataFrame:
    """Token counts before and after the ``edits`` of documents whose segments have been counted."""
    return token_counts.apply_edits(counted, read_tokenizer()).drop("text", "segments")


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents (doc_id, text, edited, next_text) and their likeness to the two other texts'."""
    marked = minhash.fingerprint_columns(
        docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
                    F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "text", "edited", "next_text"),
        ["text", "edited", "next_text"])
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.hex("text")).alias("fingerprint"),
        F.lower(F.hex("edited")).alias("edited_fingerprint"), minhash.likeness(F.col("text"), F.col("edited")).alias(
            "near_edited"), minhash.likeness(F.col("text"), F.col("next_text")).alias("near_next"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal size over all documents."""
    return sharding.shard_by_size(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the spans that rules alone settle, all spans."""
    found = private_data.find_private_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["form"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("bigint").alias(f"n_{kind}")
              for i, kind in enumerate(private_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(private_data.describe(base).cast("binary"), 256).alias("base_sha256"),
                        private_data.describe(F.col("spans")).alias("spans"))


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids written to compressed binary files; what is found on reading them back."""
    docs, tokenizer = read_table(spark, data_dir, "documents"), read_tokenizer(name=BYTE_TOKENIZER_FILE)
    path = new_run_folder(spark, "token_files")
    token_files.write_token_files(token_files.encode_in_order(docs, tokenizer), path,
                                  token_files.train_dictionary(docs, tokenizer))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


# The best phrases of each language that the report lists.
PHRASES_PER_LANGUAGE = 2000


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"), PHRASES_PER_LANGUAGE)


def _conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's lines; a task reads a conversation once through and holds none of it."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches):
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            kind = batch.schema.field("conv_id").type
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())],
                                             ["conv_id", "repaired_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])],
                                             ["conv_id", "repaired_sha256"])

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
            .mapInArrow(run, f"conv_id {id_type}, repaired_sha256 string"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The faults of every conversation, the edits that repair it and a digest of the result."""
    reports, repaired = conversation_repair.repair_conversations(conversations)
    return reports.join(_conversation_digests(repaired), "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
