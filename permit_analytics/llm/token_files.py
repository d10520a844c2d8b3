"""Token ids in compact binary files: every document is compressed by itself, with a dictionary that all share.

A folder of token files holds data files (one compressed frame after another), an offset index beside each of them, the
shared dictionary, and a manifest that names the files of finished tasks in order. The manifest is written last, by the
driver: files of failed or repeated attempts are in no manifest and are never read. Every data file begins with the hash
of its dictionary. A reader finds one document through the index and decompresses that frame alone.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from permit_analytics.llm.texts import slices

END_OF_DOCUMENT = 2
# The dictionary is trained on the whole texts of at most this many documents of at most this many bytes.
SAMPLE_DOCUMENTS, SAMPLE_TEXT_BYTES = 2000, 16 << 10
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
# Ids handed on at once by a reading task.
BATCH_BYTES = 8 << 20

# How byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_encoding(definition: str):
    """An encoder for a byte-level BPE vocabulary given as the tokenizers library's JSON; its ids are merge ranks."""
    import tiktoken

    read = json.loads(definition)
    # The file spells printable bytes as themselves and the others as the code points from 256 on.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(0x100) if b not in printable)}
    special = {token["content"]: token["id"] for token in read["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in read["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _document_ids(text: str | None, definition: str) -> bytes:
    ids = byte_encoding(definition).encode_to_numpy(text or "", allowed_special="all")
    return np.append(ids, END_OF_DOCUMENT).astype("<u4").tobytes()


def encode_in_order(docs: DataFrame, definition: str) -> DataFrame:
    """Every document's ids (binary, little-endian unsigned 32-bit) with the end id, sorted by doc_id.

    Null texts count as empty. Rows without an id come first; rows that share one keep the table's order, also where
    they are so many that several tasks write them.
    """
    def run(batches):
        for part in slices(batches):
            ids = [_document_ids(text, definition) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    order = ("doc_id", "row")
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, f"doc_id {kind}, ids binary")


def train_dictionary(docs: DataFrame, definition: str) -> bytes:
    """A dictionary for the id arrays of documents like these, from a bounded sample of them.

    Fingerprints are dealt into as many cells as there may be samples; the smallest of each cell names its sample.
    """
    texts = docs.where(F.octet_length("text").between(1, SAMPLE_TEXT_BYTES)).select("text", F.xxhash64("text").alias("key"))
    cells = texts.groupBy(F.pmod("key", F.lit(SAMPLE_DOCUMENTS))).agg(F.min("key").alias("key")).collect()
    sample = texts.where(F.col("key").isin([cell.key for cell in cells])).groupBy("key").agg(F.first("text").alias("text"))
    arrays = [_narrow(_document_ids(row.text, definition), 2) for row in sample.orderBy("key").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        # Too few texts to learn from: the arrays themselves serve as the dictionary.
        return b"".join(arrays)[-DICTIONARY_BYTES:] or bytes(8)


def _narrow(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, dtype="<u4").astype(f"<u{width}").tobytes()


class Folder:
    """Files below one path of any storage that Arrow can reach."""

    def __init__(self, path: str):
        # Hadoop also writes local addresses with a single slash.
        self.storage, self.root = fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path))

    def write(self, name: str, content: bytes) -> None:
        with self.storage.open_output_stream(f"{self.root}/{name}") as file:
            file.write(content)

    def read(self, name: str) -> bytes:
        with self.storage.open_input_stream(f"{self.root}/{name}") as file:
            return file.read()

    def manifest(self) -> dict:
        return json.loads(self.read("manifest.json"))


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str
    ids: int


@dataclass
class FileToRead(InputPartition):
    name: str
    start: int


class TokenFileWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, id_type: str):
        self.path, self.width, self.id_type = options["path"], int(options["width"]), id_type
        self.dictionary = options["dictionary"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        folder, name, index, total = Folder(self.path), f"tokens-{uuid.uuid4().hex}", [], 0
        dictionary = folder.read(self.dictionary)
        compressor = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        batches = (batch for batch in iterator if batch.num_rows)
        first = next(batches, None)
        if first is None:
            return WrittenFile("", 0)
        with folder.storage.open_output_stream(f"{folder.root}/{name}.bin") as file:
            file.write(hashlib.sha256(dictionary).digest())
            for batch in chain([first], batches):
                sizes, lengths = [], []
                for ids in batch.column("ids").to_pylist():
                    frame = compressor.compress(_narrow(ids, self.width))
                    file.write(frame)
                    sizes.append(len(frame))
                    lengths.append(len(ids) // 4)
                total += sum(lengths)
                index.append(pa.table({"doc_id": batch.column("doc_id"), "bytes": pa.array(sizes, pa.int64()),
                                       "n_tokens": pa.array(lengths, pa.int64())}))
        with folder.storage.open_output_stream(f"{folder.root}/{name}.index") as file:
            pq.write_table(pa.concat_tables(index), file)
        return WrittenFile(name, total)

    def commit(self, messages: list[WrittenFile]) -> None:
        files = [message for message in messages if message.ids]
        starts = accumulate((file.ids for file in files), initial=0)
        Folder(self.path).write("manifest.json", json.dumps({
            "doc_id": self.id_type, "width": self.width, "dictionary": self.dictionary,
            "files": [[file.name, start] for file, start in zip(files, starts)]}).encode())


class TokenFileReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.wanted = options["path"], json.loads(options.get("doc_ids", "null"))

    def partitions(self) -> list[FileToRead]:
        return [FileToRead(name, start) for name, start in Folder(self.path).manifest()["files"]]

    def read(self, partition: FileToRead | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # no files
            return
        folder = Folder(self.path)
        manifest = folder.manifest()
        dictionary = folder.read(manifest["dictionary"])
        digest = hashlib.sha256(dictionary).digest()
        with folder.storage.open_input_file(f"{folder.root}/{partition.name}.index") as file:
            index = pq.read_table(file)
        lengths, sizes = (index[c].to_numpy() for c in ("n_tokens", "bytes"))
        starts = partition.start + np.cumsum(lengths) - lengths
        places = len(digest) + np.cumsum(sizes) - sizes
        rows = np.arange(len(index)) if self.wanted is None else np.flatnonzero(
            np.isin(index["doc_id"].to_numpy(), self.wanted))
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        with folder.storage.open_input_file(f"{folder.root}/{partition.name}.bin") as file:
            if file.read(len(digest)) != digest:
                raise ValueError(f"{partition.name}.bin was written with another dictionary")
            cuts = np.flatnonzero(np.diff(np.cumsum(lengths[rows]) * 4 // BATCH_BYTES, prepend=-1))
            for some in np.split(rows, cuts[1:]):
                if len(some):
                    ids = [np.frombuffer(decompressor.decompress(file.read_at(int(sizes[i]), int(places[i]))),
                                         dtype=f"<u{manifest['width']}").astype("<u4").tobytes() for i in some]
                    yield pa.RecordBatch.from_arrays(
                        [index["doc_id"].take(pa.array(some)).combine_chunks(), pa.array(starts[some]),
                         pa.array(lengths[some]), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])


class TokenFiles(DataSource):
    """``spark.read.format("token_files")`` and its writer."""

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return f"doc_id {Folder(self.options['path']).manifest()['doc_id']}, start bigint, n_tokens bigint, ids binary"

    def reader(self, schema) -> TokenFileReader:
        return TokenFileReader(self.options)

    def writer(self, schema, overwrite: bool) -> TokenFileWriter:
        return TokenFileWriter(self.options, schema["doc_id"].dataType.simpleString())


def write_token_files(rows: DataFrame, path: str, dictionary: bytes, vocabulary: int = 1 << 16) -> None:
    """Write the ids of ``rows`` (doc_id, ids) to a new folder in their present order.

    ``vocabulary`` is the number of different ids; up to 65,536 they take two bytes each before compression.
    """
    rows.sparkSession.dataSource.register(TokenFiles)
    folder, name = Folder(path), f"{hashlib.sha256(dictionary).hexdigest()}.dictionary"
    folder.storage.create_dir(folder.root)
    folder.write(name, dictionary)
    (rows.select("doc_id", "ids").write.format("token_files").mode("append")
     .options(dictionary=name, width=2 if vocabulary <= 1 << 16 else 4).save(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: list | None = None) -> DataFrame:
    """Documents from token files: doc_id, start (ids of all documents before it), n_tokens and ids.

    With ``doc_ids``, only the index and those documents' frames are read.
    """
    spark.dataSource.register(TokenFiles)
    reader = spark.read.format("token_files")
    return (reader if doc_ids is None else reader.option("doc_ids", json.dumps(doc_ids))).load(path)
