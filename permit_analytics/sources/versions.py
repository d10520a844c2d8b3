"""Tables that a rerun replaces without deleting anything.

Every run writes its files to a folder of its own. Once they are complete, a new entry in the table's log lists the
folders that are now current, and readers follow the newest entry. A run that stops half-way is in no entry, and readers
who began before a rerun keep their files.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

ENTRY = "folder string, batch bigint, level int, columns string, format string"


@dataclass(frozen=True)
class Part:
    """A folder of files that is current; the batch that it holds or ends with, and how often it has been merged."""

    folder: str
    batch: int | None = None
    level: int = 0


def _files(spark: SparkSession, path: str) -> list[str]:
    """All data files below ``path``, by their names alone."""
    try:
        return spark.read.schema(ENTRY).parquet(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _newest(spark: SparkSession, path: str) -> int:
    return max((int(re.search(r"/entry=(\d+)/", file)[1]) for file in _files(spark, f"{path}/log")), default=0)


def _entry(spark: SparkSession, path: str) -> list[Row]:
    """The newest log entry: one row for each part, or one without a folder for an empty table."""
    number = _newest(spark, path)
    return spark.read.schema(ENTRY).parquet(f"{path}/log/entry={number}").collect() if number else []


def current_parts(spark: SparkSession, path: str) -> list[Part]:
    return [Part(row.folder, row.batch, row.level) for row in _entry(spark, path) if row.folder]


def new_files(path: str) -> str:
    """A folder of the table for one run's files."""
    return f"{path}/files/run={uuid.uuid4().hex}"


def publish(spark: SparkSession, path: str, parts: list[Part], schema: T.StructType, fmt: str = "parquet") -> None:
    """Make ``parts`` the current content of the table. Runs that publish to one table must follow each other."""
    rows = [(part.folder, part.batch, part.level, schema.json(), fmt) for part in parts]
    entry = spark.createDataFrame(rows or [(None, None, None, schema.json(), fmt)], ENTRY).coalesce(1)
    number = _newest(spark, path) + 1
    while True:
        try:
            return entry.write.mode("errorifexists").parquet(f"{path}/log/entry={number}")
        except AnalysisException as error:
            # A run that stopped while publishing has left an entry without content.
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            number += 1


def read_parts(spark: SparkSession, path: str, parts: list[Part], schema: T.StructType, fmt: str = "parquet",
               **options: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return (spark.read.format(fmt).schema(schema).options(**options | {"basePath": f"{path}/files"})
            .load([part.folder for part in parts]).select(*schema.names))


def read_current(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The table as its newest log entry lists it."""
    entry = _entry(spark, path)
    if not entry:
        raise FileNotFoundError(f"nothing has been published at {path}")
    parts = [Part(row.folder) for row in entry if row.folder]
    return read_parts(spark, path, parts, T.StructType.fromJson(json.loads(entry[0].columns)), entry[0].format, **options)


def write_batches(df: DataFrame, path: str, batch_col: str = "batch_no", keep_other_batches: bool = False) -> DataFrame:
    """Replace the table by ``df``, in one folder for each batch number, and return it as read back.

    With ``keep_other_batches``, only the batches that ``df`` holds are replaced, each of them whole.
    """
    spark, folder = df.sparkSession, new_files(path)
    # Each batch is written by one task, so it is one file.
    df.repartition(batch_col).write.partitionBy(batch_col).parquet(folder)
    batches = {int(found[1]) for file in _files(spark, folder) if (found := re.search(rf"/{batch_col}=(\d+)/", file))}
    kept = [part for part in current_parts(spark, path) if part.batch not in batches] if keep_other_batches else []
    publish(spark, path, kept + [Part(f"{folder}/{batch_col}={batch}", batch) for batch in sorted(batches)], df.schema)
    return read_current(spark, path)
