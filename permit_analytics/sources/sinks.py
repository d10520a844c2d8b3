"""Writers of result tables and of lists for people."""

from __future__ import annotations

from pyspark.sql import DataFrame

from permit_analytics.sources.tables import CSV_OPTIONS


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new ``path`` (never over existing files) and return the table read back from it.

    Reading back cuts the lineage: later stages start from the stored files, not from a recomputation.
    """
    writer, reader = df.write.mode("errorifexists").format(fmt), df.sparkSession.read.format(fmt)
    if fmt == "csv":
        # Null is an empty field, empty text a quoted one.
        writer = writer.options(**CSV_OPTIONS | {"nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
                                                 "ignoreTrailingWhiteSpace": "false"})
        reader = reader.options(**CSV_OPTIONS).schema(df.schema)
    writer.save(path)
    return reader.load(path)


# How lists for people are read: null and empty text are both empty fields.
LIST_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "nullValue": "", "emptyValue": ""}


def write_csv_file(df: DataFrame, order: list[str], path: str) -> DataFrame:
    """Write a result for people as one CSV file in the given order under a new ``path``; return it as read back.

    Quotes are doubled, as spreadsheets expect, so commas, quotes, backslashes and line breaks stay in their field.
    Null and empty text are both empty fields and come back as null. One task writes the file: it is meant for final
    lists that a person reads.
    """
    (df.repartition(1).sortWithinPartitions(*order).write.mode("errorifexists")
     .options(header=True, quote='"', escape='"', nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False,
              ignoreTrailingWhiteSpace=False).csv(path))
    return df.sparkSession.read.schema(df.schema).options(**LIST_OPTIONS).csv(path)
