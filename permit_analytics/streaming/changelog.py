"""Exactly-once results of micro-batches, kept in few parts however many batches there have been."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from permit_analytics.sources import versions

# As soon as a table has this many parts of one size, they become one part of the next.
MERGED_PARTS = 8
# Hash buckets of tables that are read by key; a micro-batch reads only the buckets of the keys it touches.
BUCKETS = 64


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def keep_all(rows: DataFrame) -> DataFrame:
    return rows


def keep_latest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Of the rows with equal keys, only that of the last micro-batch still counts."""
    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
        return newest.select(*[F.col(c) if c in keys else F.col(f"v.{c}").alias(c) for c in rows.columns])

    return merge


def add_up(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """The rows are amounts to be summed; negative ones withdraw what was added before."""
    def merge(rows: DataFrame) -> DataFrame:
        amounts = [c for c in rows.columns if c not in (*keys, "epoch")]
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in amounts], F.max("epoch").alias("epoch")).select(
            *rows.columns)

    return merge


class ChangeTable:
    """A table that every micro-batch adds one part to.

    A batch that is replayed after a stop adds nothing twice. ``merge`` says what becomes of rows when parts are merged;
    :meth:`read` applies it too. With ``bucket_by``, rows are stored by hash bucket of that column.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 merge: Callable[[DataFrame], DataFrame] = keep_all, bucket_by: str | None = None):
        self.spark, self.path, self.merge, self.bucket_by = spark, path, merge, bucket_by
        self.columns = schema.names
        self.schema = T.StructType([*schema.fields, T.StructField("epoch", T.LongType()),
                                    *([T.StructField("bucket", T.IntegerType())] if bucket_by else [])])

    def add(self, rows: DataFrame, epoch: int) -> None:
        parts = versions.current_parts(self.spark, self.path)
        if any(part.batch >= epoch for part in parts):
            return
        added = rows.select(*self.columns, F.lit(epoch).cast("bigint").alias("epoch"))
        parts, level = [*parts, self._write(added, epoch, 0)], 0
        while len(same := [part for part in parts if part.level == level]) >= MERGED_PARTS:
            merged = self.merge(self._stored(same).select(*self.columns, "epoch"))
            level += 1
            parts = [*(part for part in parts if part not in same), self._write(merged, epoch, level)]
        versions.publish(self.spark, self.path, parts, self.schema)

    def _write(self, rows: DataFrame, epoch: int, level: int) -> versions.Part:
        folder = versions.new_files(self.path)
        # Sums widen numbers; they are stored as declared.
        rows = rows.select(*[F.col(c).cast(self.schema[c].dataType) for c in (*self.columns, "epoch")])
        if self.bucket_by:
            # Rebalancing keeps a bucket in few files, yet splits one that a single key fills.
            rows = rows.withColumn("bucket", bucket_of(self.bucket_by)).hint("rebalance", F.col("bucket"))
            rows.write.partitionBy("bucket").parquet(folder)
        else:
            rows.write.parquet(folder)
        return versions.Part(folder, epoch, level)

    def _stored(self, parts: list[versions.Part]) -> DataFrame:
        return versions.read_parts(self.spark, self.path, parts, self.schema)

    def read(self) -> DataFrame:
        rows = self._stored(versions.current_parts(self.spark, self.path)).select(*self.columns, "epoch")
        return self.merge(rows).select(*self.columns)

    def added(self, epoch: int) -> DataFrame:
        """The rows that one micro-batch added, as far as merging has left them."""
        parts = [part for part in versions.current_parts(self.spark, self.path) if part.batch >= epoch]
        return self._stored(parts).where(F.col("epoch") == epoch).select(*self.columns)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """All rows, with their ``epoch``, of the given distinct values of the bucketed column."""
        touched = [row[0] for row in keys.select(bucket_of(self.bucket_by)).distinct().collect()]  # at most BUCKETS
        return (self._stored(versions.current_parts(self.spark, self.path)).where(F.col("bucket").isin(touched))
                .join(keys, self.bucket_by, "left_semi").select(*self.columns, "epoch"))


def run_to_end(stream: DataFrame, folder: str, handle: Callable[[DataFrame, int], None],
               output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now, micro-batch by micro-batch, checkpointing under ``folder``."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_upserts(aggregate: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Run an update-mode streaming aggregation to the end of its input and return its current result."""
    changes = ChangeTable(aggregate.sparkSession, f"{folder}/changes", aggregate.schema, keep_latest(*keys))
    run_to_end(aggregate, folder, changes.add, output_mode="update")
    return changes.read()
