"""Contractor directory profiles: first profile per licence, count parsing, the feature block and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permit_analytics import config
from permit_analytics.functions import text

VALUE_COLUMNS = ("status", "insurer", "insured_up_to", "bonded_agent", "bonded_value", "workers_comp_value",
                 "workers_comp", "numb_permits", "numb_revs", "rate") + config.PROJECT_COUNT_COLUMNS


def dedupe_profiles(profiles: DataFrame) -> DataFrame:
    """The first profile per licence in (shard, row) order; null licences form one group.

    A hash-partitioned aggregate keeps the smallest (shard, row) struct, so a licence's rows never need sorting
    beyond its own group and no single task sees more than one licence's profiles.
    """
    rest = [c for c in profiles.columns if c not in ("license_no",)]
    first = profiles.groupBy("license_no").agg(F.min(F.struct(*rest)).alias("p"))
    return first.select(*[F.col(f"p.{c}").alias(c) if c != "license_no" else F.col(c) for c in profiles.columns])


def parse_project_counts(profiles: DataFrame) -> DataFrame:
    return profiles.select("shard_no", "row_no",
                           *[text.parse_project_count(c).alias(c) for c in config.PROJECT_COUNT_COLUMNS])


def directory_features(profiles: DataFrame) -> DataFrame:
    """Review count, rating and selected project counts of each licence's first profile; null licence → 0."""
    first = dedupe_profiles(profiles)
    return first.select(
        F.coalesce(F.col("license_no"), F.lit(0).cast("bigint")).alias("license_no"),
        F.coalesce(F.col("numb_revs"), F.lit(0).cast("bigint")).alias("numb_revs"),
        F.coalesce(F.col("rate"), F.lit(0.0)).alias("rate"),
        *[text.parse_project_count(c).alias(c) for c in config.DIRECTORY_COUNT_FEATURES],
    )


def profile_conflicts(profiles: DataFrame) -> DataFrame:
    """Licences whose profiles hold at least two distinct versions of the value columns across shards."""
    values = [c for c in VALUE_COLUMNS]
    keyed = profiles.filter(F.col("license_no").isNotNull()).repartition("license_no")
    versions = keyed.groupBy("license_no", *values).agg(
        F.count(F.lit(1)).alias("n"), F.min("shard_no").alias("lo"), F.max("shard_no").alias("hi"))
    return (versions.groupBy("license_no")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"),
                 F.min("lo").alias("first_shard"), F.max("hi").alias("last_shard"))
            .filter(F.col("versions") >= 2))
