"""Permits, descriptions and visits stored in buckets by permit id, for jobs that run often on the same data.

Storing shuffles every table once. After that, tagging permits and joining them to their visits needs no shuffle: equal
buckets hold the same ids.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from permit_analytics.plans.stages import Stages
from permit_analytics.session import new_run_folder
from permit_analytics.sources.tables import Tables

TABLES = ("permits", "full_descriptions", "visits")


def store_by_permit(spark: SparkSession, data_dir: str, database: str, buckets: int) -> None:
    """Write the three tables to a new ``database`` of the session's catalog, their files to the shared folder.

    Choose ``buckets`` so that one bucket of visits fits a task's memory, and as a multiple of the executors' cores.
    """
    if not re.fullmatch(r"\w+", database):
        raise ValueError(f"not a database name: {database!r}")
    stages = Stages(spark, data_dir)
    rows = {"permits": stages.tables.permits, "full_descriptions": stages.tables.full_descriptions,
            "visits": stages.visits}
    folder = new_run_folder(spark, "by_permit")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    for name in TABLES:
        (rows[name].repartition(buckets, "permit_id").write.bucketBy(buckets, "permit_id").sortBy("permit_id")
         .option("path", f"{folder}/{name}").saveAsTable(f"{database}.{name}"))


class StoredByPermit(Stages):
    """The usual stages, starting from tables in buckets."""

    def __init__(self, spark: SparkSession, data_dir: str, database: str):
        tables = Tables(spark, data_dir)
        for name in TABLES[:2]:
            tables.replace(name, spark.table(f"{database}.{name}"))
        super().__init__(spark, data_dir, tables)
        self.__dict__["visits"] = spark.table(f"{database}.visits")


def measured_permits(spark: SparkSession, data_dir: str, database: str) -> DataFrame:
    """The measured permits, from tables that :func:`store_by_permit` has written."""
    return StoredByPermit(spark, data_dir, database).measured
