"""Plans that spare a shuffle or divide a large licence give the same rows."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from permit_analytics.operators import features
from permit_analytics.plans import bucketed
from permit_analytics.plans.stages import Stages
from tests.conftest import data_root
from tests.frames import rows_of


def test_tables_in_buckets_are_joined_without_a_shuffle(spark):
    folder, database = os.path.join(data_root(), "sf0.01"), f"by_permit_{uuid.uuid4().hex}"
    bucketed.store_by_permit(spark, folder, database, 8)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        measured = bucketed.measured_permits(spark, folder, database)
        plan = measured._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert rows_of(measured.toPandas()) == rows_of(Stages(spark, folder).measured.toPandas())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_the_permits_of_a_large_licence_are_divided(spark):
    # Made-up measured permits: one licence has a tenth of them and more than any other.
    rows = spark.range(20_000).selectExpr(
        "concat('p', id) AS permit_id", "IF(id % 10 = 0, 1, id) AS license_no", "'Bldg-New' AS permit_type",
        "DATE'2018-03-01' AS issue_date", "DATE'2018-09-01' AS status_date", "1.0D AS valuation", "id % 20 = 0 AS is_adu",
        "DATE'2018-05-01' AS first_inspection_date", "4L AS insp_count", "100 AS construction_time",
        "25.0D AS norm_construction_time")
    directory = spark.createDataFrame([], ", ".join(["license_no bigint", "numb_revs bigint", "rate double"] + [
        f"{c} bigint" for c in features.DIRECTORY_COLUMNS[2:]]))
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in limits}
    for key, value in limits.items():
        spark.conf.set(key, value)
    try:
        joined = features.adu_builder_permits(rows, features.contractor_features_unfilled(rows, directory))
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(tasks) == 1000 and max(tasks) < 500
