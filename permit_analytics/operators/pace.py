"""How fast contractors build when unfinished projects count too, and when like is compared with like."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permit_analytics import config
from permit_analytics.functions.text import in_any_spelling
from permit_analytics.operators import permits as permit_ops

# Unfinished projects count as open until this day.
OPEN_UNTIL = dt.date(2020, 7, 1)
# How many average permits a contractor's own pace has to outweigh.
PRIOR_PERMITS = 5


def project_days(permits: DataFrame, visits: DataFrame) -> DataFrame:
    """Per licence and permit id: days from the first visit to the first finished status, or until ``OPEN_UNTIL``.

    Projects without a visit date, without a date of their finished status, or with negative days are left out.
    """
    rows = permits.transform(permit_ops.licensed).transform(permit_ops.building).transform(permit_ops.dwelling)
    done = in_any_spelling("status", config.FINISHED_STATUSES)
    projects = rows.groupBy("license_no", "permit_id").agg(
        F.bool_or(done).alias("finished"), F.min(F.when(done, F.col("status_date"))).alias("finished_on"))
    first = visits.groupBy("permit_id").agg(F.min("inspection_date").alias("started_on"))
    end = F.when(F.col("finished"), F.col("finished_on")).otherwise(F.lit(OPEN_UNTIL))
    return (projects.join(first, "permit_id").withColumn("days", F.datediff(end, "started_on"))
            .where("days >= 0").select("license_no", "permit_id", "finished", "days"))


def completion_rates(projects: DataFrame) -> DataFrame:
    """Per licence, the share of projects still open after a year and the median days (Kaplan-Meier estimates).

    Projects are counted per day first, so a licence's curve has as many rows as days, whatever its number of projects.
    """
    daily = projects.groupBy("license_no", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("finished").alias("f"))
    longest_first = Window.partitionBy("license_no").orderBy(F.desc("days"))
    so_far = Window.partitionBy("license_no").orderBy("days")
    curve = (daily.withColumn("at_least", F.sum("n").over(longest_first))
             .withColumn("open", F.product(1 - F.col("f") / F.col("at_least")).over(so_far)))
    return curve.groupBy("license_no").agg(
        F.sum("n").alias("project_count"), F.sum("f").alias("finished_count"),
        F.coalesce(F.min(F.when(F.col("days") <= 365, F.col("open"))), F.lit(1.0)).alias("open_after_year"),
        F.min(F.when(F.col("open") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"))


def adjusted_speed(measured: DataFrame) -> DataFrame:
    """Each licence's time per inspection relative to what is usual for such projects in such years.

    The logarithm of the time is the sum of a value for the kind of project and one for the licence, fitted by least
    squares with a penalty on the latter. Given the kinds' values, each licence's follows from its own permits; what
    remains are linear equations between kinds. Their number is bounded by permit types and years, so the driver solves
    them.
    """
    spark, own = measured.sparkSession, F.log("norm_construction_time")
    kind = F.struct("permit_type", "is_adu", F.year("issue_date").alias("year"))
    cells = measured.groupBy("license_no", kind.alias("kind")).agg(F.count(F.lit(1)).alias("n"), F.sum(own).alias("y"))
    totals = cells.groupBy("license_no").agg(F.sum("n").alias("permit_count"), F.sum("y").alias("total"))
    weighted = cells.join(totals, "license_no").withColumn("share", F.col("n") / (F.col("permit_count") + PRIOR_PERMITS))
    kinds = cells.groupBy("kind").agg(F.sum("n").alias("n"), F.sum("y").alias("y")).join(
        weighted.groupBy("kind").agg(F.sum(F.col("share") * F.col("total")).alias("explained")), "kind").collect()
    place = {row.kind: i for i, row in enumerate(kinds)}
    left, right = np.diag([float(row.n) for row in kinds]), np.array([row.y - row.explained for row in kinds])
    pairs = weighted.select("license_no", "kind", "share").join(
        cells.select("license_no", F.col("kind").alias("other"), F.col("n").alias("others")), "license_no")
    for row in pairs.groupBy("kind", "other").agg(F.sum(F.col("share") * F.col("others")).alias("shared")).collect():
        left[place[row.kind], place[row.other]] -= row.shared
    values = np.linalg.solve(left, right) if kinds else []
    usual = spark.createDataFrame([(row.kind, float(value)) for row, value in zip(kinds, values)],
                                  f"kind {cells.schema['kind'].dataType.simpleString()}, usual double")
    return (cells.join(F.broadcast(usual), cells["kind"].eqNullSafe(usual["kind"])).groupBy("license_no")
            .agg(F.sum("n").alias("permit_count"), F.sum(F.col("y") - F.col("n") * F.col("usual")).alias("own"))
            .select("license_no", "permit_count",
                    F.exp(F.col("own") / (F.col("permit_count") + PRIOR_PERMITS)).alias("relative_time")))
