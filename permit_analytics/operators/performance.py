"""Construction time per permit, the plausibility and outlier filters, and recency weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permit_analytics import config
from permit_analytics.functions import text

MEASURED_COLUMNS = ("permit_id", "license_no", "permit_type", "issue_date", "status_date", "valuation", "is_adu",
                    "first_inspection_date", "insp_count", "construction_time", "norm_construction_time")


def construction_days() -> Column:
    """Whole days from the first inspection to the status date; null when either date is missing."""
    return F.datediff(F.col("status_date"), F.col("first_inspection_date"))


def days_per_inspection(days: Column) -> Column:
    return days.cast("double") / F.col("insp_count").cast("double")


def is_plausible(days: Column) -> Column:
    """More than three approvals and strictly between 30 and 1,000 days; a null duration fails."""
    return F.coalesce((F.col("insp_count") > config.MIN_APPROVED_INSPECTIONS)
                      & (days > config.MIN_CONSTRUCTION_DAYS) & (days < config.MAX_CONSTRUCTION_DAYS), F.lit(False))


def is_within_band(norm: Column) -> Column:
    return F.coalesce(norm.between(config.NORM_LOW, config.NORM_HIGH), F.lit(False))


def permit_performance(inspected: DataFrame) -> DataFrame:
    """Days from first inspection to the status date, and days per approved inspection, for plausible permits."""
    return (inspected.withColumn("construction_time", construction_days())
            .filter(is_plausible(F.col("construction_time")))
            .withColumn("norm_construction_time", days_per_inspection(F.col("construction_time"))))


def within_band(performance: DataFrame) -> DataFrame:
    return performance.filter(is_within_band(F.col("norm_construction_time")))


def measured_permits(performance: DataFrame) -> DataFrame:
    """Permits inside the outlier band of days per inspection; every contractor feature is computed from them."""
    return within_band(performance).select(*MEASURED_COLUMNS)


def freshness_weights(measured: DataFrame) -> DataFrame:
    """Recency weight of each permit relative to the most recent permit of its group (ADU or not).

    The two group maxima form a two-row table, so broadcasting it is bounded whatever the data size.
    """
    grp = F.when(F.col("is_adu"), F.lit("adu")).otherwise(F.lit("non_adu"))
    days = F.when(F.col("is_adu"), text.days_since("issue_date", config.ADU_WEIGHT_ORIGIN)).otherwise(
        text.days_since("issue_date", config.NON_ADU_WEIGHT_ORIGIN))
    weighted = measured.select("permit_id", "license_no", grp.alias("grp"), days.alias("days"),
                               "norm_construction_time")
    top = weighted.groupBy("grp").agg(F.max("days").alias("max_days"))
    freshness = F.try_divide(F.col("days").cast("double"), F.col("max_days").cast("double"))
    return (weighted.join(F.broadcast(top), "grp", "left")
            .select("permit_id", "license_no", "grp", "days", freshness.alias("freshness_score"),
                    (freshness * F.col("norm_construction_time")).alias("proj_final_score")))
