"""The two inspection feeds as one table of visits, and the per-permit summaries built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permit_analytics import config
from permit_analytics.functions import text

VISIT_COLUMNS = ("permit_id", "inspection_date", "inspection_type", "inspection_result", "source")
PUBLIC, SCRAPED = "public", "scraped"


def public_visits(inspections: DataFrame) -> DataFrame:
    return inspections.select(
        text.conform_permit_id("permit_ref").alias("permit_id"),
        text.parse_inspection_date("inspection_date").alias("inspection_date"),
        F.col("inspection_type"),
        F.col("inspection_result"),
        F.lit(PUBLIC).alias("source"),
    )


def scraped_visits(requests: DataFrame) -> DataFrame:
    return requests.select(
        F.col("permit_id"),
        text.parse_inspection_date("date").alias("inspection_date"),
        F.col("section").alias("inspection_type"),
        F.col("status").alias("inspection_result"),
        F.lit(SCRAPED).alias("source"),
    )


def union_inspections(inspections: DataFrame, requests: DataFrame) -> DataFrame:
    """Public rows and scraped rows, duplicates kept; a visit present in both feeds appears twice."""
    return public_visits(inspections).unionByName(scraped_visits(requests))


def is_approved(result: str = "inspection_result"):
    return F.coalesce(F.col(result) == config.APPROVED, F.lit(False))


def first_inspection(visits: DataFrame) -> DataFrame:
    """Earliest visit per permit id whatever its result: date (nulls last), public first, then result and type."""
    order_key = F.struct(
        F.col("inspection_date").isNull().alias("k0"), F.col("inspection_date").alias("k1"),
        (F.col("source") != PUBLIC).alias("k2"),
        F.col("inspection_result").isNull().alias("k3"), F.col("inspection_result").alias("k4"),
        F.col("inspection_type").isNull().alias("k5"), F.col("inspection_type").alias("k6"),
        F.col("source").alias("source"),
    )
    first = visits.groupBy("permit_id").agg(F.min(order_key).alias("v"))
    return first.select(
        "permit_id",
        F.col("v.k1").alias("inspection_date"),
        F.col("v.k6").alias("inspection_type"),
        F.col("v.k4").alias("inspection_result"),
        F.col("v.source").alias("source"),
    )


def approved_inspection_count(visits: DataFrame) -> DataFrame:
    """Approved visits per permit id; every repeated or doubly-fed visit counts."""
    return visits.filter(is_approved()).groupBy("permit_id").agg(F.count(F.lit(1)).alias("insp_count"))


def inspection_summary(visits: DataFrame) -> DataFrame:
    """Per permit id with an approval: the earliest visit date of any result and the approved-visit count.

    One hash aggregate: the first visit's date is the smallest non-null date, so no row needs to be picked.
    """
    return (visits.groupBy("permit_id")
            .agg(F.min("inspection_date").alias("first_inspection_date"),
                 F.count_if(is_approved()).alias("insp_count"))
            .filter(F.col("insp_count") >= 1))


def inspection_features(tagged: DataFrame, visits: DataFrame) -> DataFrame:
    """Tagged permits with their first inspection date and approved count; permits without approvals drop out."""
    columns = tagged.columns
    return (tagged.join(inspection_summary(visits), "permit_id", "inner")
            .select(*columns, "first_inspection_date", "insp_count"))


def double_counted_inspections(visits: DataFrame) -> DataFrame:
    """Permits with a visit key (date, type, result) in both feeds, with per-feed row and shared-key counts.

    The visits are shuffled once by permit id; both aggregation levels then run without another exchange.
    """
    by_key = (visits.repartition("permit_id")
              .groupBy("permit_id", "inspection_date", "inspection_type", "inspection_result")
              .agg(F.count_if(F.col("source") == PUBLIC).alias("pub"),
                   F.count_if(F.col("source") == SCRAPED).alias("scr")))
    shared = (F.col("pub") > 0) & (F.col("scr") > 0)
    return (by_key.groupBy("permit_id")
            .agg(F.sum("pub").alias("public_rows"), F.sum("scr").alias("scraped_rows"),
                 F.count_if(shared).alias("shared_keys"),
                 F.count_if(shared & is_approved()).alias("shared_approved"))
            .filter(F.col("shared_keys") > 0))


def inspection_outcomes_by_type(visits: DataFrame) -> DataFrame:
    """Visits, approvals and distinct permits per inspection type and feed."""
    return visits.groupBy("inspection_type", "source").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(is_approved()).alias("approved"),
        F.countDistinct("permit_id").alias("permits"),
    )


def inspection_cadence(visits: DataFrame) -> DataFrame:
    """Days between consecutive visit days of each permit, with the inspection types of both days.

    All dated visits of a permit on one date are one visit day, so repeated rows and visits in both feeds add no gap.
    """
    days = visits.where("inspection_date IS NOT NULL").groupBy("permit_id", "inspection_date").agg(
        F.array_sort(F.collect_set("inspection_type")).alias("types"))
    order = Window.partitionBy("permit_id").orderBy("inspection_date")
    gaps = days.select("permit_id", F.lag("inspection_date").over(order).alias("from_date"),
                       F.col("inspection_date").alias("to_date"), F.lag("types").over(order).alias("from_types"),
                       F.col("types").alias("to_types")).where("from_date IS NOT NULL")
    return gaps.select("permit_id", "from_date", "to_date", F.datediff("to_date", "from_date").alias("days_between"),
                       "from_types", "to_types")
