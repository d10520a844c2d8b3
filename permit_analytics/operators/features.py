"""Per-contractor rollups of measured permits: the feature table, its ADU label and the yearly activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permit_analytics import config
from permit_analytics.functions import text

TYPE_COUNTS = (("bldg_new_count", "Bldg-New"), ("bldg_alter_repair_count", "Bldg-Alter/Repair"),
               ("bldg_addition_count", "Bldg-Addition"))
YEAR_COUNTS = tuple(f"proj_count_{y}" for y in config.FEATURE_YEARS)
YEAR_INSPECTIONS = tuple(f"avg_numb_insp_{y}" for y in config.FEATURE_YEARS)
YEAR_PERFORMANCE = tuple(f"performance_{y}" for y in config.FEATURE_YEARS)
COUNT_COLUMNS = tuple(c for c, _ in TYPE_COUNTS) + YEAR_COUNTS + ("non_adu_proj_count", "adu_proj_count")
DIRECTORY_COLUMNS = ("numb_revs", "rate") + config.DIRECTORY_COUNT_FEATURES
FEATURE_COLUMNS = (
    ("license_no", "is_adu_builder", "adu_performance_score") + tuple(c for c, _ in TYPE_COUNTS) + YEAR_COUNTS
    + YEAR_INSPECTIONS + YEAR_PERFORMANCE
    + ("experience", "non_adu_proj_count", "non_adu_avg_insp", "avg_construction_time", "w_avg_time_per_insp",
       "non_adu_avg_time_per_insp", "non_adu_avg_eval", "adu_proj_count")
    + DIRECTORY_COLUMNS
)


def weighted_mean(value: Column, weight: Column, keep: Column) -> Column:
    """sum(w * x) / sum(w) over the rows where ``keep`` holds; null when the weights sum to zero."""
    return F.try_divide(F.sum(F.when(keep, weight * value)), F.sum(F.when(keep, weight)).cast("double"))


def contractor_rollup(measured: DataFrame) -> DataFrame:
    """One row per licence of the measured permits, every feature in a single partial-then-final aggregation.

    Counts over no rows are null here, matching features that a licence has no permits for.
    """
    adu = F.col("is_adu")
    non = ~F.col("is_adu")
    norm = F.col("norm_construction_time")
    year = text.feature_year("issue_date")
    aggs = [
        (F.count_if(adu) > 0).alias("is_adu_builder"),
        weighted_mean(norm, text.days_since("issue_date", config.ADU_WEIGHT_ORIGIN), adu)
        .alias("adu_performance_score"),
        *[F.count_if(F.col("permit_type") == t).alias(c) for c, t in TYPE_COUNTS],
        *[F.count_if(year == y).alias(f"proj_count_{y}") for y in config.FEATURE_YEARS],
        *[F.avg(F.when(year == y, F.col("insp_count"))).alias(f"avg_numb_insp_{y}") for y in config.FEATURE_YEARS],
        *[F.avg(F.when(year == y, norm)).alias(f"performance_{y}") for y in config.FEATURE_YEARS],
        F.datediff(F.lit(config.EXPERIENCE_AS_OF), F.min("issue_date")).alias("experience"),
        F.count_if(non).alias("non_adu_proj_count"),
        F.avg(F.when(non, F.col("insp_count"))).alias("non_adu_avg_insp"),
        F.avg(F.when(non, F.col("construction_time"))).alias("avg_construction_time"),
        weighted_mean(norm, text.days_since("issue_date", config.NON_ADU_WEIGHT_ORIGIN), non)
        .alias("w_avg_time_per_insp"),
        F.avg(F.when(non, norm)).alias("non_adu_avg_time_per_insp"),
        F.avg(F.when(non, F.col("valuation"))).alias("non_adu_avg_eval"),
        F.count_if(adu).alias("adu_proj_count"),
    ]
    rolled = measured.groupBy("license_no").agg(*aggs)
    return rolled.select(*[F.nullif(F.col(c), F.lit(0)).alias(c) if c in COUNT_COLUMNS else F.col(c)
                           for c in rolled.columns])


# Sums are kept by everything that decides which features a permit counts for, and how much.
SUM_KEYS = ("license_no", "issue_date", "is_adu", "permit_type")


def daily_sums(measured: DataFrame) -> DataFrame:
    """Amounts from which the features follow. Those of single permits can be added later, or withdrawn."""
    return measured.groupBy(*SUM_KEYS).agg(
        F.count(F.lit(1)).alias("permits"), F.sum("insp_count").alias("insp_count"),
        F.sum(F.col("construction_time").cast("bigint")).alias("construction_time"),
        F.sum("norm_construction_time").alias("norm_construction_time"),
        F.coalesce(F.sum("valuation"), F.lit(0.0)).alias("valuation"), F.count("valuation").alias("valued"))


def difference(after: DataFrame, before: DataFrame) -> DataFrame:
    """What has to be added to the sums ``before`` to get those ``after``."""
    amounts = [c for c in after.columns if c not in SUM_KEYS]
    withdrawn = before.select(*SUM_KEYS, *[(-F.col(c)).alias(c) for c in amounts])
    return after.unionByName(withdrawn).groupBy(*SUM_KEYS).agg(*[F.sum(c).alias(c) for c in amounts])


def rollup_of_sums(sums: DataFrame) -> DataFrame:
    """The same rows as :func:`contractor_rollup`, from sums instead of permits."""
    adu, non = F.col("is_adu"), ~F.col("is_adu")
    year, norm = text.feature_year("issue_date"), "norm_construction_time"

    def total(amount: str, keep: Column) -> Column:
        return F.coalesce(F.sum(F.when(keep, F.col(amount))), F.lit(0))

    def mean(amount: str, keep: Column, count: str = "permits") -> Column:
        return F.try_divide(F.sum(F.when(keep, F.col(amount))).cast("double"), F.sum(F.when(keep, F.col(count))).cast("double"))

    def weighted(origin: dt.date, keep: Column) -> Column:
        weight = F.when(keep, text.days_since("issue_date", origin))
        return F.try_divide(F.sum(weight * F.col(norm)), F.sum(weight * F.col("permits")).cast("double"))

    rolled = sums.where("permits > 0").groupBy("license_no").agg(
        (total("permits", adu) > 0).alias("is_adu_builder"),
        weighted(config.ADU_WEIGHT_ORIGIN, adu).alias("adu_performance_score"),
        *[total("permits", F.col("permit_type") == t).alias(c) for c, t in TYPE_COUNTS],
        *[total("permits", year == y).alias(f"proj_count_{y}") for y in config.FEATURE_YEARS],
        *[mean("insp_count", year == y).alias(f"avg_numb_insp_{y}") for y in config.FEATURE_YEARS],
        *[mean(norm, year == y).alias(f"performance_{y}") for y in config.FEATURE_YEARS],
        F.datediff(F.lit(config.EXPERIENCE_AS_OF), F.min("issue_date")).alias("experience"),
        total("permits", non).alias("non_adu_proj_count"),
        mean("insp_count", non).alias("non_adu_avg_insp"),
        mean("construction_time", non).alias("avg_construction_time"),
        weighted(config.NON_ADU_WEIGHT_ORIGIN, non).alias("w_avg_time_per_insp"),
        mean(norm, non).alias("non_adu_avg_time_per_insp"),
        mean("valuation", non, "valued").alias("non_adu_avg_eval"),
        total("permits", adu).alias("adu_proj_count"))
    return rolled.select(*[F.nullif(F.col(c), F.lit(0)).alias(c) if c in COUNT_COLUMNS else F.col(c)
                           for c in rolled.columns])


def features_of_sums(sums: DataFrame, directory: DataFrame) -> DataFrame:
    """The contractor feature table from sums; equals :func:`contractor_features` of the permits behind them."""
    return zero_fill(_with_directory(rollup_of_sums(sums), directory))


def _with_directory(rolled: DataFrame, directory: DataFrame) -> DataFrame:
    """Licences with a non-ADU measured permit beside their directory block."""
    return (rolled.filter(F.col("non_adu_proj_count") > 0).join(directory, "license_no", "left")
            .select(*FEATURE_COLUMNS))


def contractor_features_unfilled(measured: DataFrame, directory: DataFrame) -> DataFrame:
    """Licences with a non-ADU measured permit, their features and directory block, nulls kept."""
    return _with_directory(contractor_rollup(measured), directory)


def zero_fill(features: DataFrame) -> DataFrame:
    """Every null number becomes 0, so a contractor with no permits of a kind scores 0 for it."""
    return features.na.fill(0)


def contractor_features(measured: DataFrame, directory: DataFrame) -> DataFrame:
    return zero_fill(contractor_features_unfilled(measured, directory))


# Tasks that may share the permits of one licence.
PERMIT_SHARES = 16


def adu_builder_permits(measured: DataFrame, unfilled: DataFrame) -> DataFrame:
    """Each ADU builder's unfilled features beside each of its measured ADU permits and their recency weights.

    The latest-permit weight is a scalar subquery, so no cross join or global window is needed. The permits of a builder
    are dealt over ``PERMIT_SHARES`` tasks, and the builder's one row is sent to each of them.
    """
    adu = measured.filter(F.col("is_adu"))
    w = text.days_since("issue_date", config.ADU_WEIGHT_ORIGIN)
    w_max = adu.select(F.max(w)).scalar()
    permits = adu.select(
        "license_no", "permit_id", "permit_type", "issue_date", "status_date", "valuation",
        "first_inspection_date", "insp_count", "construction_time", "norm_construction_time",
        F.try_divide(w.cast("double"), w_max.cast("double")).alias("freshness_score"),
    ).withColumn("proj_final_score", F.col("freshness_score") * F.col("norm_construction_time"))
    permits = permits.withColumn("share", F.pmod(F.xxhash64("permit_id"), F.lit(PERMIT_SHARES)).cast("int"))
    builders = unfilled.filter(F.col("is_adu_builder")).withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(PERMIT_SHARES - 1))))
    return builders.join(permits, ["license_no", "share"]).drop("share").select(*FEATURE_COLUMNS, *permits.columns[1:-1])


def distinct_licenses(measured: DataFrame) -> DataFrame:
    return measured.groupBy("license_no").agg(F.bool_or("is_adu").alias("is_adu_builder"))


def yearly_activity(measured: DataFrame) -> DataFrame:
    """Per licence and feature year: measured permit count, mean approved inspections and days per inspection."""
    return (measured.withColumn("year", text.feature_year("issue_date")).filter(F.col("year").isNotNull())
            .groupBy("license_no", "year")
            .agg(F.count(F.lit(1)).alias("proj_count"), F.avg("insp_count").alias("avg_numb_insp"),
                 F.avg("norm_construction_time").alias("performance")))


def adu_scores(measured: DataFrame) -> DataFrame:
    """Recency-weighted days per inspection over each licence's measured ADU permits, ADU-only licences too."""
    adu = F.col("is_adu")
    return (measured.filter(adu).groupBy("license_no")
            .agg(F.count(F.lit(1)).alias("adu_proj_count"),
                 weighted_mean(F.col("norm_construction_time"),
                               text.days_since("issue_date", config.ADU_WEIGHT_ORIGIN), F.lit(True))
                 .alias("adu_performance_score")))
