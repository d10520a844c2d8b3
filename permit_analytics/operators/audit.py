"""Rows of new downloads that the jobs would misread or silently lose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permit_analytics import config
from permit_analytics.functions.text import in_any_spelling

PERMIT_ID = r"^[0-9]{5}-[0-9]{5}-[0-9]+\z"

# What is looked for in each table.
PROBLEMS = {
    "permits": ("bad_permit_id", "status_spelling", "unknown_license"),
    "inspections": ("unreadable_date", "result_spelling", "unknown_permit"),
    "inspection_requests": ("unreadable_date", "result_spelling", "unknown_permit"),
    "full_descriptions": ("no_text",),
    "profiles": ("no_license",),
}


def _misspelt(column: str, values: tuple[str, ...]) -> Column:
    return in_any_spelling(column, values) & ~F.col(column).isin(*values)


def _known(rows: DataFrame, key: str, others: DataFrame) -> DataFrame:
    """Mark the rows whose key is in the other table."""
    keys = others.select(key).where(F.col(key).isNotNull()).distinct().withColumn("known", F.lit(True))
    return rows.join(keys, key, "left")


def _with_problems(rows: DataFrame, **found: Column) -> DataFrame:
    names = F.array(*[F.when(condition, F.lit(name)) for name, condition in found.items()])
    return rows.withColumn("problems", F.array_compact(names)).drop("known")


def _audit_visits(visits: DataFrame, permits: DataFrame) -> DataFrame:
    return _with_problems(_known(visits, "permit_id", permits), unreadable_date=F.col("inspection_date").isNull(),
                          result_spelling=_misspelt("inspection_result", (config.APPROVED,)),
                          unknown_permit=F.col("known").isNull())


def find_problems(permits: DataFrame, public_visits: DataFrame, scraped_visits: DataFrame, descriptions: DataFrame,
                  profiles: DataFrame, licenses: DataFrame) -> dict[str, DataFrame]:
    """Every table with the names of each row's ``problems``; most rows have none."""
    return {
        "permits": _with_problems(
            _known(permits, "license_no", licenses),
            bad_permit_id=~F.coalesce(F.col("permit_id").rlike(PERMIT_ID), F.lit(False)),
            status_spelling=_misspelt("status", config.FINISHED_STATUSES),
            unknown_license=(F.col("license_no") > 0) & F.col("known").isNull()),
        "inspections": _audit_visits(public_visits, permits),
        "inspection_requests": _audit_visits(scraped_visits, permits),
        "full_descriptions": _with_problems(
            descriptions, no_text=F.coalesce(F.trim("full_description") == "", F.lit(True))),
        "profiles": _with_problems(profiles, no_license=F.col("license_no").isNull()),
    }


def count_problems(total: DataFrame, bad: DataFrame, table_name: str) -> DataFrame:
    """One row per problem that the table is audited for: its rows, and those with the problem."""
    named = F.explode(F.array(*map(F.lit, PROBLEMS[table_name]))).alias("problem")
    counts = bad.select(F.explode("problems").alias("problem")).groupBy("problem").agg(F.count(F.lit(1)).alias("bad_rows"))
    return total.agg(F.count(F.lit(1)).alias("total_rows")).select("total_rows", named).join(
        counts, "problem", "left").select(F.lit(table_name).alias("table_name"), "problem", "total_rows",
                                          F.coalesce("bad_rows", F.lit(0).cast("bigint")).alias("bad_rows"))
