"""Permit scope filters, ADU candidate text rules, permit-id codes and the ADU tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permit_analytics import config
from permit_analytics.functions import text


def licensed(permits: DataFrame) -> DataFrame:
    """Permits pulled by a licensed contractor; owner-builders carry 0 or null."""
    return permits.filter(F.col("license_no") > 0)


def building(permits: DataFrame) -> DataFrame:
    return permits.filter(F.col("permit_type").isin(*config.BUILDING_TYPES))


def finished(permits: DataFrame) -> DataFrame:
    return permits.filter(F.col("status").isin(*config.FINISHED_STATUSES))


def dwelling(permits: DataFrame) -> DataFrame:
    return permits.filter(F.col("permit_sub_type") == config.DWELLING_SUB_TYPE)


def in_scope(permits: DataFrame) -> DataFrame:
    """Finished one- or two-family dwelling building permits of licensed contractors."""
    return permits.transform(licensed).transform(building).transform(finished).transform(dwelling)


def adu_candidates(permits: DataFrame) -> DataFrame:
    """Distinct ids of in-scope permits whose short description suggests an ADU; their pages are worth fetching."""
    return (in_scope(permits).filter(text.is_adu_candidate_text("work_description"))
            .select("permit_id").distinct())


def permit_code_parts(permits: DataFrame) -> DataFrame:
    """Year, type and supplement codes, the three URL parts and the ADU code rule of each distinct permit id."""
    ids = permits.select("permit_id").distinct()
    pid = F.col("permit_id")
    return ids.select(
        pid,
        text.year_code(pid).alias("year_code"),
        text.type_code(pid).alias("type_code"),
        text.supplement_code(pid).alias("supplement_code"),
        text.id_part(pid, 0).alias("id1"),
        text.id_part(pid, 1).alias("id2"),
        text.id_part(pid, 2).alias("id3"),
        F.coalesce(text.passes_code_rule(pid), F.lit(False)).alias("passes_code_rule"),
    )


def described_ids(descriptions: DataFrame) -> DataFrame:
    """Distinct permit ids with at least one full description free of the excluded words."""
    return (descriptions.filter(F.col("permit_id").isNotNull() & text.is_clean_description("full_description"))
            .select("permit_id").distinct())


def _proves_adu() -> Column:
    """Issued after the ADU start date, with an id that passes the code rule."""
    return F.coalesce((F.col("issue_date") > F.lit(config.ADU_ISSUED_AFTER)) & text.passes_code_rule("permit_id"),
                      F.lit(False))


def adu_permit_ids(scoped: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Ids of in-scope permits issued after the ADU start date, passing the code rule, with a clean description."""
    eligible = scoped.filter(_proves_adu()).select("permit_id")
    return eligible.join(described_ids(descriptions), "permit_id", "left_semi").distinct()


def mark_adus(scoped: DataFrame, adu_ids: DataFrame) -> DataFrame:
    """Every row, marked ``is_adu`` if its permit id is among the distinct ``adu_ids``. No row is multiplied."""
    marks = adu_ids.withColumn("is_adu", F.lit(True))
    return (scoped.join(marks, "permit_id", "left")
            .select(*scoped.columns, F.coalesce(F.col("is_adu"), F.lit(False)).alias("is_adu")))


def tag_permits(permits: DataFrame, descriptions: DataFrame) -> DataFrame:
    """In-scope permits, every row kept, each marked ``is_adu`` if any row of its id proves an ADU.

    The permits are read once. Their rows meet by permit id, which later joins with inspections need as well.
    """
    scoped = in_scope(permits)
    described = mark_adus(scoped, described_ids(descriptions))
    proof = F.col("is_adu") & _proves_adu()
    return described.withColumn("is_adu", F.max(proof).over(Window.partitionBy("permit_id")))
