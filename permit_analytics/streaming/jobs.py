"""Streaming versions of the inspection summaries, permit tagging, page extraction and contractor features.

Each job keeps its state and results in one folder. Given the same ``folder`` again, it goes on where it stopped;
without one it starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permit_analytics.operators import extract, features, inspections, permits
from permit_analytics.plans.stages import Stages
from permit_analytics.session import new_run_folder
from permit_analytics.sources.tables import PERMITS, Tables
from permit_analytics.streaming.changelog import ChangeTable, add_up, keep_latest, run_to_end, run_upserts


def visit_stream(tables: Tables, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both inspection feeds read as streams and conformed into one stream of visits."""
    return inspections.union_inspections(tables.stream("inspections", max_files_per_trigger),
                                         tables.stream("inspection_requests", max_files_per_trigger))


def approved_counts(tables: Tables, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Approved-visit counts per permit kept current as both feeds arrive; late rows count like any other."""
    counts = inspections.approved_inspection_count(visit_stream(tables, max_files_per_trigger))
    return run_upserts(counts, folder, ["permit_id"])


def first_visits(tables: Tables, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each permit's earliest visit kept current; a late row with an earlier date replaces the answer."""
    first = inspections.first_inspection(visit_stream(tables, max_files_per_trigger))
    return run_upserts(first, folder, ["permit_id"])


def daily_visits(tables: Tables, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits per inspection day and result, every late row included; rows without a date are left out."""
    visits = visit_stream(tables, max_files_per_trigger).filter(F.col("inspection_date").isNotNull())
    daily = visits.groupBy("inspection_date", "inspection_result").agg(F.count(F.lit(1)).alias("visits"))
    return run_upserts(daily, folder, ["inspection_date", "inspection_result"])


def tagged_permits(tables: Tables, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Permits tagged as they arrive against the stored descriptions.

    Rows and proven ADU ids are kept apart, so that one row's proof marks every row of its id, earlier ones too.
    """
    scoped = permits.in_scope(tables.stream("permits", max_files_per_trigger))
    rows = ChangeTable(tables.spark, f"{folder}/permits", scoped.schema)
    proven = ChangeTable(tables.spark, f"{folder}/adu_permit_ids", scoped.select("permit_id").schema,
                         keep_latest("permit_id"))

    def handle(batch: DataFrame, epoch: int) -> None:
        rows.add(batch, epoch)
        proven.add(permits.adu_permit_ids(rows.added(epoch), tables.full_descriptions), epoch)

    run_to_end(scoped, folder, handle)
    return permits.mark_adus(rows.read(), proven.read())


def extract_arriving_pages(tables: Tables, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract listings, profiles and permit histories from pages as they arrive; one outcome per permit page."""
    def results(batch: DataFrame, permit_pages: DataFrame) -> dict[str, DataFrame]:
        return {
            "listings": extract.extract_listings(batch),
            "profiles": extract.extract_profiles(extract.parse_profile_pages(batch)),
            "status_history": extract.extract_status_history(permit_pages),
            "inspection_history": extract.extract_inspection_history(permit_pages),
            "full_descriptions": extract.extract_full_descriptions(permit_pages),
            "outcomes": extract.permit_page_outcomes(permit_pages),
        }

    pages = tables.stream("crawl_pages", max_files_per_trigger)
    written = {name: ChangeTable(tables.spark, f"{folder}/{name}", rows.schema)
               for name, rows in results(pages, extract.parse_permit_pages(pages)).items()}

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = extract.parse_permit_pages(batch).persist()
        for name, rows in results(batch, parsed).items():
            written[name].add(rows, epoch)
        parsed.unpersist()

    run_to_end(pages, folder, handle)
    return written["outcomes"].read()


PERMIT_FIELDS = [f.name for f in PERMITS.fields]
VISIT_FIELDS = list(inspections.VISIT_COLUMNS)


def _envelope(permit_rows: DataFrame | None, visit_rows: DataFrame | None, template_p, template_v) -> DataFrame:
    permit_part = F.struct(*[F.col(c) for c in PERMIT_FIELDS]) if permit_rows is not None else None
    visit_part = F.struct(*[F.col(c) for c in VISIT_FIELDS]) if visit_rows is not None else None
    if permit_rows is not None:
        return permit_rows.select(F.lit("permit").alias("kind"), permit_part.alias("permit"),
                                  F.lit(None).cast(template_v).alias("visit"))
    return visit_rows.select(F.lit("visit").alias("kind"), F.lit(None).cast(template_p).alias("permit"),
                             visit_part.alias("visit"))


def contractor_features_stream(tables: Tables, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The contractor feature table kept current as permits and inspection visits arrive.

    Whether and how a permit is measured depends on the rows of its permit id alone. Each micro-batch therefore measures
    the ids it touches twice, without and with its own rows, withdraws the former from the sums of their licences and
    adds the latter. The other permits of those licences are not read.
    """
    spark = tables.spark
    permit_stream = tables.stream("permits", max_files_per_trigger)
    visit_rows = visit_stream(tables, max_files_per_trigger)
    p_type = permit_stream.select(F.struct(*PERMIT_FIELDS).alias("s")).schema["s"].dataType
    v_type = visit_rows.select(F.struct(*VISIT_FIELDS).alias("s")).schema["s"].dataType
    arriving = _envelope(permit_stream, None, p_type, v_type).unionByName(_envelope(None, visit_rows, p_type, v_type))
    stored_permits = ChangeTable(spark, f"{folder}/permits", p_type, bucket_by="permit_id")
    stored_visits = ChangeTable(spark, f"{folder}/visits", v_type, bucket_by="permit_id")

    def sums_of(permit_part: DataFrame, visit_part: DataFrame) -> DataFrame:
        tagged = permits.tag_permits(permit_part.drop("epoch"), tables.full_descriptions)
        return features.daily_sums(Stages.measured_from(tagged, visit_part.drop("epoch")))

    sums = ChangeTable(spark, f"{folder}/sums", sums_of(spark.createDataFrame([], p_type),
                                                        spark.createDataFrame([], v_type)).schema,
                       add_up(*features.SUM_KEYS))

    def handle(batch: DataFrame, epoch: int) -> None:
        # The batch is not cached: unpacked, a part of it takes many times the space it has in its file.
        new_permits = permits.in_scope(batch.filter(F.col("kind") == "permit").select("permit.*"))
        new_visits = batch.filter(F.col("kind") == "visit").select("visit.*")
        stored_permits.add(new_permits, epoch)
        stored_visits.add(new_visits, epoch)
        ids = (stored_permits.added(epoch).select("permit_id").unionByName(stored_visits.added(epoch).select("permit_id"))
               .filter(F.col("permit_id").isNotNull()).distinct().persist())
        now = [table.rows_of(ids).persist() for table in (stored_permits, stored_visits)]
        before = [rows.where(F.col("epoch") < epoch) for rows in now]
        sums.add(features.difference(sums_of(*now), sums_of(*before)), epoch)
        for rows in (ids, *now):
            rows.unpersist()

    run_to_end(arriving, folder, handle)
    return features.features_of_sums(sums.read(), Stages(spark, tables.folder).directory)


def stream_approved_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Approved-inspection counts per permit, kept current while both feeds stream in."""
    return approved_counts(Tables(spark, data_dir), folder or new_run_folder(spark, "stream_approved_counts"))


def stream_first_inspection(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each permit's earliest inspection visit, kept current as visits stream in."""
    return first_visits(Tables(spark, data_dir), folder or new_run_folder(spark, "stream_first_inspection"))


def stream_daily_inspections(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Visits per day and result, as the feeds stream in."""
    return daily_visits(Tables(spark, data_dir), folder or new_run_folder(spark, "stream_daily_inspections"))


def stream_permit_tagging(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Permits tagged as they stream in from the feed."""
    return tagged_permits(Tables(spark, data_dir), folder or new_run_folder(spark, "stream_permit_tagging"))


def stream_page_extraction(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Records extracted from stored pages as they arrive, with one outcome per permit page."""
    return extract_arriving_pages(Tables(spark, data_dir), folder or new_run_folder(spark, "stream_page_extraction"))


def stream_contractor_features(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The contractor feature table kept current as permits and inspections stream in."""
    return contractor_features_stream(Tables(spark, data_dir), folder or new_run_folder(spark, "stream_contractor_features"))
