"""Extraction jobs over stored web pages: directory result cards, contractor profiles and permit pages.

Each kind of page is parsed once per job by an Arrow map (no shuffle); the records are then taken from the parsed
arrays with Spark built-ins, so score labels, project labels, cell shifting and last-key-wins rules stay JVM-side.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from permit_analytics import config
from permit_analytics.functions import html as pages_html
from permit_analytics.functions import text

S = T.StringType()

LISTING_PARSE = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("name", S), T.StructField("score_label", S),
    T.StructField("project_labels", T.ArrayType(S)), T.StructField("link", S),
])
PAIR = T.ArrayType(T.StructType([T.StructField("key", S), T.StructField("value", S)]))
BAR = T.ArrayType(T.StructType([T.StructField("label", S), T.StructField("value", S)]))
PROFILE_PARSE = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", S), T.StructField("attributes", PAIR),
    T.StructField("numb_permits", S), T.StructField("review_text", S), T.StructField("rating_text", S),
    T.StructField("activity", BAR),
])
ROWS = T.ArrayType(T.ArrayType(S))
PERMIT_PARSE = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("permit_id", S), T.StructField("table_count", T.IntegerType()),
    T.StructField("status_rows", ROWS), T.StructField("inspection_rows", ROWS),
    T.StructField("full_description", S), T.StructField("has_description", T.BooleanType()),
])


def _arrow_map(parse_rows, schema: T.StructType):
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record in batch.to_pylist():
                rows.extend(parse_rows(record))
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return run


def pages_of(pages: DataFrame, marker: str) -> DataFrame:
    return pages.filter(F.col("url").contains(marker))


def _listing_rows(record: dict) -> list[dict]:
    return [dict(page_id=record["page_id"], position=i, **card)
            for i, card in enumerate(pages_html.listing_cards(record["html"]))]


def parse_listing_pages(pages: DataFrame) -> DataFrame:
    """One row per closed result card of each directory result page, in page order."""
    source = pages_of(pages, config.LISTING_URL_MARKER).select("page_id", "html")
    return source.mapInArrow(_arrow_map(_listing_rows, LISTING_PARSE), LISTING_PARSE)


def extract_listings(pages: DataFrame) -> DataFrame:
    """Name, score, project labels and profile link of every contractor card."""
    cards = parse_listing_pages(pages)
    return cards.select("page_id", "position", "name", text.parse_score_label("score_label").alias("bz_score"),
                        text.join_project_labels("project_labels").alias("projects"), "link")


def _profile_rows(record: dict) -> list[dict]:
    return [dict(page_id=record["page_id"], url=record["url"], **pages_html.profile_parts(record["html"]))]


def parse_profile_pages(pages: DataFrame) -> DataFrame:
    """One row per contractor profile page with its table pairs, badge and rating texts and activity bars."""
    source = pages_of(pages, config.PROFILE_URL_MARKER).select("page_id", "url", "html")
    return source.mapInArrow(_arrow_map(_profile_rows, PROFILE_PARSE), PROFILE_PARSE)


def _last_value(pairs: str, field: str, wanted: str, value: str = "value"):
    """The value of the last element of array ``pairs`` whose ``field`` equals ``wanted``, else null."""
    return F.try_element_at(F.filter(F.col(pairs), lambda x: x[field] == F.lit(wanted)), F.lit(-1))[value]


def extract_profile_attributes(parsed: DataFrame) -> DataFrame:
    """One (key, value) per page and distinct key; of repeated keys the last on the page wins."""
    pairs = parsed.select("page_id", F.posexplode("attributes").alias("pos", "pair"), "attributes")
    later = F.slice(F.col("attributes"), F.col("pos") + 2, F.greatest(F.size("attributes") - F.col("pos") - 1,
                                                                        F.lit(0)))
    is_last = ~F.exists(later, lambda x: x["key"] == F.col("pair.key"))
    return pairs.filter(is_last).select("page_id", F.col("pair.key").alias("key"), F.col("pair.value").alias("value"))


def _rating_columns():
    reviews = F.trim(F.col("review_text")).try_cast("bigint")
    rate = F.trim(F.col("rating_text")).try_cast("double")
    missing = F.col("review_text").isNull() | F.col("rating_text").isNull()
    return (F.when(missing, F.lit(0).cast("bigint")).otherwise(reviews).alias("numb_revs"),
            F.when(missing, F.lit(-1.0)).otherwise(rate).alias("rate"))


def extract_profile_rating(parsed: DataFrame) -> DataFrame:
    """Permit count, review count and star rating; a missing review count or rating gives 0 and -1 together."""
    return parsed.select("page_id", "numb_permits", *_rating_columns())


def extract_profile_activity(parsed: DataFrame) -> DataFrame:
    """Each activity bar label with the bar value at the same position counted over the whole page."""
    return parsed.select("page_id", F.posexplode("activity").alias("position", "bar")).select(
        "page_id", F.col("position").cast("int"), F.col("bar.label").alias("label"),
        F.col("bar.value").alias("value"))


def extract_profiles(parsed: DataFrame) -> DataFrame:
    """One directory profile record per profile page with the 27 fixed fields; unknown keys are dropped."""
    attrs = [(_last_value("attributes", "key", key)).alias(name) for key, name in config.ATTRIBUTE_KEYS]
    attrs[0] = _last_value("attributes", "key", config.ATTRIBUTE_KEYS[0][0]).try_cast("bigint").alias("license_no")
    bars = [_last_value("activity", "label", label).alias(name) for label, name in config.ACTIVITY_LABELS]
    return parsed.select("page_id", F.col("url").alias("link"), *attrs, "numb_permits", *_rating_columns(), *bars)


def _permit_rows(record: dict) -> list[dict]:
    return [dict(page_id=record["page_id"], permit_id=record["permit_id"],
                 **pages_html.permit_parts(record["html"]))]


def permit_page_id():
    """'id1-id2-id3' from the permit page url's query parameters."""
    parts = [F.try_parse_url(F.col("url"), F.lit("QUERY"), F.lit(k)) for k in ("id1", "id2", "id3")]
    return F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2])


def parse_permit_pages(pages: DataFrame) -> DataFrame:
    """One row per permit page with the cell texts of its first and last history tables and its description."""
    source = pages_of(pages, config.PERMIT_URL_MARKER).select("page_id", permit_page_id().alias("permit_id"), "html")
    return source.mapInArrow(_arrow_map(_permit_rows, PERMIT_PARSE), PERMIT_PARSE)


def _history(parsed: DataFrame, rows: str, columns: tuple[str, ...]) -> DataFrame:
    exploded = parsed.select("page_id", "permit_id", F.posexplode(rows).alias("position", "cells"))
    cells = text.compact_cells("cells")
    return exploded.select("page_id", "permit_id", F.col("position").cast("int"),
                           *[F.get(cells, i).alias(c) for i, c in enumerate(columns)])


STATUS_COLUMNS = ("action", "date", "person")
INSPECTION_COLUMNS = ("section", "date", "status", "inspector")


def extract_status_history(parsed: DataFrame) -> DataFrame:
    """Body rows of the first history table; empty cells dropped, later cells moving left."""
    return _history(parsed, "status_rows", STATUS_COLUMNS)


def extract_inspection_history(parsed: DataFrame) -> DataFrame:
    """Body rows of the last history table (the first when there is only one)."""
    return _history(parsed, "inspection_rows", INSPECTION_COLUMNS)


def extract_full_descriptions(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("has_description")).select("page_id", "permit_id", "full_description")


def replace_by_newest(stored: DataFrame, extracted: DataFrame, fetched: DataFrame, key: str) -> DataFrame:
    """``stored`` with all rows of each extracted key replaced by those of one page: the page fetched last among the
    pages that hold rows for the key, ties going to the larger page_id.

    ``fetched`` has one row per page (page_id, fetched_at). Rows without a key change nothing. New columns that
    ``stored`` lacks are dropped, and columns that the pages don't give are null.
    """
    offered = extracted.filter(F.col(key).isNotNull())
    newest = (offered.select(key, "page_id").distinct().join(fetched, "page_id")
              .groupBy(key).agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id")))
    taken = offered.join(newest, [key, "page_id"], "left_semi")
    return (stored.join(newest, key, "left_anti").select(*stored.columns)
            .unionByName(taken.select(*[c for c in stored.columns if c in taken.columns]), allowMissingColumns=True))


def permit_page_outcomes(parsed: DataFrame) -> DataFrame:
    """Per permit page: history row counts, whether it has a description, and 'no_table' when it has no table."""
    return parsed.select(
        "page_id", "permit_id", F.size("status_rows").alias("status_rows"),
        F.size("inspection_rows").alias("inspection_rows"), "has_description",
        F.when(F.col("table_count") == 0, F.lit("no_table")).alias("error"))
