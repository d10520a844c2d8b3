"""Declared schemas of the input tables and their batch and streaming scans.

Every scan binds columns by name and gives each column its declared type; a value that does not fit becomes null
instead of failing the read. Parquet is the preferred format; CSV files are read as text and cast the same way.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from permit_analytics import config
from permit_analytics.functions.text import parse_inspection_date

S, L, I, D, DATE, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType(),
                        T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PERMITS = _schema(
    ("permit_id", S), ("license_no", L), ("permit_type", S), ("permit_sub_type", S), ("status", S),
    ("issue_date", DATE), ("status_date", DATE), ("work_description", S), ("valuation", D), ("zip_code", S),
    ("contractor_name", S), ("address", S), ("latitude", D), ("longitude", D),
)
# The permit columns the contractor jobs read.
PERMIT_CORE_COLUMNS = ("permit_id", "license_no", "permit_type", "permit_sub_type", "status", "issue_date",
                       "status_date", "work_description", "valuation")
INSPECTIONS = _schema(("permit_ref", S), ("inspection_date", S), ("inspection_type", S), ("inspection_result", S))
INSPECTION_REQUESTS = _schema(
    ("batch_no", I), ("row_no", L), ("permit_id", S), ("section", S), ("date", S), ("status", S), ("inspector", S),
)
FULL_DESCRIPTIONS = _schema(("batch_no", I), ("row_no", L), ("permit_id", S), ("full_description", S))
PROFILES = _schema(
    ("shard_no", I), ("row_no", L), ("license_no", L), ("status", S), ("insurer", S), ("insured_up_to", S),
    ("bonded_agent", S), ("bonded_value", S), ("workers_comp_value", S), ("workers_comp", S), ("numb_permits", S),
    ("numb_revs", L), ("rate", D), ("projects_2020", S), ("projects_2019", S), ("projects_2018", S),
    ("projects_2017", S), ("projects_2016", S), ("home_additions", S), ("new_constructions", S),
    ("kitchen_remodels", S), ("garage_constructions", S), ("cost_under_5k", S), ("cost_5k_20k", S),
    ("cost_20k_50k", S), ("cost_50k_100k", S), ("cost_100k_250k", S), ("cost_250k_500k", S), ("cost_500k_1m", S),
)
LISTINGS = _schema(("listing_no", L), ("name", S), ("bz_score", I), ("projects", S), ("link", S))
LICENSES = _schema(
    ("license_no", L), ("business_name", S), ("business_type", S), ("city", S), ("zip_code", S),
    ("classifications", T.ArrayType(S)), ("issue_date", DATE), ("expiration_date", DATE), ("status", S),
)
CRAWL_PAGES = _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S))

SCHEMAS: dict[str, T.StructType] = {
    "permits": PERMITS,
    "inspections": INSPECTIONS,
    "inspection_requests": INSPECTION_REQUESTS,
    "full_descriptions": FULL_DESCRIPTIONS,
    "profiles": PROFILES,
    "listings": LISTINGS,
    "licenses": LICENSES,
    "crawl_pages": CRAWL_PAGES,
}

# Column headers of the published and scraped files, mapped to our names.
ALIASES: dict[str, dict[str, str]] = {
    "permits": {
        "PCIS Permit #": "permit_id", "License #": "license_no", "Permit Type": "permit_type",
        "Permit Sub-Type": "permit_sub_type", "Status": "status", "Issue Date": "issue_date",
        "Status Date": "status_date", "Work Description": "work_description", "Valuation": "valuation",
    },
    "inspections": {
        "PERMIT": "permit_ref", "Inspection Date": "inspection_date", "Inspection Type": "inspection_type",
        "Inspection Result": "inspection_result",
    },
    "inspection_requests": {"permit_ID": "permit_id"},
    "full_descriptions": {"permit_ID": "permit_id"},
    "profiles": dict(config.ATTRIBUTE_KEYS + config.ACTIVITY_LABELS),
    "listings": {"index": "listing_no", "_c0": "listing_no", "": "listing_no"},
    "licenses": {"LicenseNumber": "license_no"},
}

# Quotes are doubled inside quoted text, which may hold commas and line breaks. An empty field is null and a quoted one is
# empty text; that takes a mark for null that no text holds.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\0", "emptyValue": ""}
HEADERS_READ_AT_ONCE = 16

# What the contractor features are computed from.
FEATURE_INPUTS = {
    "permits": PERMIT_CORE_COLUMNS,
    "inspections": tuple(INSPECTIONS.names),
    "inspection_requests": ("permit_id", "section", "date", "status"),
    "full_descriptions": ("permit_id", "full_description"),
    "profiles": ("license_no", "numb_revs", "rate", *config.DIRECTORY_COUNT_FEATURES),
}
# Scraped tables come as numbered files, and the column that takes the number.
SHARDED = {"inspection_requests": "batch_no", "full_descriptions": "batch_no", "profiles": "shard_no"}


def _fit(source: Column, source_type: T.DataType | None, target: T.DataType) -> Column:
    if source_type is None:
        return F.lit(None).cast(target)
    if source_type == target:
        return source
    if isinstance(target, T.ArrayType) and isinstance(source_type, T.StringType):
        # Text lists such as "[B, C-33]" or "B,C-33".
        inner = F.regexp_replace(source, r"^\s*\[|\]\s*$", "")
        return F.when(F.trim(inner) == "", F.array().cast(target)).otherwise(
            F.transform(F.split(inner, ","), lambda x: F.trim(x)))
    if isinstance(target, (T.LongType, T.IntegerType)) and isinstance(source_type, T.StringType):
        # Whole numbers written as "12.0" by tools that store missing integers as floats.
        as_double = source.try_cast(T.DoubleType())
        whole = F.when(as_double == F.floor(as_double), as_double)
        return F.coalesce(source.try_cast(target), whole.try_cast(target))
    if isinstance(target, T.DateType) and isinstance(source_type, T.StringType):
        return F.coalesce(source.try_cast(target), parse_inspection_date(source))
    return source.try_cast(target)


def conform(df: DataFrame, schema: T.StructType, aliases: dict[str, str] | None = None) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, cast to the declared types; missing columns are null."""
    present = {f.name: f for f in df.schema.fields}
    for raw, ours in (aliases or {}).items():
        if raw in present and ours not in present:
            present[ours] = present[raw]
    columns = []
    for field in schema.fields:
        source = present.get(field.name)
        if source is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            columns.append(_fit(F.col(f"`{source.name}`"), source.dataType, field.dataType).alias(field.name))
    return df.select(*columns)


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lowered = path.lower().rstrip("/")
    for ext in ("csv", "json", "orc"):
        if lowered.endswith("." + ext):
            return ext
    return "parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None,
               aliases: dict[str, str] | None = None, needed: Sequence[str] = (), **options: str) -> DataFrame:
    """Scan one table with a declared schema. CSV is read as text with a header and cast column by column.

    A CSV table may be many files whose columns differ; each is bound by its own header. A file that lacks one of the
    ``needed`` columns stops the job with the header's name. Records with too few or too many fields are skipped.
    """
    kind = _format_of(path, fmt)
    if kind != "csv":
        return conform(spark.read.options(**options).format(kind).load(path), schema, aliases)
    parts = [conform(rows, schema, aliases) for rows in _read_layouts(spark, path, aliases, needed, options)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def csv_layouts(spark: SparkSession, path: str, **options: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files at ``path`` (a file, a folder or a glob), grouped by their header lines.

    Only names and first lines are read. Files without a line have no layout and are left out.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path).select("path")
    paths = sorted(row.path for row in files.collect())  # one row per file
    reader = spark.read.options(**CSV_OPTIONS | options)
    with ThreadPoolExecutor(HEADERS_READ_AT_ONCE) as pool:
        headers = list(pool.map(lambda file: tuple(reader.csv(file).columns), paths))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, paths):
        if header:
            layouts.setdefault(header, []).append(file)
    return layouts


def _read_layouts(spark: SparkSession, path: str, aliases: dict[str, str] | None, needed: Sequence[str],
                  options: dict[str, str]) -> Iterator[DataFrame]:
    """One scan, all text, for all files that share a header line."""
    for header, files in csv_layouts(spark, path, **options).items():
        known = set(header) | {ours for raw, ours in (aliases or {}).items() if raw in header}
        for column in needed:
            if column not in known:
                raw = next((raw for raw, ours in (aliases or {}).items() if ours == column), column)
                raise ValueError(f"{files[0]} has no column {raw!r}")
        # With all columns parsed, a record of another width than its header's is malformed.
        yield (spark.read.schema(_schema(*((name, S) for name in header)))
               .options(**CSV_OPTIONS | {"mode": "DROPMALFORMED", "columnPruning": "false"} | options).csv(files))


def read_shards(spark: SparkSession, pattern: str, schema: T.StructType, shard_col: str = "shard_no",
                row_col: str = "row_no", aliases: dict[str, str] | None = None, needed: Sequence[str] = (),
                **options: str) -> DataFrame:
    """Read numbered CSV shards (``profiles_0.csv`` ... ``profiles_12.csv``) as one table.

    ``shard_col`` is the last number in each file's name, so shards can be listed by a glob in any order.
    ``row_col`` is the row index that the writing tool put in an unnamed first column (``_c0`` or an empty header); a
    file without one leaves it null. Shards may differ in their columns; those with the same header share one scan.
    """
    aliases = {"_shard": shard_col, "_c0": row_col, "": row_col, "Unnamed: 0": row_col, **(aliases or {})}
    shard = F.regexp_extract("_metadata.file_name", r"(\d+)\D*$", 1).try_cast("int")
    parts = [conform(rows.withColumn("_shard", shard), schema, aliases)
             for rows in _read_layouts(spark, pattern, aliases, needed, options)]
    if not parts:
        raise FileNotFoundError(pattern)
    return reduce(DataFrame.unionByName, parts)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
                fmt: str | None = None, aliases: dict[str, str] | None = None) -> DataFrame:
    """Read a folder of arriving files, or one file, as a stream with the declared schema.

    CSV files are bound by the header of those already there; a later file with another header stops the stream.
    """
    kind = _format_of(path, fmt)
    reader = spark.readStream.format(kind)
    if kind == "csv":
        header, *others = csv_layouts(spark, path)
        if others:
            raise ValueError(f"the files of a stream need one header, but {path} has {1 + len(others)}")
        reader = reader.schema(_schema(*((name, S) for name in header))).options(
            **CSV_OPTIONS, mode="DROPMALFORMED", columnPruning="false", enforceSchema="false")
    else:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return conform(reader.option("pathGlobFilter", name).load(folder), schema, aliases)
    return conform(reader.load(path), schema, aliases)


class Tables:
    """The input tables of one data folder, each scanned on first use with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), SCHEMAS[name], self.fmt, ALIASES.get(name))
        return self._cache[name]

    def replace(self, name: str, rows: DataFrame) -> None:
        """Use ``rows`` instead of the stored table from now on."""
        self._cache[name] = conform(rows, SCHEMAS[name])

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        return read_stream(self.spark, self.path(name), SCHEMAS[name], max_files_per_trigger, self.fmt, ALIASES.get(name))

    permits = property(lambda self: self.table("permits"))
    inspections = property(lambda self: self.table("inspections"))
    inspection_requests = property(lambda self: self.table("inspection_requests"))
    full_descriptions = property(lambda self: self.table("full_descriptions"))
    profiles = property(lambda self: self.table("profiles"))
    listings = property(lambda self: self.table("listings"))
    licenses = property(lambda self: self.table("licenses"))
    crawl_pages = property(lambda self: self.table("crawl_pages"))


class CsvFiles(Tables):
    """The inputs of the contractor features as downloaded and scraped: a folder of CSV files with their own headers.

    ``permits.csv`` and ``inspections.csv`` are files or folders of files; the scraped tables are numbered files such as
    ``profiles_0.csv``. A missing header that the features need is an error that names it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "csv")

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            schema, needed = SCHEMAS[name], FEATURE_INPUTS[name]
            self._cache[name] = (
                read_shards(self.spark, f"{self.folder}/{name}_*.csv", schema, SHARDED[name], aliases=ALIASES[name],
                            needed=needed) if name in SHARDED else
                read_table(self.spark, self.path(name), schema, self.fmt, ALIASES[name], needed))
        return self._cache[name]
