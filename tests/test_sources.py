"""Scans of shard files and of the public feeds with declared schemas."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from permit_analytics.plans import scans
from permit_analytics.sources import tables as T
from permit_analytics.sources.sinks import write_table
from tests.conftest import data_root


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(text)


def test_shards_take_their_number_from_the_file_name_and_rows_from_the_index(spark, scratch_dir):
    # Made-up directory shards in the layout of a pandas export: unnamed index column first.
    _write(scratch_dir, "profiles_2.csv", ',license_no,status,numb_revs,rate\n0,11,Active,3,4.5\n1,12,,0,-1\n')
    _write(scratch_dir, "profiles_10.csv", ',license_no,status,numb_revs,rate\n0,,Inactive,1.0,5\n')
    df = T.read_shards(spark, os.path.join(scratch_dir, "profiles_*.csv"), T.PROFILES)
    assert df.columns == [f.name for f in T.PROFILES.fields]
    rows = sorted((r.shard_no, r.row_no, r.license_no, r.status, r.numb_revs, r.rate) for r in df.collect())
    assert rows == [(2, 0, 11, "Active", 3, 4.5), (2, 1, 12, None, 0, -1.0), (10, 0, None, "Inactive", 1, 5.0)]


def test_shards_without_an_index_leave_the_row_number_null(spark, scratch_dir):
    _write(scratch_dir, "descriptions_3.csv", 'permit_id,full_description\n18016-10000-00002,"New ADU, detached"\n')
    df = T.read_shards(spark, os.path.join(scratch_dir, "descriptions_*.csv"), T.FULL_DESCRIPTIONS,
                       shard_col="batch_no")
    assert [tuple(r) for r in df.collect()] == [(3, None, "18016-10000-00002", "New ADU, detached")]


def test_shards_with_different_headers_are_bound_by_name(spark, scratch_dir):
    # Made-up directory shards; the second has one more column before the licence.
    _write(scratch_dir, "details0.csv", ",License #,rate,Home Additions,< $5k\n0,11,4.5,12 projects,1 project\n")
    _write(scratch_dir, "details1.csv", ',link,License #,rate,Home Additions\n0,"/contractor/a, b",12,5,\n')
    df = T.read_shards(spark, os.path.join(scratch_dir, "details*.csv"), T.PROFILES, aliases=T.ALIASES["profiles"])
    rows = sorted((r.shard_no, r.row_no, r.license_no, r.rate, r.home_additions, r.cost_under_5k) for r in df.collect())
    assert rows == [(0, 0, 11, 4.5, "12 projects", "1 project"), (1, 0, 12, 5.0, None, None)]


def test_published_permit_files_are_read_by_their_headers(spark, scratch_dir):
    # Made-up permits in the column order and date style of the published file.
    _write(scratch_dir, "permits.csv", "Status,PCIS Permit #,License #,Issue Date,Status Date,Work Description\n"
           'Issued,18010-10000-00001,77,03/09/2018,2019-01-02,"New ""ADU"",\ndetached"\n'
           'Issued,18010-10000-00002,,,13/45/2018,""\n')
    rows = T.Tables(spark, scratch_dir, "csv").permits.orderBy("permit_id").select(
        "permit_id", "license_no", "issue_date", "status_date", "work_description").collect()
    assert [tuple(r) for r in rows] == [
        ("18010-10000-00001", 77, dt.date(2018, 3, 9), dt.date(2019, 1, 2), 'New "ADU",\ndetached'),
        ("18010-10000-00002", None, None, None, "")]


def test_csv_tables_keep_quotes_breaks_and_the_difference_of_null_and_empty(spark, scratch_dir):
    rows = [(1, 'Smith "Bob", Inc\\'), (2, ""), (3, None), (4, " two\nlines ")]
    table = write_table(spark.createDataFrame(rows, "id int, name string"), os.path.join(scratch_dir, "t"), "csv")
    assert sorted(tuple(r) for r in table.collect()) == rows


def test_scan_inspections_keeps_every_row_and_the_declared_types(spark):
    folder = os.path.join(data_root(), "odd")
    df = scans.scan_inspections(spark, folder)
    raw = spark.read.parquet(os.path.join(folder, "inspections.parquet"))
    assert [f.name for f in df.schema.fields] == [f.name for f in T.INSPECTIONS.fields]
    assert df.count() == raw.count()
    assert df.exceptAll(raw.select(*df.columns)).count() == 0


def test_records_of_another_width_are_skipped_and_never_padded(spark, scratch_dir):
    # Made-up listings: one record is short, one long; a quoted line break doesn't end a record.
    _write(scratch_dir, "listings.csv", ",name,bz_score,projects,link\n"
           '0,"A, B & Co",90,,/a\n1,Short,80,/b\n2,"Two\nlines",-1,"",/c\n3,Long,70,,/d,more\n4,Last,60,x & ,/e\n')
    listings = T.Tables(spark, scratch_dir, "csv").listings
    assert listings.count() == 3
    assert sorted(tuple(r) for r in listings.collect()) == [
        (0, "A, B & Co", 90, None, "/a"), (2, "Two\nlines", -1, "", "/c"), (4, "Last", 60, "x & ", "/e")]
    assert sorted(r.listing_no for r in listings.select("listing_no").collect()) == [0, 2, 4]


def test_files_with_one_header_share_one_scan(spark, scratch_dir):
    for i in range(12):
        column = "link,License #" if i % 2 else "License #"
        _write(scratch_dir, f"profiles_{i}.csv", f",{column},rate\n0,{'/x,' if i % 2 else ''}{i},4\n")
    df = T.read_shards(spark, os.path.join(scratch_dir, "profiles_*.csv"), T.PROFILES, aliases=T.ALIASES["profiles"])
    assert sorted((r.shard_no, r.license_no) for r in df.collect()) == [(i, i) for i in range(12)]
    assert df._jdf.queryExecution().sparkPlan().toString().count("FileScan csv") == 2


def test_a_missing_header_is_named(spark, scratch_dir):
    _write(scratch_dir, "profiles_0.csv", ",License #,numb_revs,rate\n0,11,1,4.5\n")
    with pytest.raises(ValueError, match="profiles_0.csv has no column 'Home Additions'"):
        T.CsvFiles(spark, scratch_dir).profiles


def test_csv_streams_bind_columns_by_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "inspections.csv")
    os.makedirs(folder)
    # Made-up visits with the columns in another order than the table's.
    _write(folder, "a.csv", "Inspection Result,PERMIT,Inspection Type,Inspection Date\n"
           "Approved,18010 10000 00001,Framing,03/09/2018\nApproved,too short\n")
    arriving = T.Tables(spark, scratch_dir, "csv").stream("inspections")
    query = (arriving.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/checkpoint")
             .trigger(availableNow=True).start(f"{scratch_dir}/out"))
    query.awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect()] == [
        ("18010 10000 00001", "03/09/2018", "Framing", "Approved")]
