"""The backtest of the ranking and the refresh from stored pages, with answers worked out by hand."""

from __future__ import annotations

import os
from datetime import date

import pytest

from permit_analytics.operators.cohorts import backtest_rows
from permit_analytics.operators.extract import replace_by_newest
from permit_analytics.plans import ranker_jobs
from tests.frames import rows_of


def _measured(spark, rows):
    """Made-up measured permits: (license_no, is_adu, status_date, days per inspection)."""
    full = [(f"p{i}", licence, "Bldg-New", date(2017, 3, 1), done, 1000.0, adu, date(2017, 4, 1), 5, int(5 * norm), norm)
            for i, (licence, adu, done, norm) in enumerate(rows)]
    return spark.createDataFrame(full, "permit_id string, license_no bigint, permit_type string, issue_date date, "
                                 "status_date date, valuation double, is_adu boolean, first_inspection_date date, "
                                 "insp_count bigint, construction_time int, norm_construction_time double")


def test_backtest_rows_know_only_the_past(spark):
    before, after = date(2018, 12, 31), date(2019, 1, 1)
    rows = [(1, True, before, 10.0), (1, False, before, 20.0), (1, True, after, 90.0),   # trains on its past ADU
            (2, False, before, 20.0), (2, False, before, 30.0), (2, True, after, 12.0),  # its first ADU comes later
            (3, False, before, 20.0), (3, True, after, 12.0),                            # too little past
            (4, False, before, 20.0), (4, False, before, 20.0),                          # never builds an ADU
            (5, True, before, 20.0)]                                                     # nothing but ADUs
    got = {r["license_no"]: (r["is_test"], r["label"]) for r in backtest_rows(_measured(spark, rows), after).collect()}
    assert got == {1: (False, pytest.approx(10.0)), 2: (True, pytest.approx(12.0))}


def test_backtest_report_without_training_rows(spark):
    rows = [(0, 1, True, 5.0, 100, None), (0, 2, True, 9.0, 50, None), (1, 1, False, 4.0, 9, 4.0),
            (1, 2, False, 6.0, 9, 6.0), (1, 3, True, 7.0, 9, 8.0)]
    scored = spark.createDataFrame(rows, "repeat int, license_no bigint, is_test boolean, label double, experience int, "
                                         "prediction double")
    got = [tuple(r)[1:] for r in ranker_jobs.backtest_report(scored, 10).orderBy("cutoff").collect()]
    assert got == [(0, 2, None, 0.2, None, None), (2, 1, 0.1, 0.1, 1.0, 2.0), (0, 0, None, None, None, None)]


def test_rows_of_the_page_fetched_last_replace_a_key(spark):
    stored = spark.createDataFrame([(1, "a", "old"), (2, "a", "old"), (3, "b", "kept"), (4, None, "kept")],
                                   "row_no bigint, permit_id string, full_description string")
    pages = spark.createDataFrame([(1, 10), (2, 20), (3, 20), (4, 30)], "page_id bigint, fetched_at int")
    found = spark.createDataFrame([(1, "a", "first"), (2, "a", "second"), (3, "a", "third"), (1, "c", "new"),
                                   (4, None, "lost")], "page_id bigint, permit_id string, full_description string")
    once = replace_by_newest(stored, found, pages, "permit_id")
    expected = [(None, "a", "third"), (None, "c", "new"), (3, "b", "kept"), (4, None, "kept")]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(expected, key=str)
    again = replace_by_newest(once, found, pages, "permit_id")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(expected, key=str)
