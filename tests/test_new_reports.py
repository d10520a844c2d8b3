"""Inspection cadence, listing track records and the CSV export, with answers worked out by hand."""

from __future__ import annotations

import glob
from datetime import date

from permit_analytics.operators.inspections import inspection_cadence
from permit_analytics.session import new_run_folder
from permit_analytics.sources.sinks import write_csv_file


def test_cadence_merges_the_visits_of_a_day_and_skips_undated_ones(spark):
    visits = spark.createDataFrame([
        ("a", date(2019, 1, 1), "Footing"), ("a", date(2019, 1, 1), "Footing"), ("a", date(2019, 1, 1), None),
        ("a", date(2019, 1, 11), "Final"), ("a", date(2019, 1, 11), "Electrical"), ("a", None, "Lost"),
        ("a", date(2019, 1, 12), None), ("b", date(2019, 5, 5), "Only")],
        "permit_id string, inspection_date date, inspection_type string")
    got = sorted(map(tuple, inspection_cadence(visits).collect()))
    assert got == [
        ("a", date(2019, 1, 1), date(2019, 1, 11), 10, ["Footing"], ["Electrical", "Final"]),
        ("a", date(2019, 1, 11), date(2019, 1, 12), 1, ["Electrical", "Final"], [])]


def test_csv_file_keeps_text_as_it_was(spark):
    texts = ['a, "b"', "back\\slash", 'end\\"', "two\nlines", "  spaces  ", "007", "Ñandú", '"', "a\r\nb"]
    rows = [(len(texts) - i, text) for i, text in enumerate(texts)] + [(100, None), (101, "")]
    folder = new_run_folder(spark, "test_csv")
    back = write_csv_file(spark.createDataFrame(rows, "rank int, name string"), ["rank"], folder)
    assert sorted(map(tuple, back.collect())) == sorted([*rows[:-1], (101, None)])
    files = glob.glob(f"{folder}/*.csv")
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as file:
        assert file.readline() == "rank,name\n"
