"""Reports and rankings over small made-up tables, with answers worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from permit_analytics.operators import cohorts, directory, evaluation, features, inspections, performance
from permit_analytics.operators import permits as permit_ops
from permit_analytics.sources import tables as T
from tests import builders as B


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture
def measured(spark):
    """Five measured permits of three licences."""
    made = [("a", 1, "Bldg-New", "2018-03-01", True, 4, 80, 20.0), ("b", 1, "Bldg-Addition", "2018-01-01", False, 5, 50, 10.0),
            ("c", 1, "Bldg-New", "2018-07-01", False, 4, 120, 30.0), ("d", 2, "Bldg-New", "2019-06-01", True, 8, 80, 10.0),
            ("e", 3, "Bldg-New", None, False, 4, 100, 25.0)]
    return spark.createDataFrame(
        [(p, lic, kind, B.d(day), date(2020, 1, 1), 1.0, adu, date(2019, 9, 1), n, days, norm)
         for p, lic, kind, day, adu, n, days, norm in made],
        "permit_id string, license_no bigint, permit_type string, issue_date date, status_date date, valuation double, "
        "is_adu boolean, first_inspection_date date, insp_count bigint, construction_time int, norm_construction_time double")


def test_any_row_that_proves_an_adu_tags_all_rows_of_its_id(spark):
    permits = B.permits(spark, [
        B.permit("18010-10000-1", 1, issue="2016-05-01"), B.permit("18010-10000-1", 1), B.permit("18010-10000-1", 0),
        B.permit("18010-10000-2", 1, issue="2016-05-01"), B.permit("18010-10000-3", 1), B.permit("18020-10000-4", 1)])
    tagged = permit_ops.tag_permits(permits, B.descriptions(spark, [
        ("18010-10000-1", "fire"), ("18010-10000-1", "New ADU"), ("18010-10000-2", "adu"), ("18020-10000-4", "adu")]))
    assert sorted((r.permit_id[-1], r.is_adu) for r in tagged.collect()) == [
        ("1", True), ("1", True), ("2", False), ("3", False), ("4", False)]
    assert tagged._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 2  # permits and descriptions


def test_freshness_is_relative_to_the_latest_permit_of_the_group(measured):
    found = {r.permit_id: (r.grp, r.days, r.freshness_score) for r in performance.freshness_weights(measured).collect()}
    assert found["d"] == ("adu", 881, 1.0)
    assert found["a"] == ("adu", 424, pytest.approx(424 / 881))
    assert found["b"] == ("non_adu", 1826, pytest.approx(1826 / 2007))
    assert found["e"] == ("non_adu", None, None)


def test_outcomes_and_conflicts(spark):
    visits = spark.createDataFrame(
        [("a", "Framing", "Approved", "public"), ("a", "Framing", "APPROVED", "public"), ("b", "Framing", "Approved", "scraped"),
         ("c", None, None, "public")], "permit_id string, inspection_type string, inspection_result string, source string")
    assert rows(inspections.inspection_outcomes_by_type(visits)) == {
        ("Framing", "public", 2, 1, 1), ("Framing", "scraped", 1, 1, 1), (None, "public", 1, 0, 1)}
    profiles = B.frame(spark, T.PROFILES, [
        dict(shard_no=s, row_no=0, license_no=n, numb_revs=r, rate=4.0) for s, n, r in
        [(0, 1, 5), (1, 1, 5), (4, 1, 6), (0, 2, 5), (3, 2, 5), (0, None, 1), (1, None, 2)]])
    assert rows(directory.profile_conflicts(profiles)) == {(1, 3, 2, 0, 4)}


def test_cohorts(spark):
    made = spark.createDataFrame([(1, 0, 2), (2, 1, 1), (3, 1, 2), (4, 2, 9), (5, 0, 1)],
                                 "license_no bigint, adu_proj_count bigint, non_adu_proj_count bigint")
    assert {r.license_no for r in cohorts.training_rows(made).collect()} == {2, 3, 4}
    assert {r.license_no for r in cohorts.scoring_rows(made).collect()} == {1, 3}


def test_top_lists_put_the_lowest_first_and_break_ties_by_licence(spark):
    test_rows = spark.createDataFrame([(0, n, float(label), p) for n, label, p in [(1, 3, 1.0), (2, 1, 2.0), (3, 1, 0.5)]],
                                      "repeat int, license_no bigint, label double, prediction double")
    lists = evaluation.rank_lists(test_rows, {"actual": test_rows["label"], "predicted": test_rows["prediction"]}, 2)
    assert {(r.method, r["rank"], r.license_no) for r in lists.collect()} == {
        ("actual", 1, 2), ("actual", 2, 3), ("predicted", 1, 3), ("predicted", 2, 1)}
