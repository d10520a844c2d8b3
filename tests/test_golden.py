"""Worked example and boundary cases of the permit, inspection, directory and evaluation rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from permit_analytics.functions import text
from permit_analytics.operators import directory, evaluation, features, inspections as insp
from permit_analytics.operators import performance, permits as permit_ops
from permit_analytics.plans.contractor_jobs import contractor_features
from permit_analytics.plans.stages import Stages
from permit_analytics.sources import tables as T
from tests import builders as B


def empty(spark, schema):
    return spark.createDataFrame([], schema)


@pytest.fixture
def worked_example(spark, scratch_dir):
    rows = [
        ("15016-10000-00001", 101, "Bldg-Alter/Repair", "2015-01-01", "2015-02-01", "2015-04-02", 4),
        ("18016-10000-00002", 101, "Bldg-Addition", "2018-12-31", "2019-01-10", "2019-06-09", 5),
        ("17010-10000-00003", 101, "Bldg-New", "2017-04-11", "2017-05-01", "2017-06-10", 4),
        ("17014-10001-00004", 101, "Bldg-Addition", "2017-10-28", "2017-11-01", "2018-02-09", 5),
        ("18010-10000-00005", 202, "Bldg-New", "2018-03-01", "2018-04-01", "2018-05-31", 4),
    ]
    permits = B.permits(spark, [B.permit(p, lic, t, issue, status) for p, lic, t, issue, _, status, _ in rows])
    visits = [v for p, _, _, _, first, _, n in rows for v in B.approvals(p, dt.date.fromisoformat(first), n)]
    described = [(r[0], "New detached accessory dwelling unit") for r in rows[2:]]
    return B.write_tables(
        scratch_dir, permits=permits, full_descriptions=B.descriptions(spark, described),
        inspections=B.inspections(spark, visits), inspection_requests=empty(spark, T.INSPECTION_REQUESTS),
        profiles=empty(spark, T.PROFILES), licenses=empty(spark, T.LICENSES))


def test_worked_example_features(spark, worked_example):
    rows = contractor_features(spark, worked_example).collect()
    assert [r["license_no"] for r in rows] == [101]
    r = rows[0].asDict()
    assert r["adu_performance_score"] == pytest.approx(17.5)
    assert r["w_avg_time_per_insp"] == pytest.approx(26.25)
    assert (r["adu_proj_count"], r["non_adu_proj_count"]) == (2, 2)
    assert r["avg_construction_time"] == pytest.approx(105)
    assert r["non_adu_avg_insp"] == pytest.approx(4.5)
    assert r["non_adu_avg_time_per_insp"] == pytest.approx(22.5)
    assert (r["proj_count_2015"], r["proj_count_2017"], r["proj_count_2018"]) == (0, 2, 1)
    assert r["performance_2017"] == pytest.approx(15)
    assert r["avg_numb_insp_2017"] == pytest.approx(4.5)
    assert (r["bldg_new_count"], r["bldg_alter_repair_count"], r["bldg_addition_count"]) == (1, 1, 2)
    assert r["experience"] == 2008
    assert r["is_adu_builder"] is True


def test_adu_only_licence_kept_by_score_ranking(spark, worked_example):
    scores = {r["license_no"]: r["adu_performance_score"]
              for r in features.adu_scores(Stages(spark, worked_example).measured).collect()}
    assert scores[202] == pytest.approx(15)
    assert scores[101] == pytest.approx(17.5)


def test_candidate_text_rules(spark):
    good = ["new adu", "graduate studio", "a-d-u", "ab 2299 unit", "sb1069"]
    bad = ["per ab 2299", "adu with fireplace", None]
    rows = [B.permit(f"17010-10000-{i:05d}", 1, description=t) for i, t in enumerate(good + bad)]
    ids = {r["permit_id"] for r in permit_ops.adu_candidates(B.permits(spark, rows)).collect()}
    assert ids == {f"17010-10000-{i:05d}" for i in range(len(good))}


def test_code_rule_and_issue_date(spark):
    kept = ["17010-10001-00001", "17016-10000-00001"]
    dropped = ["17016-10001-00001", "16010-10000-00001", "17020-10000-00001"]
    rows = spark.createDataFrame([(p,) for p in kept + dropped], "permit_id string")
    got = {r["permit_id"]: r["ok"] for r in rows.select("permit_id", text.passes_code_rule("permit_id").alias("ok"))
           .collect()}
    assert got == {**{p: True for p in kept}, **{p: False for p in dropped}}
    permits = B.permits(spark, [B.permit("17010-10000-00001", 1, issue="2017-01-01"),
                                B.permit("17010-10000-00002", 1, issue="2017-01-02")])
    desc = B.descriptions(spark, [("17010-10000-00001", "adu"), ("17010-10000-00002", "adu")])
    tags = {r["permit_id"]: r["is_adu"] for r in permit_ops.tag_permits(permits, desc).collect()}
    assert tags == {"17010-10000-00001": False, "17010-10000-00002": True}


def test_two_descriptions_one_clean_tag_once(spark):
    permits = B.permits(spark, [B.permit("18010-10000-00001", 1)])
    desc = B.descriptions(spark, [("18010-10000-00001", "Fire sprinkler work"),
                                  ("18010-10000-00001", "New ADU"), ("18010-10000-00001", None)])
    rows = permit_ops.tag_permits(permits, desc).collect()
    assert len(rows) == 1 and rows[0]["is_adu"] is True


def _performance_rows(spark, cases):
    inspected = spark.createDataFrame(
        [(f"p{i}", B.d(first), B.d(status), n) for i, (first, status, n) in enumerate(cases)],
        "permit_id string, first_inspection_date date, status_date date, insp_count bigint")
    return performance.permit_performance(inspected)


def test_plausible_durations_are_strict(spark):
    cases = [("2018-01-01", "2018-03-01", 3), ("2018-01-01", "2018-01-31", 5), ("2018-01-01", "2020-09-27", 5),
             ("2018-01-01", "2018-03-01", 4)]
    kept = [r["permit_id"] for r in _performance_rows(spark, cases).collect()]
    assert kept == ["p3"]


def test_outlier_band_is_inclusive(spark):
    norms = {r["norm_construction_time"] for r in performance.within_band(_performance_rows(spark, [
        ("2018-01-01", "2018-02-10", 5),   # 40 / 5 = 8
        ("2018-01-01", "2018-07-10", 4),   # 190 / 4 = 47.5
        ("2018-01-01", "2018-08-20", 4),   # 231 / 4 = 57.75
        ("2018-01-01", "2018-02-01", 4),   # 31 / 4 = 7.75
        ("2018-01-01", "2018-05-01", 4),   # 120 / 4 = 30
        ("2018-01-01", "2018-07-20", 4),   # 200 / 4 = 50
        ("2018-01-01", "2018-07-21", 4),   # 201 / 4 = 50.25
    ])).collect()}
    assert norms == {8.0, 47.5, 30.0, 50.0}


def test_first_visit_whatever_its_result(spark):
    visits = insp.union_inspections(
        B.inspections(spark, [B.public("18010-10000-00001", None, "Approved"),
                              B.public("18010-10000-00001", "03/02/2018", "Approved"),
                              B.public("18010-10000-00001", "03/01/2018", "Corrections Issued")]),
        empty(spark, T.INSPECTION_REQUESTS))
    row = insp.first_inspection(visits).collect()[0]
    assert (row["inspection_date"], row["inspection_result"]) == (dt.date(2018, 3, 1), "Corrections Issued")


def test_visit_in_both_feeds_counts_twice(spark):
    visits = insp.union_inspections(
        B.inspections(spark, [B.public("18010-10000-00001", "03/02/2018")]),
        B.requests(spark, [dict(permit_id="18010-10000-00001", section="Framing", date="3/2/2018",
                                status="Approved", inspector="someone")]))
    assert insp.approved_inspection_count(visits).collect()[0]["insp_count"] == 2
    both = insp.double_counted_inspections(visits).collect()[0]
    assert (both["public_rows"], both["scraped_rows"], both["shared_keys"], both["shared_approved"]) == (1, 1, 1, 1)


def test_weights_zero_on_origin_give_null_then_zero(spark):
    measured = spark.createDataFrame(
        [("13010-10000-00001", 5, "Bldg-New", B.d("2013-01-01"), False, 5, 100, 20.0, 1000.0)],
        "permit_id string, license_no bigint, permit_type string, issue_date date, is_adu boolean, "
        "insp_count bigint, construction_time int, norm_construction_time double, valuation double")
    unfilled = features.contractor_features_unfilled(measured, empty(spark, "license_no bigint, numb_revs bigint, "
                                                     "rate double, home_additions bigint, new_constructions bigint, "
                                                     "garage_constructions bigint, cost_under_5k bigint, "
                                                     "cost_5k_20k bigint, cost_20k_50k bigint, cost_50k_100k bigint, "
                                                     "cost_250k_500k bigint"))
    assert unfilled.collect()[0]["w_avg_time_per_insp"] is None
    assert features.zero_fill(unfilled).collect()[0]["w_avg_time_per_insp"] == 0.0


def test_first_profile_in_shard_order(spark):
    rows = [dict(shard_no=12, row_no=0, license_no=7, numb_revs=1, rate=5.0, status="Inactive"),
            dict(shard_no=4, row_no=3, license_no=7, numb_revs=2, rate=4.0, status="Active"),
            dict(shard_no=10, row_no=0, license_no=8, numb_revs=3, rate=4.0),
            dict(shard_no=9, row_no=5, license_no=8, numb_revs=4, rate=4.0),
            dict(shard_no=1, row_no=0, license_no=None, numb_revs=5, rate=3.0),
            dict(shard_no=0, row_no=9, license_no=None, numb_revs=6, rate=3.0)]
    got = {r["license_no"]: (r["shard_no"], r["status"])
           for r in directory.dedupe_profiles(B.frame(spark, T.PROFILES, rows)).collect()}
    assert got == {7: (4, "Active"), 8: (9, None), None: (0, None)}
    feats = {r["license_no"]: r["numb_revs"]
             for r in directory.directory_features(B.frame(spark, T.PROFILES, rows)).collect()}
    assert feats == {7: 2, 8: 4, 0: 6}


def test_scalar_text_rules(spark):
    df = spark.createDataFrame([("12 projects", "Score: 120"), ("1 project", "Unrated"), (None, None)],
                               "c string, s string")
    got = df.select(text.parse_project_count("c").alias("n"), text.parse_score_label("s").alias("score")).collect()
    assert [(r["n"], r["score"]) for r in got] == [(12, 120), (1, -1), (0, -1)]
    cells = spark.createDataFrame([(["a", " ", "b"],)], "c array<string>").select(
        text.compact_cells("c").alias("c")).select(*[F.get("c", i).alias(f"x{i}") for i in range(3)]).collect()[0]
    assert tuple(cells) == ("a", "b", None)
    labels = spark.createDataFrame([(["x", "y"],), ([],)], "a array<string>").select(
        text.join_project_labels("a").alias("p")).collect()
    assert [r["p"] for r in labels] == ["x & y & ", ""]


def _ap(spark, relevant, ranking, k):
    rel = spark.createDataFrame([(0, x) for x in relevant], "repeat int, license_no bigint")
    ranks = spark.createDataFrame([(0, "m", i + 1, x) for i, x in enumerate(ranking)],
                                  "repeat int, method string, rank int, license_no bigint")
    return evaluation.average_precision(ranks, rel, k).collect()[0]["ap"]


def test_average_precision_cases(spark):
    assert _ap(spark, [1, 2, 3], [1, 9, 2], 3) == pytest.approx(5 / 9)
    assert _ap(spark, [1, 2, 3], [1, 1, 2], 3) == pytest.approx(5 / 9)
    assert _ap(spark, [1, 2, 3], [1, 2, 3], 10) == pytest.approx(0.3)


def test_mean_baseline_rmse(spark):
    scored = spark.createDataFrame([(0, 1, False, 10.0, 10.0), (0, 2, False, 20.0, 20.0), (0, 3, True, 12.0, 12.0),
                                    (0, 4, True, 18.0, 18.0)],
                                   "repeat int, license_no bigint, is_test boolean, label double, prediction double")
    row = evaluation.rmse_report(scored).collect()[0]
    assert row["rmse_mean_baseline"] == pytest.approx(3.0)
    assert row["rmse_test"] == pytest.approx(0.0)
