"""Reports on pace, names, places, audits and explained rankings, with answers worked out apart from Spark."""

from __future__ import annotations

import math
import os
import random
from datetime import date

import numpy as np
import pytest
from permit_analytics.operators import audit, model, names, nearby, pace
from permit_analytics.plans import permit_jobs
from tests import builders as B
from tests.conftest import data_root


def test_project_days_end_with_the_first_finished_row_or_stay_open(spark):
    permits = B.permits(spark, [
        B.permit("a", 1, status=" permit FINALED ", status_date="2019-03-01"), B.permit("a", 1, status_date="2019-02-01"),
        B.permit("b", 1, status="Issued"), B.permit("c", 1, status_date="2018-01-01"), B.permit("d", 1, status_date=None),
        B.permit("e", 0), B.permit("f", 1, sub_type="Apartment"), B.permit("g", 1)])
    visits = spark.createDataFrame([(p, date(2019, 1, 1)) for p in "abcdef"] + [("a", date(2019, 1, 5)), ("a", None)],
                                   "permit_id string, inspection_date date")
    found = {r.permit_id: (r.finished, r.days) for r in pace.project_days(permits, visits).collect()}
    assert found == {"a": (True, 31), "b": (False, 547)}


def test_completion_rates_count_unfinished_projects(spark):
    projects = [(1, 100, True), (1, 200, False), (1, 300, True), (1, 400, True), (1, 400, False),
                (2, 10, False), (3, 365, True), (3, 366, True)]
    frame = spark.createDataFrame([(c, str(i), f, d) for i, (c, d, f) in enumerate(projects)],
                                  "license_no bigint, permit_id string, finished boolean, days int")
    found = {r.license_no: tuple(r)[1:] for r in pace.completion_rates(frame).collect()}
    # 4/5 of five are open after 100 days, then 2/3 of those after 300, then half of those after 400.
    assert found[1] == (5, 3, pytest.approx(4 / 5 * 2 / 3), 400)
    assert found[2] == (1, 0, 1.0, None)
    assert found[3] == (2, 2, 0.5, 365)


def test_adjusted_speed_solves_the_penalized_least_squares(spark):
    rng = random.Random(4)
    kinds = [("Bldg-New", True, date(2018, 5, 1)), ("Bldg-New", False, date(2018, 5, 1)), ("Bldg-Addition", False, None)]
    rows = [(rng.randrange(6), *rng.choice(kinds), rng.uniform(8, 50)) for _ in range(60)]
    rows += [(77, "Bldg-New", True, date(2013, 1, 1), 9.0)]  # nobody else has built such a project
    frame = spark.createDataFrame(rows, "license_no bigint, permit_type string, is_adu boolean, issue_date date, "
                                        "norm_construction_time double")
    found = {r.license_no: (r.permit_count, r.relative_time) for r in pace.adjusted_speed(frame).collect()}
    licences, cells = sorted({r[0] for r in rows}), sorted({r[1:4] for r in rows}, key=str)
    design = np.zeros((len(rows) + len(licences), len(cells) + len(licences)))
    target = np.zeros(len(design))
    for i, row in enumerate(rows):
        design[i, cells.index(row[1:4])] = design[i, len(cells) + licences.index(row[0])] = 1
        target[i] = math.log(row[4])
    for i in range(len(licences)):
        design[len(rows) + i, len(cells) + i] = math.sqrt(5)
    solved = np.exp(np.linalg.lstsq(design, target, rcond=None)[0][len(cells):])
    assert found == {licence: (sum(r[0] == licence for r in rows), pytest.approx(time))
                     for licence, time in zip(licences, solved)}
    assert found[77][1] == pytest.approx(1)
    assert pace.adjusted_speed(frame.limit(0)).count() == 0


def similarity(a: str, b: str) -> float:
    def grams(name):
        plain = f" {' '.join(''.join(c.lower() if c.isalpha() or c.isdecimal() else ' ' for c in name).split())} "
        return {plain[i:i + 3] for i in range(len(plain) - 2)} if plain.strip() else set()
    x, y = grams(a), grams(b)
    return len(x & y) / len(x | y) if x and y else 0.0


def test_names_match_by_their_trigrams(spark):
    rng = random.Random(6)
    words = ["golden", "state", "builders", "Bau", "&", "co", "construction", "Ñandú", "A1", "homes", "inc."]
    made = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 6))) for _ in range(150)]
    registry = [(i % 40, name.upper().replace("E", rng.choice("EI"), 1)) for i, name in enumerate(made)] + [(1, None), (2, "--")]
    listings = [(i, name, "x") for i, name in enumerate([*made[:80], "", "...", "x", "GOLDEN,state/builders"])]
    found = names.match_names(spark.createDataFrame(listings, "listing_no bigint, name string, link string"),
                              spark.createDataFrame(registry, "license_no bigint, business_name string"))
    expected = set()
    for number, name, link in listings:
        scores = [(similarity(name, other or ""), licence) for licence, other in registry]
        best = max(scores)[0]
        reached = {licence for score, licence in scores if score == best}
        expected.add((number, name, link, min(reached), best, len(reached)) if best >= 0.8 else
                     (number, name, link, None, None, 0))
    assert {tuple(r) for r in found.collect()} == expected


def test_recommendations_are_near_and_best_ranked(spark):
    adu = dict(description="new adu", license_no=None)
    rows = [dict(B.permit("site", status="Plan Check", **adu), latitude=34.0, longitude=-118.0),
            dict(B.permit("site", status="Plan Check", **adu), latitude=float("nan"), longitude=-118.0),
            dict(B.permit("begun", status="Plan Check", **adu), latitude=34.0, longitude=-118.0), B.permit("begun", 1),
            dict(B.permit("dateline", status="Application Submitted", **adu), latitude=0.0, longitude=179.99)]
    built = [(1, 34.0, -118.05), (1, 34.01, -118.0), (2, 34.04, -118.0), (3, 34.0, -118.06), (4, 0.0, -179.99), (5, 34.0, -118.0)]
    places = [dict(B.permit(f"p{i}", licence), latitude=lat, longitude=lon) for i, (licence, lat, lon) in enumerate(built)]
    permits = B.permits(spark, rows + places)
    measured = permits.where("permit_id LIKE 'p%'").select("license_no", "permit_id")
    ranked = spark.createDataFrame([(1, 3, 1.5), (2, 2, 1.0), (3, 1, 0.5), (4, 4, 2.0)],
                                   "license_no bigint, rank int, prediction double")
    sites = nearby.waiting_sites(permits)
    assert {r.permit_id for r in sites.collect()} == {"site", "dateline"}
    found = nearby.recommend(sites, nearby.building_places(permits, measured), ranked, 5).orderBy("permit_id", "position")
    degree = math.pi * 6371 / 180
    assert [tuple(r) for r in found.collect()] == [
        ("dateline", 1, 4, 4, 2.0, pytest.approx(0.02 * degree), 1),
        ("site", 1, 2, 2, 1.0, pytest.approx(0.04 * degree), 2), ("site", 2, 1, 3, 1.5, pytest.approx(0.01 * degree), 2)]


def shuffled_rows(plan) -> int:
    """Rows that a plan moved between tasks once it has run."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_recommendations_do_not_move_every_pair_of_site_and_contractor(spark, monkeypatch):
    monkeypatch.setattr(nearby, "BLOCK_SITES", 100)
    at = ["34.0D + id / 1e6D AS latitude", "-118.0D AS longitude"]
    sites = spark.range(400).selectExpr("concat('s', id) AS permit_id", *at)
    places = spark.range(400).selectExpr("id AS license_no", *at)
    ranked = spark.range(400).selectExpr("id AS license_no", "int(400 - id) AS rank", "double(id) AS prediction")
    found = nearby.recommend(sites, places, ranked, 2)
    assert {(r.position, r.license_no, r.nearby_count) for r in found.collect()} == {(1, 399, 400), (2, 398, 400)}
    assert found.count() == 800
    assert shuffled_rows(found._jdf.queryExecution().executedPlan()) < 400 * 400 / 10


def test_audit_counts_and_keeps_bad_rows(spark):
    permits = B.permits(spark, [B.permit("18010-10000-00001", 1), B.permit("18010-10000-1\n", 9, status="permit finaled "),
                                B.permit("18010 10000 00001", None, status="Issued")])
    found = audit.find_problems(
        permits, *[spark.createDataFrame([("18010-10000-00001", None, "APPROVED"), ("x", date(2019, 1, 1), "Approved")],
                                         "permit_id string, inspection_date date, inspection_result string")] * 2,
        B.descriptions(spark, [("a", None), ("a", "  "), ("a", "x")]), spark.createDataFrame([(None,), (1,)], "license_no bigint"),
        spark.createDataFrame([(1,), (1,)], "license_no bigint"))
    counts = {(r.table_name, r.problem): (r.total_rows, r.bad_rows) for name, rows in found.items()
              for r in audit.count_problems(rows, rows, name).collect()}
    assert counts == {
        ("permits", "bad_permit_id"): (3, 2), ("permits", "status_spelling"): (3, 1), ("permits", "unknown_license"): (3, 1),
        **{(t, p): (2, 1) for t in ("inspections", "inspection_requests")
           for p in ("unreadable_date", "result_spelling", "unknown_permit")},
        ("full_descriptions", "no_text"): (3, 2), ("profiles", "no_license"): (2, 1)}


def test_the_audit_has_a_row_for_every_problem(spark):
    found = permit_jobs.audit_feeds(spark, os.path.join(data_root(), "odd")).collect()
    assert {(r.table_name, r.problem) for r in found} == {(t, p) for t, ps in audit.PROBLEMS.items() for p in ps}
    assert len(found) == 11 and all(0 <= r.bad_rows <= r.total_rows for r in found)
