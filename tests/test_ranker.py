"""The ranker: exact seeded holdouts, held-out accuracy of the forest, repeatable fits, importances and scoring."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from permit_analytics import config
from permit_analytics.config import ForestSettings, ParameterGrid
from permit_analytics.operators import evaluation, model
from permit_analytics.plans import ranker_jobs
from permit_analytics.session import new_run_folder
from tests.conftest import data_root

SMALL = ForestSettings(num_trees=12, max_depth=4, repeats=3, parallel_fits=3, seed=5)


def made_up_cohort(spark, n: int = 240, seed: int = 3):
    """Made-up contractors whose label follows two of the inputs plus noise, so a forest can learn it."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        values = {c: float(rng.randint(0, 20)) for c in config.MODEL_FEATURES}
        values["w_avg_time_per_insp"] = rng.uniform(5.0, 50.0)
        values["experience"] = float(rng.randint(0, 3000))
        label = 0.8 * values["w_avg_time_per_insp"] + 0.004 * values["experience"] + rng.gauss(0.0, 1.0)
        rows.append((1000 + 7 * i, label, *[values[c] for c in config.MODEL_FEATURES]))
    schema = "license_no bigint, adu_performance_score double, " + ", ".join(
        f"{c} double" for c in config.MODEL_FEATURES)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def trained(spark):
    folder = new_run_folder(spark, "test_ranker")
    return ranker_jobs.train(made_up_cohort(spark), SMALL, folder)


def test_holdout_sides_have_exact_sizes_and_repeat_with_the_seed(spark):
    licences = spark.range(37).select((F.col("id") * 13 + 5).alias("license_no"))
    first = evaluation.repeated_holdout(licences, 6, 0.2, 42)
    again = evaluation.repeated_holdout(licences, 6, 0.2, 42)
    sizes = {r["repeat"]: r["n"] for r in first.filter("is_test").groupBy("repeat").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == {r: math.ceil(0.2 * 37) for r in range(6)}
    assert first.count() == 6 * 37
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    test_sets = {frozenset(r["license_no"] for r in first.filter(f"is_test and repeat = {k}").collect())
                 for k in range(6)}
    assert len(test_sets) > 1


def test_flag_smallest_matches_brute_force(spark):
    rng = random.Random(9)
    rows = [(g, rng.randrange(1, 1 << 62), k) for g, k in ((0, 3), (1, 0), (2, 50), (3, 7)) for _ in range(40)]
    df = spark.createDataFrame(rows, "grp int, key long, want int")
    flagged = evaluation.flag_smallest(df, "grp", F.col("key"), F.col("want"), "chosen")
    got = {(r["grp"], r["key"]) for r in flagged.filter("chosen").collect()}
    expected = set()
    for g, k in ((0, 3), (1, 0), (2, 50), (3, 7)):
        keys = sorted(key for grp, key, _ in rows if grp == g)
        expected |= {(g, key) for key in keys[:k]}
    assert got == expected
    assert flagged.count() == len(rows)


def test_forest_beats_the_mean_on_held_out_rows(trained):
    metrics = {r["metric"]: r["value"] for r in trained.metrics().collect()}
    assert metrics["rmse_test"] < 0.6 * metrics["rmse_mean_baseline"]
    assert metrics["rmse_train"] <= metrics["rmse_test"]
    for name in ("map10_forest", "map10_experience", "map10_non_adu_proj_count", "map10_avg_construction_time"):
        assert 0.0 <= metrics[name] <= 1.0
    assert metrics["map10_forest"] > metrics["map10_non_adu_proj_count"]


def test_every_repeat_keeps_a_prediction_for_every_row(trained):
    per_repeat = trained.predictions.groupBy("repeat").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_test").cast("int")).alias("tests")).collect()
    assert sorted((r["repeat"], r["n"], r["tests"]) for r in per_repeat) == [
        (k, 240, math.ceil(0.2 * 240)) for k in range(SMALL.repeats)]


def test_a_seeded_fit_repeats_exactly(spark, trained):
    inputs = trained.inputs
    one = model.predict(model.fit_forest(inputs, SMALL, 11, partitions=3), inputs)
    two = model.predict(model.fit_forest(inputs, SMALL, 11, partitions=3), inputs)
    left = sorted((r["license_no"], r["prediction"]) for r in one.collect())
    right = sorted((r["license_no"], r["prediction"]) for r in two.collect())
    assert left == right


def test_passes_do_not_send_the_grown_trees_and_grow_the_same_forest(spark, trained):
    inputs, forest = trained.inputs, model.forest(SMALL, 11)
    assert forest.getCacheNodeIds()
    rows = model.with_vector(inputs).repartition(1, "license_no").sortWithinPartitions("license_no")
    kept, sent = (forest.copy().setCacheNodeIds(keep).fit(rows) for keep in (True, False))
    assert [t.toDebugString.split("\n", 1)[1] for t in kept.trees] == [t.toDebugString.split("\n", 1)[1] for t in sent.trees]


def test_importances_name_every_input_and_find_the_signal(spark, trained):
    rows = model.feature_importance(spark, trained.model).collect()
    assert [r["feature"] for r in rows] == list(config.MODEL_FEATURES)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    top = max(rows, key=lambda r: r["importance"])
    assert top["feature"] == "w_avg_time_per_insp"


def test_scores_are_ranked_without_gaps_by_prediction(spark, trained):
    scoring = made_up_cohort(spark, n=90, seed=17)
    ranked = ranker_jobs.score(scoring, trained.model).collect()
    ordered = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, 91))
    keys = [(r["prediction"], r["license_no"]) for r in ordered]
    assert keys == sorted(keys)


def test_parameter_search_picks_the_best_mean_ap(spark):
    grid = ParameterGrid(max_depth=(2, 4), min_samples_split=(2,), num_trees=(3,),
                         settings=ForestSettings(repeats=2, parallel_fits=2, seed=1))
    table = ranker_jobs.select_parameters(spark, os.path.join(data_root(), "sf0.01"), grid).collect()
    assert len(table) == 2
    assert sum(r["chosen"] for r in table) == 1 and sum(r["best_rmse"] for r in table) == 1
    best = max(r["mean_ap10"] for r in table)
    chosen = next(r for r in table if r["chosen"])
    assert chosen["mean_ap10"] == best
    assert chosen == next(r for r in table if r["mean_ap10"] == best)
