"""A forest cut at a depth predicts like one that was grown to that depth."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel

from permit_analytics.config import ForestSettings, ParameterGrid
from permit_analytics.operators import model
from permit_analytics.plans import ranker_jobs
from permit_analytics.session import new_run_folder
from tests.conftest import data_root


def test_the_stored_model_has_the_chosen_setting(spark, monkeypatch):
    folder = new_run_folder(spark, "test_pruning")
    monkeypatch.setattr(ranker_jobs, "new_run_folder", lambda *_: folder)
    grid = ParameterGrid(max_depth=(2,), min_samples_split=(10 ** 6,), num_trees=(3,),
                         settings=ForestSettings(repeats=1, parallel_fits=1, seed=1))
    ranker_jobs.select_parameters(spark, f"{data_root()}/sf0.01", grid)
    stored = RandomForestRegressionModel.load(f"{folder}/model")
    assert [tree.depth for tree in stored.trees] == [0, 0, 0]  # no node is large enough to split
