"""Jobs that train, evaluate and apply the contractor ranker, and the end-to-end ranking job.

A ranker run stores its model inputs, holdout splits, every holdout prediction and the final forest under one
run folder. Forest fits of different repeats are independent Spark jobs and are submitted concurrently; all
metrics are then computed in one job over the stored predictions.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permit_analytics import config
from permit_analytics.config import ForestSettings, ParameterGrid
from permit_analytics.operators import cohorts, evaluation, model, nearby, pruning
from permit_analytics.operators.ranking import global_rank
from permit_analytics.plans.contractor_jobs import store_training_cohort, write_builder_permits
from permit_analytics.plans.stages import Stages
from permit_analytics.session import new_run_folder, output_folder
from permit_analytics.sources import versions
from permit_analytics.sources.sinks import LIST_OPTIONS, write_csv_file, write_table

STAND_IN = "w_avg_time_per_insp"
CARRIED = (STAND_IN,) + evaluation.BASELINE_METHODS
BACKTEST_CUTOFFS = (date(2018, 1, 1), date(2019, 1, 1), date(2020, 1, 1))


def model_inputs(cohort: DataFrame) -> DataFrame:
    """One row per training licence: feature array, label, and the columns the baseline rankings sort by."""
    vectors = model.feature_vectors(cohort)
    carried = cohort.select("license_no", *CARRIED).dropDuplicates(["license_no"])
    return vectors.join(carried, "license_no")


def _metric_rows(pairs: list[tuple[str, Column]], source: DataFrame) -> DataFrame:
    entries = [F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value")) for name, value in pairs]
    return source.select(F.explode(F.array(*entries)).alias("m")).select("m.*")


@dataclass
class RankerRun:
    """Stored artefacts of one training run."""

    folder: str
    inputs: DataFrame
    predictions: DataFrame
    model: RandomForestRegressionModel
    settings: ForestSettings

    def metrics(self) -> DataFrame:
        """Mean AP@k of the forest, the three heuristics and a seeded shuffle, and mean RMSE figures."""
        k = self.settings.k
        summary = evaluation.ranker_summary(self.predictions, k, "forest", seed=self.settings.seed)
        ap = summary.select(F.concat(F.lit("map10_"), F.col("method")).alias("metric"),
                            F.col("mean_ap_at_10").alias("value"))
        rmse = evaluation.rmse_report(self.predictions).agg(
            *[F.avg(c).alias(c) for c in ("rmse_test", "rmse_train", "rmse_mean_baseline")])
        return ap.unionByName(_metric_rows([(c, F.col(c)) for c in rmse.columns], rmse))


def _fit_repeats(inputs: DataFrame, holdout: DataFrame, tasks: list[tuple[ForestSettings, int, str]],
                 parallel: int) -> None:
    """Fit one forest per (settings, repeat, folder) task on the repeat's training side and store its predictions
    for every row of the repeat. Fits are independent Spark jobs, submitted ``parallel`` at a time."""
    partitions = model.fit_partitions(inputs.count())

    def run(task: tuple[ForestSettings, int, str]) -> None:
        settings, repeat, out = task
        split = holdout.filter(F.col("repeat") == repeat)
        rows = inputs.join(split, "license_no")
        fitted = model.fit_forest(rows.filter(~F.col("is_test")), settings, settings.seed + repeat, partitions)
        scored = model.predict(fitted, rows).select("license_no", "is_test", "label", "prediction", *CARRIED)
        scored.write.mode("errorifexists").parquet(out)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(run, tasks))


def _stored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).select(F.col("repeat").cast("int"), "license_no", "is_test", "label",
                                             "prediction", *CARRIED)


def evaluate_holdouts(inputs: DataFrame, holdout: DataFrame, settings: ForestSettings, folder: str) -> DataFrame:
    """Fit one forest per repeat on its training side and store its predictions for every row of the repeat."""
    tasks = [(settings, repeat, f"{folder}/repeat={repeat}") for repeat in range(settings.repeats)]
    _fit_repeats(inputs, holdout, tasks, settings.parallel_fits)
    return _stored_predictions(inputs.sparkSession, folder)


def train(inputs_source: DataFrame, settings: ForestSettings, folder: str) -> RankerRun:
    """Store the model inputs and splits, evaluate every repeat, then fit and save the final forest."""
    inputs = write_table(model_inputs(inputs_source), f"{folder}/inputs")
    holdout = evaluation.repeated_holdout(inputs, settings.repeats, settings.test_fraction, settings.seed)
    holdout.write.partitionBy("repeat").parquet(f"{folder}/holdout")
    holdout = inputs.sparkSession.read.parquet(f"{folder}/holdout")
    predictions = evaluate_holdouts(inputs, holdout, settings, f"{folder}/predictions")
    final = model.fit_forest(inputs, settings, settings.seed)
    final.write().save(f"{folder}/model")
    return RankerRun(folder, inputs, predictions, final, settings)


def ranker_run(spark: SparkSession, data_dir: str, settings: ForestSettings | None = None) -> RankerRun:
    """Store the training cohort of ``data_dir``, evaluate the repeats and fit the final forest."""
    return train(store_training_cohort(Stages(spark, data_dir)), settings or ForestSettings(),
                 new_run_folder(spark, "ranker"))


def final_forest(spark: SparkSession, data_dir: str,
                 settings: ForestSettings | None = None) -> RandomForestRegressionModel:
    """The final forest alone: one fit on the whole training cohort, equal to the one a full run ends with."""
    settings = settings or ForestSettings()
    inputs = write_table(model_inputs(store_training_cohort(Stages(spark, data_dir))),
                         f"{new_run_folder(spark, 'final_forest')}/inputs")
    return model.fit_forest(inputs, settings, settings.seed)


def score(scoring: DataFrame, fitted: RandomForestRegressionModel) -> DataFrame:
    """Scoring-cohort rows with the forest's prediction and a gap-free rank, lower being better."""
    predicted = model.predict(fitted, scoring.withColumn(
        "features", F.array(*[F.col(c).cast("double") for c in config.MODEL_FEATURES]))).drop("features")
    return global_rank(predicted, [F.col("prediction"), F.col("license_no")]).withColumn(
        "rank", F.col("rank").cast("int"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 model inputs and the label of each training contractor, in the fixed order."""
    return model.feature_vectors(store_training_cohort(Stages(spark, data_dir)))


def repeated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test or training side of each training contractor in 100 seeded 80/20 splits."""
    settings = ForestSettings()
    vectors = model.feature_vectors(store_training_cohort(Stages(spark, data_dir)))
    return evaluation.repeated_holdout(vectors, settings.repeats, settings.test_fraction, settings.seed)


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five licence-number folds scored by a stand-in prediction, for checking the evaluation exactly."""
    inputs = model_inputs(store_training_cohort(Stages(spark, data_dir)))
    folds = evaluation.fold_holdout(inputs)
    return inputs.join(folds, "license_no").withColumn("prediction", F.col(STAND_IN))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP@10 of the stand-in ranking per fold."""
    scored = _stand_in(spark, data_dir)
    test_rows = scored.filter("is_test")
    k = ForestSettings().k
    ap = evaluation.average_precision(evaluation.rank_lists(test_rows, {"stand_in": F.col("prediction")}, k),
                                      evaluation.relevant_sets(test_rows, k), k)
    sizes = test_rows.groupBy("repeat").agg(F.count(F.lit(1)).alias("n_test"))
    return ap.join(sizes, "repeat").select(F.col("repeat").alias("fold"), "n_test", F.col("ap").alias("ap_at_10"))


def compare_rankers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AP@10 over folds of the stand-in ranking and the three heuristic rankings."""
    return evaluation.ranker_summary(_stand_in(spark, data_dir), ForestSettings().k, "stand_in")


def rmse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test, training and mean-baseline RMSE of the stand-in prediction per fold."""
    return evaluation.rmse_report(_stand_in(spark, data_dir)).withColumnRenamed("repeat", "fold")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold, the ten lowest actual scores and the ten lowest stand-in predictions."""
    test_rows = _stand_in(spark, data_dir).filter("is_test")
    lists = evaluation.rank_lists(test_rows, {"relevant": F.col("label"), "predicted": F.col("prediction")},
                                  ForestSettings().k)
    return lists.select(F.col("repeat").alias("fold"), F.col("method").alias("list"), "rank", "license_no")


def baseline_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold, the top ten test contractors by each heuristic, largest first."""
    test_rows = _stand_in(spark, data_dir).filter("is_test")
    lists = evaluation.rank_lists(test_rows, evaluation.baseline_methods(), ForestSettings().k)
    return lists.select(F.col("repeat").alias("fold"), "method", "rank", "license_no")


def rank_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring cohort ranked by a stand-in prediction, with registry name and status attached."""
    stages = Stages(spark, data_dir)
    scoring = cohorts.scoring_rows(stages.features).select("license_no", F.col(STAND_IN).alias("prediction"))
    ranked = global_rank(scoring, [F.col("prediction"), F.col("license_no")]).withColumn(
        "rank", F.col("rank").cast("int"))
    registry = stages.tables.licenses.select("license_no", "business_name", F.col("status").alias("license_status"))
    return ranked.join(registry, "license_no", "left").select("license_no", "prediction", "rank", "business_name",
                                                              "license_status")


def train_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AP@10 of the forest and the baselines, and RMSE figures, over 100 seeded holdouts."""
    return ranker_run(spark, data_dir).metrics()


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test-side prediction of the repeated evaluation."""
    scored = ranker_run(spark, data_dir).predictions
    return scored.filter("is_test").select("repeat", "license_no", "label", "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each of the 24 inputs in the final forest."""
    return model.feature_importance(spark, final_forest(spark, data_dir))


def score_contractors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ADU performance and rank of every scoring-cohort contractor."""
    stages = Stages(spark, data_dir)
    return score(cohorts.scoring_rows(stages.features), final_forest(spark, data_dir))


def explain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raised or lowered the predicted score of every ranked contractor."""
    stages, folder = Stages(spark, data_dir), new_run_folder(spark, "explain_ranking")
    final_forest(spark, data_dir).write().save(f"{folder}/model")
    fitted, nodes = RandomForestRegressionModel.load(f"{folder}/model"), pruning.forest_nodes(spark, f"{folder}/model")
    ranked = write_table(score(cohorts.scoring_rows(stages.features), fitted), f"{folder}/ranked")
    rows = ranked.select("license_no", "rank", "prediction",
                         F.array(*[F.col(c).cast("double") for c in config.MODEL_FEATURES]).alias("features"))
    explained = pruning.explain_predictions(rows, nodes, model.fit_partitions(ranked.count()))
    base = nodes.where("id = 0").agg(F.avg("prediction")).first()[0]
    each = F.posexplode(F.arrays_zip(F.array(*map(F.lit, config.MODEL_FEATURES)).alias("feature"),
                                     F.col("features").alias("value"), F.col("contributions").alias("contribution")))
    return explained.select("license_no", "rank", "prediction", each.alias("place", "one")).select(
        "license_no", "rank", "prediction", "one.*", F.lit(base).cast("double").alias("base_value"))


# Contractors named for each site.
RECOMMENDED = 5


def recommend_contractors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ADU project that awaits its permit, the best-ranked contractors who already build nearby."""
    stages = Stages(spark, data_dir)
    measured, permits = stages.store_measured(), stages.tables.permits
    folder = new_run_folder(spark, "recommend_contractors")
    ranked = score(cohorts.scoring_rows(stages.features), final_forest(spark, data_dir))
    return nearby.recommend(write_table(nearby.waiting_sites(permits), f"{folder}/sites"),
                            nearby.building_places(permits, measured),
                            write_table(ranked.select("license_no", "rank", "prediction"), f"{folder}/ranked"), RECOMMENDED)


def contractor_ranking(spark: SparkSession, data_dir: str, settings: ForestSettings | None = None) -> DataFrame:
    """End to end: features, builder export, stored training cohort, trained ranker and stored ranked list."""
    settings = settings or ForestSettings()
    stages = Stages(spark, data_dir)
    stages.store_measured()
    folder = new_run_folder(spark, "contractor_ranking")
    stored_features = write_table(stages.features, f"{folder}/contractor_features")
    write_builder_permits(stages)
    training = write_table(
        cohorts.enrich_licenses(cohorts.training_rows(stored_features), stages.tables.licenses),
        f"{folder}/training_cohort")
    run = train(training, settings, f"{folder}/ranker")
    write_table(run.metrics(), f"{folder}/metrics")
    ranked = cohorts.enrich_licenses(score(cohorts.scoring_rows(stored_features), run.model), stages.tables.licenses)
    return write_table(ranked, f"{folder}/ranked_contractors").orderBy("rank", "license_no")


def export_ranked_contractors(spark: SparkSession, data_dir: str, settings: ForestSettings | None = None,
                              output: str | None = None) -> DataFrame:
    """The ranked list as one CSV file with a header line, in rank order, and read back from it.

    A rerun replaces the file at ``output`` once the new one is complete.
    """
    ranked = contractor_ranking(spark, data_dir, settings)
    names = F.array_join(F.array_compact("classifications"), ", ")
    output = output or output_folder(spark, "ranked_contractors_csv")
    file = versions.new_files(output)
    written = write_csv_file(ranked.withColumn("classifications", names), ["rank", "license_no"], file)
    versions.publish(spark, output, [versions.Part(file)], written.schema, "csv")
    return versions.read_current(spark, output, **LIST_OPTIONS)


def backtest_ranking(spark: SparkSession, data_dir: str, settings: ForestSettings | None = None) -> DataFrame:
    """How well a forest trained on permits finished before a date ranks contractors who built their first ADU later.

    One row per cutoff. Figures are null where there is nobody to test on, those of the forest also where there is
    nobody to train on.
    """
    settings = settings or ForestSettings()
    measured, folder = Stages(spark, data_dir).store_measured(), new_run_folder(spark, "backtest_ranking")
    rows = write_table(reduce(DataFrame.unionByName, [
        cohorts.backtest_rows(measured, cutoff).withColumn("repeat", F.lit(i))
        for i, cutoff in enumerate(BACKTEST_CUTOFFS)]), f"{folder}/cohorts")
    scored = []
    for i in range(len(BACKTEST_CUTOFFS)):
        known = rows.filter(F.col("repeat") == i)
        train_rows = known.filter(~F.col("is_test"))
        scored.append(known.withColumn("prediction", F.lit(None).cast("double")) if train_rows.isEmpty() else
                      model.predict(model.fit_forest(train_rows, settings, settings.seed), known))
    return backtest_report(write_table(reduce(DataFrame.unionByName, scored).drop("features"), f"{folder}/scored"),
                           settings.k)


def backtest_report(scored: DataFrame, k: int) -> DataFrame:
    """AP@k of the predictions and of plain experience, and RMSE, per cutoff; ``repeat`` is the cutoff's number."""
    test_rows = scored.filter("is_test")
    lists = evaluation.rank_lists(test_rows, {"forest": F.col("prediction"),
                                              "experience": -F.col("experience").cast("double")}, k)
    ap = (evaluation.average_precision(lists, evaluation.relevant_sets(test_rows, k), k)
          .groupBy("repeat").pivot("method", ["forest", "experience"]).agg(F.first("ap")))
    sizes = scored.groupBy("repeat").agg(F.count_if(~F.col("is_test")).alias("n_train"),
                                         F.count_if("is_test").alias("n_test"))
    cutoffs = scored.sparkSession.createDataFrame(list(enumerate(BACKTEST_CUTOFFS)), "repeat int, cutoff date")
    joined = reduce(lambda left, right: left.join(right, "repeat", "left"),
                    [sizes, ap, evaluation.rmse_report(scored)], cutoffs)
    return joined.select("cutoff", F.coalesce("n_train", F.lit(0).cast("bigint")).alias("n_train"),
                         F.coalesce("n_test", F.lit(0).cast("bigint")).alias("n_test"),
                         F.when(F.col("n_train") > 0, F.col("forest")).alias("ap_at_10"),
                         F.col("experience").alias("ap_at_10_experience"), F.col("rmse_test").alias("rmse"),
                         "rmse_mean_baseline")


def select_parameters(spark: SparkSession, data_dir: str, grid: ParameterGrid | None = None) -> DataFrame:
    """Grid search by mean AP@10 over the repeated holdouts; the winner is refit on the whole cohort.

    One forest per repeat is grown as deep and large as the grid asks for, and every setting's predictions are read
    off it. All settings are then scored together. The stored model has the chosen depth, split size and tree count.
    """
    grid = grid or ParameterGrid()
    folder = new_run_folder(spark, "select_parameters")
    inputs = write_table(model_inputs(store_training_cohort(Stages(spark, data_dir))), f"{folder}/inputs")
    base = replace(grid.settings, max_depth=max(grid.max_depth), min_samples_split=1, num_trees=max(grid.num_trees))
    holdout = evaluation.repeated_holdout(inputs, base.repeats, base.test_fraction, base.seed)
    holdout.write.partitionBy("repeat").parquet(f"{folder}/holdout")
    holdout = spark.read.parquet(f"{folder}/holdout")
    points = list(itertools.product(grid.max_depth, grid.min_samples_split, grid.num_trees))
    partitions = model.fit_partitions(inputs.count())

    def run(repeat: int) -> None:
        rows = inputs.join(holdout.filter(F.col("repeat") == repeat), "license_no")
        fitted = model.fit_forest(rows.filter(~F.col("is_test")), base, base.seed + repeat, partitions)
        fitted.write().save(f"{folder}/forests/{repeat}")
        nodes = pruning.forest_nodes(spark, f"{folder}/forests/{repeat}")
        pruning.predict_settings(rows.select("license_no", "is_test", "label", "features"), nodes, points, partitions).drop(
            "features").write.parquet(f"{folder}/predictions/repeat={repeat}")

    with ThreadPoolExecutor(max_workers=base.parallel_fits) as pool:
        list(pool.map(run, range(base.repeats)))
    # Each repeat of each setting is scored as a repeat of its own.
    scored = spark.read.parquet(f"{folder}/predictions").select(
        "repeat", "license_no", "is_test", "label", F.posexplode("predictions").alias("grid_order", "prediction"))
    scored = write_table(scored.withColumn("repeat", F.col("repeat") * len(points) + F.col("grid_order")),
                         f"{folder}/scored")
    test_rows = scored.filter("is_test")
    ap = evaluation.average_precision(evaluation.rank_lists(test_rows, {"forest": F.col("prediction")}, base.k),
                                      evaluation.relevant_sets(test_rows, base.k), base.k)
    order = (F.col("repeat") % len(points)).alias("grid_order")
    figures = ap.groupBy(order).agg(F.avg("ap").alias("mean_ap10")).join(
        evaluation.rmse_report(scored).groupBy(order).agg(
            (F.avg("rmse_mean_baseline") - F.avg("rmse_test")).alias("rmse_gain")), "grid_order")
    # One row per grid point.
    found = {r["grid_order"]: (r["mean_ap10"], r["rmse_gain"]) for r in figures.collect()}
    rows = [(*point, *found.get(i, (None, None)), i) for i, point in enumerate(points)]
    best, best_rmse = (min(range(len(rows)), key=lambda i: (-(rows[i][c] if rows[i][c] is not None else -math.inf), i))
                       for c in (3, 4))
    depth, smallest_split, trees = points[best]
    refit = model.fit_forest(inputs, replace(base, max_depth=depth, num_trees=trees), base.seed)
    pruning.save_cut(spark, refit, smallest_split, folder)
    table = spark.createDataFrame([(*r[:5], r[5] == best, r[5] == best_rmse) for r in rows],
                                  "max_depth int, min_samples_split int, num_trees int, mean_ap10 double, "
                                  "rmse_gain double, chosen boolean, best_rmse boolean")
    return write_table(table, f"{folder}/table").orderBy("max_depth", "min_samples_split", "num_trees")
