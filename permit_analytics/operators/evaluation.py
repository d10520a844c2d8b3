"""Ranking evaluation over repeated holdouts: seeded exact splits, top-k lists, AP@k and RMSE per repeat.

A scored table has one row per (repeat, license_no) with ``is_test``, ``label`` and ``prediction``; rankings are
(repeat, method, rank, license_no) with ranks 1..min(k, test rows). Each repeat is scored in one job over all
repeats; the windows below see at most k rows per (repeat, method).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Top bits of a row's hash that pick its range when the smallest rows of each group are chosen.
RANGE_BITS = 10


def _hash_key(seed: int, *cols: str) -> Column:
    """A seeded non-negative 63-bit hash."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def flag_smallest(df: DataFrame, group: str, key: Column, k: Column, flag: str) -> DataFrame:
    """Mark exactly the ``k`` rows (a per-group count column) with the smallest ``key`` (a non-negative long,
    unique within the group) in each ``group``.

    Rows are first counted per hash range; only the range that holds the k-th row is ranked row by row, so no
    task ever sorts a whole group.
    """
    keyed = df.withColumn("_key", key).withColumn("_range", F.shiftrightunsigned(F.col("_key"), 63 - RANGE_BITS))
    counts = keyed.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"), F.first(k).alias("_k"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and range: at most groups x 2^RANGE_BITS rows.
    ranges = counts.select(group, "_range", "_n", "_k",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    marked = keyed.join(ranges, [group, "_range"])
    inside = F.col("_before") < F.col("_k")
    whole = F.col("_before") + F.col("_n") <= F.col("_k")
    rank = F.row_number().over(Window.partitionBy(group, "_range").orderBy("_key"))
    boundary = marked.filter(inside & ~whole).withColumn(flag, F.col("_before") + rank <= F.col("_k"))
    settled = marked.filter(~(inside & ~whole)).withColumn(flag, whole)
    return boundary.unionByName(settled).drop("_key", "_range", "_n", "_k", "_before")


def repeated_holdout(licences: DataFrame, repeats: int, test_fraction: float, seed: int) -> DataFrame:
    """For each repeat, exactly ceil(fraction * n) licences on the test side, drawn by a seeded hash."""
    n = licences.select(F.count(F.lit(1))).scalar()
    rows = licences.select("license_no").withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    k = F.ceil(n.cast("double") * F.lit(test_fraction))
    split = flag_smallest(rows.withColumn("_size", k), "repeat", _hash_key(seed, "repeat", "license_no"),
                          F.col("_size"), "is_test")
    return split.select(F.col("repeat").cast("int"), "license_no", "is_test")


def fold_holdout(licences: DataFrame, folds: int = 5) -> DataFrame:
    """Fold f holds the licences with license_no mod folds = f on its test side; folds without one are dropped."""
    rows = licences.select("license_no").withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    split = rows.withColumn("is_test", F.pmod(F.col("license_no"), F.lit(folds)) == F.col("repeat"))
    having = split.filter("is_test").select("repeat").distinct()
    return split.join(having, "repeat", "left_semi").select(F.col("repeat").cast("int"), "license_no", "is_test")


def rank_lists(test_rows: DataFrame, methods: dict[str, Column], k: int) -> DataFrame:
    """Top ``k`` test rows per repeat and method by the method's ascending key, ties by smaller licence."""
    entries = [F.struct(F.lit(name).alias("method"), key.cast("double").alias("sort_key"))
               for name, key in methods.items()]
    keyed = test_rows.select("repeat", "license_no", F.explode(F.array(*entries)).alias("m")).select(
        "repeat", "license_no", "m.method", "m.sort_key")
    order = Window.partitionBy("repeat", "method").orderBy(F.col("sort_key").asc_nulls_last(), "license_no")
    return (keyed.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("repeat", "method", F.col("rank").cast("int"), "license_no"))


def relevant_sets(test_rows: DataFrame, k: int, label: str = "label") -> DataFrame:
    """Per repeat, the ``k`` test rows with the lowest label (the truly fastest), ties by smaller licence."""
    return rank_lists(test_rows, {"relevant": F.col(label)}, k).select("repeat", "license_no")


def average_precision(rankings: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """AP@k per (repeat, method): at each rank holding a relevant licence not seen before, add hits-so-far/rank;
    the sum is divided by k, always."""
    marks = relevant.select("repeat", "license_no", F.lit(True).alias("_rel"))
    scored = rankings.join(marks, ["repeat", "license_no"], "left")
    first = F.col("rank") == F.min("rank").over(Window.partitionBy("repeat", "method", "license_no"))
    hit = F.coalesce(F.col("_rel"), F.lit(False)) & first
    running = Window.partitionBy("repeat", "method").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    with_hits = scored.withColumn("_hit", hit.cast("int")).withColumn("_seen", F.sum("_hit").over(running))
    return with_hits.groupBy("repeat", "method").agg(
        (F.coalesce(F.sum(F.when(F.col("_hit") == 1, F.col("_seen") / F.col("rank"))), F.lit(0.0)) / k)
        .alias("ap"))


def rmse_report(scored: DataFrame) -> DataFrame:
    """Per repeat: test RMSE, training RMSE, and test RMSE of predicting the training rows' mean label."""
    sq = F.pow(F.col("prediction") - F.col("label"), 2)
    test, train = F.col("is_test"), ~F.col("is_test")
    per = scored.groupBy("repeat").agg(
        F.sqrt(F.avg(F.when(test, sq))).alias("rmse_test"),
        F.sqrt(F.avg(F.when(train, sq))).alias("rmse_train"),
        F.avg(F.when(train, F.col("label"))).alias("_train_mean"),
        F.count_if(test).alias("_n_test"))
    # One row per repeat, so the broadcast is bounded by the repeat count.
    baseline = (scored.filter(test).join(F.broadcast(per.select("repeat", "_train_mean")), "repeat")
                .groupBy("repeat").agg(F.sqrt(F.avg(F.pow(F.col("_train_mean") - F.col("label"), 2)))
                                       .alias("rmse_mean_baseline")))
    return (per.filter(F.col("_n_test") > 0).join(baseline, "repeat", "left")
            .select("repeat", "rmse_test", "rmse_train", "rmse_mean_baseline"))


BASELINE_METHODS = ("experience", "non_adu_proj_count", "avg_construction_time")


def baseline_methods() -> dict[str, Column]:
    """Heuristic rankings, each by its column descending (slowest builders first for construction time)."""
    return {m: -F.col(m).cast("double") for m in BASELINE_METHODS}


def ranker_summary(scored: DataFrame, k: int, prediction_method: str, seed: int | None = None) -> DataFrame:
    """Mean AP@k per ranking method over the repeats: the prediction ranking, the heuristics, and optionally a
    seeded random ranking; with the number of repeats scored."""
    test_rows = scored.filter("is_test")
    methods = {prediction_method: F.col("prediction"), **baseline_methods()}
    if seed is not None:
        methods["random"] = _hash_key(seed, "repeat", "license_no")
    ap = average_precision(rank_lists(test_rows, methods, k), relevant_sets(test_rows, k), k)
    return ap.groupBy("method").agg(F.count(F.lit(1)).cast("int").alias("folds"), F.avg("ap").alias("mean_ap_at_10"))
