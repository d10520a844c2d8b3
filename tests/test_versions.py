"""Tables that reruns replace: every row is there once, whatever the runs before wrote."""

from __future__ import annotations

import os

import pytest

from permit_analytics.sources import versions

SCHEMA = "key int, text string, batch_no int"


def frame(spark, batches: dict[int, str]):
    return spark.createDataFrame([(i, text, b) for b, text in batches.items() for i in range(3)], SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("again", [{0: "b", 1: "b"}, {0: "b", 1: "b", 2: "b", 3: "b"}, {1: "b"}, {}])
def test_a_rerun_replaces_the_table(spark, scratch_dir, again):
    first = versions.write_batches(frame(spark, {0: "a", 1: "a", 2: "a"}), scratch_dir)
    second = versions.write_batches(frame(spark, again), scratch_dir)
    assert rows(second) == rows(versions.read_current(spark, scratch_dir)) == rows(frame(spark, again))
    assert second.columns == ["key", "text", "batch_no"]
    # Whoever read the table before goes on reading the same files.
    assert rows(first) == rows(frame(spark, {0: "a", 1: "a", 2: "a"}))


def test_single_batches_are_replaced_whole(spark, scratch_dir):
    versions.write_batches(frame(spark, {0: "a", 1: "a", 2: "a"}), scratch_dir)
    found = versions.write_batches(frame(spark, {1: "b", 5: "b"}), scratch_dir, keep_other_batches=True)
    assert rows(found) == rows(frame(spark, {0: "a", 1: "b", 2: "a", 5: "b"}))


def test_a_stopped_run_changes_nothing(spark, scratch_dir):
    versions.write_batches(frame(spark, {0: "a"}), scratch_dir)
    frame(spark, {0: "half", 1: "half"}).write.partitionBy("batch_no").parquet(versions.new_files(scratch_dir))
    os.makedirs(os.path.join(scratch_dir, "log", "entry=2", "_temporary"))
    assert rows(versions.read_current(spark, scratch_dir)) == rows(frame(spark, {0: "a"}))
    assert rows(versions.write_batches(frame(spark, {1: "b"}), scratch_dir)) == rows(frame(spark, {1: "b"}))


def test_nothing_published(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        versions.read_current(spark, scratch_dir)
