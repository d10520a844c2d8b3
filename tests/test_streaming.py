"""Streaming jobs end with the batch answer, also when stopped after the first files and restarted."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from permit_analytics.operators import features, inspections, permits as permit_ops
from permit_analytics.plans import contractor_jobs
from permit_analytics.plans.stages import Stages
from permit_analytics.sources import versions
from permit_analytics.sources.tables import PROFILES, Tables
from permit_analytics.streaming import changelog, jobs
from tests import builders as B
from tests.conftest import data_root
from tests.frames import rows_of

PARTS = 3
STREAMED = ("permits", "inspections", "inspection_requests", "crawl_pages")
FIXED = ("full_descriptions", "profiles", "licenses", "listings")


def _split(source: str, target: str, upto: int) -> None:
    """Copy the fixed tables whole and the streamed tables as ``PARTS`` files, of which the first ``upto``."""
    for name in FIXED:
        dst = os.path.join(target, f"{name}.parquet")
        if not os.path.exists(dst):
            shutil.copy(os.path.join(source, f"{name}.parquet"), dst)
    for name in STREAMED:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        folder = os.path.join(target, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        step = -(-table.num_rows // PARTS)
        for i in range(upto):
            path = os.path.join(folder, f"part-{i}.parquet")
            if not os.path.exists(path):
                pq.write_table(table.slice(i * step, step), path)


@pytest.fixture
def arriving(scratch_dir):
    source = os.path.join(data_root(), "odd")
    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    return source, data, os.path.join(scratch_dir, "out")


def _restarted(spark, arriving, run):
    """Run on the first file of each stream, add the rest, run again from the same checkpoint."""
    source, data, out = arriving
    _split(source, data, 1)
    run(Tables(spark, data), out, 1)
    _split(source, data, PARTS)
    return run(Tables(spark, data), out, 1), data


def _same(a, b):
    assert rows_of(a.toPandas()) == rows_of(b.select(*a.columns).toPandas())


def test_approved_counts(spark, arriving):
    got, data = _restarted(spark, arriving, jobs.approved_counts)
    _same(got, inspections.approved_inspection_count(Stages(spark, data).visits))


def test_first_inspection(spark, arriving):
    got, data = _restarted(spark, arriving, jobs.first_visits)
    _same(got, inspections.first_inspection(Stages(spark, data).visits))


def test_daily_inspections(spark, arriving):
    got, data = _restarted(spark, arriving, jobs.daily_visits)
    visits = Stages(spark, data).visits
    expected = visits.filter("inspection_date IS NOT NULL").groupBy("inspection_date", "inspection_result").count()
    _same(got, expected.withColumnRenamed("count", "visits"))


def test_permit_tagging(spark, arriving):
    got, data = _restarted(spark, arriving, jobs.tagged_permits)
    t = Tables(spark, data)
    _same(got, permit_ops.tag_permits(t.permits, t.full_descriptions))


def test_contractor_features(spark, arriving):
    got, data = _restarted(spark, arriving, jobs.contractor_features_stream)
    _same(got, contractor_jobs.contractor_features(spark, data))


@pytest.mark.parametrize("job, most", [(jobs.contractor_features_stream, 6), (jobs.tagged_permits, 0)])
def test_arriving_rows_are_not_cached_whole(spark, scratch_dir, monkeypatch, job, most):
    rows = [B.permit(f"18010-10000-{i:05}", 7, status="Issued" if i % 20 else B.FINISHED) for i in range(100)]
    data, out = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "out")
    B.write_tables(data, permits=B.permits(spark, rows), full_descriptions=B.descriptions(spark, []),
                   inspections=B.inspections(spark, [B.public("19010-10000-00001", "01/01/2019")]),
                   inspection_requests=B.requests(spark, []), profiles=B.frame(spark, PROFILES, []))
    cached, persist = [], DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda rows, *level: (cached.append(rows.count()), persist(rows, *level))[1])
    job(Tables(spark, data), out).collect()
    assert max(cached, default=0) <= most


@pytest.mark.parametrize("proof_first", [True, False])
def test_one_row_that_proves_an_adu_marks_all_rows_of_its_id(spark, scratch_dir, proof_first):
    # Made-up snapshots of one permit: only the one issued in 2018 proves an ADU.
    rows = [B.permit("18010-10000-00001", 7, issue=day) for day in ("2018-03-01", "2016-03-01")]
    rows = rows if proof_first else rows[::-1]
    data, out = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "out")
    B.write_tables(data, full_descriptions=B.descriptions(spark, [("18010-10000-00001", "new adu")]))
    found = []
    for row in rows:  # the second one arrives after a restart
        B.permits(spark, [row]).write.mode("append").parquet(f"{data}/permits.parquet")
        found.append([r.is_adu for r in jobs.tagged_permits(Tables(spark, data), out).collect()])
    assert found == [[proof_first], [True, True]]


def test_change_tables_stay_in_few_parts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(changelog, "MERGED_PARTS", 3)
    frame = spark.createDataFrame([], "key int, value int")
    latest = changelog.ChangeTable(spark, f"{scratch_dir}/latest", frame.schema, changelog.keep_latest("key"))
    summed = changelog.ChangeTable(spark, f"{scratch_dir}/summed", frame.schema, changelog.add_up("key"), "key")
    for epoch in range(14):
        rows = spark.createDataFrame([(epoch % 4, epoch), (99, 1)], frame.schema)
        for table in (latest, summed):
            table.add(rows, epoch)
            table.add(rows, epoch)  # a replayed batch
            assert len(versions.current_parts(spark, table.path)) <= 6
    assert sorted(map(tuple, latest.read().collect())) == [(0, 12), (1, 13), (2, 10), (3, 11), (99, 1)]
    assert sorted(map(tuple, summed.read().collect())) == [(0, 24), (1, 28), (2, 18), (3, 21), (99, 14)]
    key = spark.createDataFrame([(99,)], "key int")
    assert sum(r.value for r in summed.rows_of(key).collect()) == 14


def test_sums_follow_permits_that_come_and_go(spark):
    stages = Stages(spark, os.path.join(data_root(), "odd"))
    measured = stages.measured.persist()
    some, others = measured.where("hash(permit_id) % 3 = 0"), measured.where("hash(permit_id) % 3 != 0")
    changed = features.difference(features.daily_sums(others), features.daily_sums(some))
    sums = features.daily_sums(some).unionByName(changed).groupBy(*features.SUM_KEYS).agg(
        *[F.sum(c).alias(c) for c in changed.columns if c not in features.SUM_KEYS])
    _same(features.features_of_sums(sums, stages.directory), features.contractor_features(others, stages.directory))
    # A licence of any size is a few rows a day here, whatever its number of permits.
    assert features.daily_sums(measured).groupBy("license_no", "issue_date").count().agg(F.max("count")).first()[0] <= 6
