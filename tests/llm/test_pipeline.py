"""The corpus pipeline from end to end over odd rows."""

from __future__ import annotations

import corpus_pipeline
from permit_analytics.session import new_run_folder
from tests.llm.rows import SCHEMA, odd_documents, prose


def test_stages_keep_clean_documents_and_their_columns(spark):
    folder = new_run_folder(spark, "test_pipeline")
    odd_documents(spark).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = after.checkpoint()
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept[0] == {3, 4, 5, 6, 8, 9, 10, 11, None}
    assert {3, 4, 8, 9, None} <= kept[-1]
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() >= 5


def test_one_row_of_each_group_of_copies_stays(spark):
    copied, *others = (prose(seed, 200) for seed in range(20, 23))
    texts = [(1, copied), (1, copied), (2, copied), (2, copied), (2, others[0]), (3, others[1]), (3, others[1])]
    docs = spark.createDataFrame([(i, t, None, None, len(t), "x", None, 1) for i, t in texts], SCHEMA).repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(1, copied), (2, others[0]), (3, others[1])]
