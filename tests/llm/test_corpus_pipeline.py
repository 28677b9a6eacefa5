"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline
from tidemark.session import work_path
from tests.llm.test_text_operators import prose

DOCUMENTS = "doc_id bigint, text string, lang string"


def test_one_of_near_copies_stays_whatever_the_ids(spark):
    texts = [prose(i, 300) for i in range(8)]
    near = texts[0] + " end"
    rows = [(None, texts[0]), (7, near), (None, texts[1]), (None, texts[2]), (None, texts[2]), (5, texts[3]), (5, texts[4]),
            (5, texts[4]), (5, near), (1, texts[5]), (2, texts[5]), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], DOCUMENTS)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(None, texts[1]), (None, texts[2]), (5, texts[3]), (5, texts[4]), (5, near), (1, texts[5]), (3, None)]
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(want, key=str)


def test_stages_without_training_rows_pass_all_documents_on(spark):
    docs = spark.createDataFrame([(1, prose(1, 50), None), (2, "", None), (None, None, None)], DOCUMENTS)
    for labels in ([], [(99, 1)]):
        folder = work_path(spark, "labels")
        spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
        assert corpus_pipeline.keep_good_quality(spark, docs, folder).count() == 3
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 3
