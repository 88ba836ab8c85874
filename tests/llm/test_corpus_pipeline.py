"""Stages of the corpus preparation on invented documents."""

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    text = lambda start: " ".join(f"word{i}" for i in range(start, start + 60))
    rows = [(5, text(0)), (3, text(0)), (3, text(0)), (7, text(0) + " more"), (4, text(100)), (4, text(100)), (8, text(200)), (8, text(0)), (9, text(300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(3, text(0)), (4, text(100)), (8, text(200)), (9, text(300))]
