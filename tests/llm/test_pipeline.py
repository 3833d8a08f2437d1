"""Stages of the corpus pipeline on texts made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_repeated_documents_keeps_its_text(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [
        (1, text("a"), "x"), (1, text("a"), "x"),  # delivered twice
        (2, text("b"), "x"), (2, text("b"), "y"),  # one id, another source
        (None, text("c"), "x"), (None, text("c"), "x"), (None, text("c").upper(), "y"),
        (None, text("d"), "x"), (4, text("d"), "x"), (3, text("d"), "x"),
        (5, text("e"), "x"), (5, text("f"), "x"),  # one id, two documents
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    left = corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()
    assert sorted((str(r.doc_id), r.text.lower()) for r in left) == [
        ("1", text("a")), ("2", text("b")), ("3", text("d")), ("5", text("e")), ("5", text("f")), ("None", text("c")),
    ]
