"""The corpus pipeline on tables without rows."""

from __future__ import annotations

import corpus_pipeline


def test_empty_tables_give_no_sequences(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.count() == 0 and {"doc_id", "ids", "sequence_id", "offset"} <= set(packed.columns)
