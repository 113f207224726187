"""The whole corpus pipeline on the smallest given tables, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from edusignal.llm.storage import read_table, stored


def test_every_stage_keeps_to_what_it_was_given(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = documents = read_table(spark, root, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stored(stage(spark, docs, root), "stage")
        assert docs.columns == documents.columns, name
        assert docs.count() > 0, name
        assert docs.join(before, "doc_id", "left_anti").count() == 0, name
        if name != "mixing sources to target weights":
            # Stages that filter return whole rows as they were.
            assert docs.exceptAll(before).count() == 0, name
            assert docs.count() < before.count(), name
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    ends = pieces.groupBy("sequence_id").agg({"length": "sum"}).toDF("sequence", "tokens")
    assert ends.where("tokens > 1024").count() == 0
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
