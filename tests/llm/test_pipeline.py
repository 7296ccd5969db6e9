"""The whole pipeline, and its stages on odd rows."""

import pytest

import corpus_pipeline
from careplane.llm import decontamination, jaccard_join
from careplane.llm.texts import read_corpus_table


def test_pipeline_keeps_clean_documents(spark, folder):
    docs = {r.doc_id: r for r in read_corpus_table(spark, folder, "documents").collect()}
    labels = {r.doc_id: r for r in read_corpus_table(spark, folder, "labels").collect()}
    kept = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, folder).collect()}
    good = {d for d, r in labels.items() if r.quality == 1 and r.toxic == 0}
    bad = {d for d, r in labels.items() if r.quality == 0}
    groups = {r.doc_id: r.component_id for r in jaccard_join.document_groups(spark, folder).collect()}
    leaked = {r.doc_id for r in decontamination.document_leaks(spark, folder).collect()}
    alone = {d for d in good if list(groups.values()).count(groups[d]) == 1 and d not in leaked}
    assert set(kept) <= set(docs) and not leaked & set(kept)
    assert len({groups[d] for d in kept}) == len(kept)
    assert len(alone & set(kept)) >= 0.9 * len(alone)
    assert len(bad & set(kept)) <= 0.1 * len(bad)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_take_odd_rows(spark, folder, odd_docs, no_docs, name, stage):
    result = stage(spark, odd_docs, folder)
    assert name == "encoding" or result.columns == odd_docs.columns
    assert result.count() <= odd_docs.count()
    assert stage(spark, no_docs, folder).count() == 0


def test_copies_are_judged_row_by_row(spark, folder):
    copied, unique = "one two three four five six seven", "a text that no other row has at all"
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, unique), (None, copied), (None, copied)], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, folder).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, copied), (2, unique)]
