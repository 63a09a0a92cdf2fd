"""Tests that each pipeline stage processes the previous stage's output and preserves clean texts."""

import pytest

import corpus_pipeline
from rxmill.sources.scratch import materialize
from tests.helpers import to_multiset
from tests.llm import corpora
from tests.llm.corpora import random_text


def test_each_stage_removes_its_target_documents(spark, tmp_path, request):
    clean_rows = [(n, random_text(n, 120, "ab"), "en") for n in range(90)]
    clean_rows += [(n, random_text(n, 120, "yz"), "de") for n in range(90, 100)]
    passage = random_text(500, 20)
    bad_rows = [
        (100, "too short", "en"),
        (101, None, None),
        (102, clean_rows[0][1], "en"),
        (103, f"{clean_rows[1][1]} tail", "en"),
        (104, f"{random_text(104, 100, 'ab')} {passage}", "en"),
    ]
    labels = [(n, 1, 0) for n in range(0, 100, 2)]
    corpus_dir = corpora.write_corpus(
        tmp_path,
        documents=clean_rows + bad_rows,
        benchmark=[(1, passage)],
        labels=labels,
    )

    docs_df, ids_by_stage = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == list(corpora.SCHEMAS["documents"])
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())

    assert ids_by_stage["quality_rules"] == [*range(100), 102, 103, 104]
    assert ids_by_stage["near_duplicates"] == [*range(100), 104]
    assert ids_by_stage["decontamination"] == [*range(100)]
    assert 20 <= sum(doc_id >= 90 for doc_id in ids_by_stage["mixing"]) <= 30
    assert 60 <= sum(doc_id < 90 for doc_id in ids_by_stage["mixing"]) <= 85
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]

    failure_marker_dir = request.getfixturevalue("deaths")
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(docs_df)
    assert len(list(failure_marker_dir.iterdir())) >= 10


def test_fully_filtered_corpus_produces_no_shards(spark, tmp_path):
    corpus_dir = corpora.write_corpus(
        tmp_path, documents=[(1, None), (None, ""), (2, "#")]
    )
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [0, 1, 2, 3, 9]),
        ("near_duplicates", [0, 2, *range(4, 13)]),
        ("decontamination", [*range(12)]),
        ("mixing", [0, 1, 2, 3, *range(8, 13)]),
        ("sharding", [*range(13)]),
    ],
)
def test_each_stage_handles_edge_cases_and_colliding_columns(
    spark, tmp_path, name, kept
):
    rows = corpora.edge_case_rows()
    corpus_dir = corpora.write_corpus(
        tmp_path, documents=rows, benchmark=[(None, "so so"), (1, None)]
    )
    docs_df = corpora.with_colliding_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir), name
    )
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        rows[i] for i in kept
    )
    overwritten = ("size", "shard", "slot") if name == "sharding" else ()
    corpora.assert_input_columns_preserved(result_df, *overwritten)
