"""Test pipeline stages individually and end to end. The injected texts and secret are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from shelfloom.sources.scratch import materialize
from tests.llm.support import ARTICLE, PASSAGE, make_df, generate_text, write_corpus


def test_each_stage_removes_only_its_targeted_content(spark, tmp_path):
    rng = random.Random(13)
    data_dir = write_corpus(tmp_path, benchmark=[(1, PASSAGE)])
    clean_texts = {doc_id: generate_text(rng, 150) for doc_id in range(100, 300)}
    injected_texts = {
        1: generate_text(rng, 80, "east"),
        2: None,
        3: ARTICLE,
        4: ARTICLE,
        5: f"ka ro {ARTICLE}",
        6: f"{generate_text(rng, 100)} {PASSAGE}",
        7: f"{generate_text(rng, 200)} token=karoti",
    }
    rows = [
        (doc_id, text, "north", "ab"[doc_id < 120], 0)
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    colliding_columns = dict.fromkeys(
        ["rejected", "contaminated", "redacted", "_row"], lit("mine")
    )
    docs_df = make_df(spark, "documents", [*rows, rows[0]]).withColumns(
        colliding_columns
    )

    dropped_ids = []
    columns = docs_df.columns
    previous_ids = set(clean_texts | injected_texts)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir)).rows
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        assert docs_df.columns == columns and all(
            rows_by_id[3][name] == "mine" for name in colliding_columns
        )
        dropped_ids = [*dropped_ids, previous_ids - set(rows_by_id)]
        previous_ids = set(rows_by_id)
    assert dropped_ids == [{1, 2}, {4, 5}, {6}, set()] and docs_df.count() == len(
        rows_by_id
    )
    assert all(rows_by_id[doc_id].text == text for doc_id, text in clean_texts.items())
    assert rows_by_id[7].text.endswith(" [REDACTED]") and rows_by_id[7].n_chars == len(
        rows_by_id[7].text
    )

    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, data_dir)
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert source_counts["a"] / source_counts["b"] == pytest.approx(
        (180 / 22) ** 0.5, rel=0.2
    )


def test_pipeline_outputs_deduplicated_texts_containing_letters(
    spark, corpus, empty_corpus
):
    rows = corpus_pipeline.run(spark, corpus).where("copy = 0").collect()
    assert bool(rows) == (corpus != empty_corpus)
    assert len({row.text.lower() for row in rows}) == len(rows)
    assert all(
        any(map(str.isalpha, row.text)) and "token =" not in row.text for row in rows
    )
