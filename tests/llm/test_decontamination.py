"""Test the multi-pattern search against a brute-force sliding-window comparison."""

import random
import re

import pytest

from shelfloom.llm.decontamination import with_contamination
from shelfloom.llm.queries import benchmark_contamination
from shelfloom.sources.scratch import materialize
from tests.llm.support import (
    assert_matches_sql,
    collect_ordered_by_id,
    documents,
    make_df,
)


def test_report_matches_reference_sql(spark, corpus):
    assert_matches_sql(spark, benchmark_contamination, corpus)


@pytest.mark.parametrize(
    "max_shard_bytes", [1 << 20, 400], ids=["one shard", "several"]
)
def test_finds_all_matches_in_repetitive_text(spark, max_shard_bytes):
    rng = random.Random(1)

    def generate_repetitive_text(n_words):
        return " ".join(rng.choices(["a", "b", "supercalifragilistic"], k=n_words))

    items = [(i % 25, generate_repetitive_text(rng.randint(2, 12))) for i in range(30)]
    items += [(None, "c"), items[0]]
    texts = [
        f"{generate_repetitive_text(rng.randint(0, 400))}{rng.choice(['', ' C.'])}"
        for _ in range(60)
    ]
    docs = documents(spark, texts)
    benchmark = make_df(spark, "benchmark", items)
    result = with_contamination(
        docs, benchmark, window=6, max_shard_bytes=max_shard_bytes
    )

    for row in result.collect():
        words = re.findall("[a-z]+", row.text.lower())
        matched_positions = set()
        matched_ids = set()
        for item_id, item in items:
            item, width = item.split(), min(len(item.split()), 6)
            patterns = [
                item[start : start + width] for start in range(len(item) - width + 1)
            ]
            for pos in range(len(words)):
                if words[pos : pos + width] in patterns:
                    matched_positions.update(range(pos, pos + width))
                    matched_ids.add(item_id)
        assert (row.n_words, row.hit_words) == (len(words), sorted(matched_positions))
        assert row.item_ids == sorted(matched_ids - {None})


def test_materializes_only_hits_of_distinct_texts_between_shards(
    spark, as_if_large, monkeypatch
):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr("shelfloom.llm.decontamination.materialize", materialize_spy)
    items = [(item_id, f"w{item_id} x") for item_id in range(9)]
    texts = [None, "", "clean", *[" ".join(item for _, item in items)] * 50]
    benchmark = make_df(spark, "benchmark", items)
    result = with_contamination(documents(spark, texts), benchmark, max_shard_bytes=60)
    assert collect_ordered_by_id(result, "item_ids") == [[]] * 3 + [list(range(9))] * 50
    assert [table.rows.columns for table in materialized] == [["digest", "hits"]] * 2
    assert materialized[-1].n_rows == 1


def test_flags_five_percent_overlap_and_never_matches_across_documents(spark):
    texts = ["x y" + " z" * 38, "x y" + " z" * 39, "z x", "y z"]
    docs = documents(spark, texts).coalesce(1)
    result = with_contamination(docs, make_df(spark, "benchmark", [(1, "x y")]))
    assert collect_ordered_by_id(result, "contaminated") == [True, False, False, False]


def test_finds_match_at_end_of_multi_slice_text(spark):
    docs = documents(spark, ["word " * 700_000 + "x y"])
    result = with_contamination(docs, make_df(spark, "benchmark", [(1, "x y")]))
    assert collect_ordered_by_id(result, "hit_words") == [[700_000, 700_001]]
