"""Test the partition-based Jaccard join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from shelfloom.llm.jaccard_join import find_duplicates
from shelfloom.llm.queries import near_duplicate_classes
from tests.llm.support import ARTICLE, assert_matches_sql, documents, make_df
from tests.support.tables import assert_same_rows


def cluster_by_brute_force(texts, width, min_percent):
    def build_shingles(words):
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}

    shingle_sets = [build_shingles(text.split()) for text in texts]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        if n_common and 100 * n_common >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = (
                [low if label == high else label for label in labels]
                if low < high
                else labels
            )
    return [
        (doc_id, len(shingles), label)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[pos : pos + rng.randint(0, 1)] = [f"e{rng.randrange(9)}"] * rng.randint(
            0, 1
        )
    return words


def generate_near_duplicates(rng):
    """Generate pairs and chains of varying size near the threshold. About half share a footer."""
    texts = []
    for _ in range(220):
        n_words = int(1.5 ** rng.uniform(0, 13))
        words = [f"w{rng.randrange(10**6)}" for _ in range(n_words)]
        words += [f"footer{i}" for i in range(rng.choice([0, 40]))]
        for _ in range(rng.choice([1, 2, 2, 2, 5])):
            texts.append(" ".join(words))
            words = apply_random_edits(
                rng, words, rng.randint(0, 1 + len(words) // rng.choice([4, 25]))
            )
    return texts


def test_clusters_match_reference_sql(spark, corpus):
    assert_matches_sql(spark, near_duplicate_classes, corpus)


@pytest.mark.parametrize(
    ("width", "min_percent"), [(1, 80), (3, 90), (5, 80), (2, 50), (2, 100)]
)
def test_clusters_match_brute_force_near_threshold(spark, width, min_percent):
    texts = generate_near_duplicates(random.Random(width + min_percent))
    duplicates = find_duplicates(
        documents(spark, texts), shingle_words=width, min_percent=min_percent
    )
    expected = cluster_by_brute_force(texts, width, min_percent)
    assert sorted(duplicates.membership().collect()) == expected


def test_clusters_match_brute_force_when_group_spans_many_tiles(spark, as_if_large):
    rng = random.Random(9)
    variants = [
        apply_random_edits(rng, ARTICLE.split()[:60], rng.randint(0, 7))
        for _ in range(250)
    ]
    variants += [apply_random_edits(rng, words, 1) for words in variants[::3]]
    texts = [" ".join(words) for words in variants] + [ARTICLE] * 150
    docs = documents(spark, texts)
    duplicates = find_duplicates(docs, shingle_words=3, min_percent=90, block_texts=12)
    assert sorted(duplicates.membership().collect()) == cluster_by_brute_force(
        texts, 3, 90
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = [
        (5, ARTICLE),
        (None, ARTICLE),
        (3, f"{ARTICLE} ka"),
        (3, f"{ARTICLE} ka"),
        (3, "other"),
    ]
    rows += [(None, "no id"), (None, "NO  id"), (7, None), (7, None), (8, "")]
    docs = make_df(spark, "documents", rows).selectExpr(
        "doc_id", "text", "1 _class", "2 digest"
    )
    deduplicated = find_duplicates(docs).representatives(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.drop("text").collect(),
        [(doc_id, 1, 2) for doc_id in (3, 3, None, 7, 7, 8)],
    )


def test_deduplicates_in_one_pass_when_id_text_pairs_are_unique(
    spark, as_if_large, capsys
):
    rows = [
        (5, ARTICLE),
        (None, ARTICLE),
        (3, ARTICLE),
        (3, f"{ARTICLE} ka"),
        (3, "other"),
    ]
    rows += [(None, "no id"), (None, "NO  id"), (7, None), (8, "")]
    docs = make_df(spark, "documents", rows)
    deduplicated = find_duplicates(docs).representatives(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id").collect(), [(3,), (3,), (None,), (7,), (8,)]
    )
    deduplicated.explain()
    assert "Union" not in capsys.readouterr().out
