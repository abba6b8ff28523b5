"""Tests for word vectors, title vectors and nearest-neighbor search."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import Word2VecModel

from shelfloom.ml import word_vectors
from shelfloom.ml.regions import REGIONS_PER_VECTOR, partition_by_region
from shelfloom.ml.similarity import (
    approximate_neighbors,
    exact_neighbors,
    exact_neighbors_for_ids,
    with_nearest_neighbor,
)
from shelfloom.ml.title_vectors import with_title_vectors
from shelfloom.plans.tasks.jobs import QUERY_WORDS, title_embeddings
from shelfloom.plans.titles.jobs import approx_similar_products, word_vectors_fit
from shelfloom.sources.tables import read_table, read_tables, create_small_df
from tests.support.brute_force import (
    cosine_similarity_matrix,
    tokens,
    cooccurrence_similarity,
)
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    records,
    settings,
    write_tables,
)


@pytest.fixture(scope="module")
def usage(sample_dir):
    return cooccurrence_similarity(
        [row["title"] for row in read_rows(sample_dir, "products_processed")]
    )


def make_vector_df(spark, vectors):
    rows = [
        {"id": vector_id, "vector": vector} for vector_id, vector in vectors.items()
    ]
    return create_small_df(spark, rows, "id string, vector array<double>")


def assert_similarity_reflects_usage(rows, cooccurrence_stats):
    counts, context_similarity = cooccurrence_stats
    rows = sorted(rows)
    assert [(row.word, row.n_occurrences) for row in rows] == list(counts.items())
    similarity = cosine_similarity_matrix([row.vector for row in rows])
    off_diagonal = ~np.eye(len(rows), dtype=bool)
    nearest_indices = np.where(off_diagonal, context_similarity, -1).argmax(axis=1)
    assert (
        similarity[np.arange(len(rows)), nearest_indices].mean()
        > similarity[off_diagonal].mean() + 0.1
    )


def test_word_vectors_reflect_cooccurrence_and_are_saved(
    spark, sample_dir, usage, tmp_path
):
    assert_similarity_reflects_usage(
        word_vectors_fit(spark, sample_dir, str(tmp_path)).collect(), usage
    )
    assert Word2VecModel.load(f"{tmp_path}/word_model").getVectors().count() == len(
        usage[0]
    )
    assert len(read_table(spark, str(tmp_path), "word_vectors").first().vector) == 16


def test_vectors_match_saved_model_for_all_words_meeting_min_count(
    spark, sample_dir, tmp_path
):
    titles = [row["title"] for row in read_rows(sample_dir, "products_processed")]
    counts = Counter(word for title in titles for word in tokens(title))
    rows = word_vectors_fit(spark, sample_dir, str(tmp_path), min_count=2).collect()
    stored = Word2VecModel.load(f"{tmp_path}/word_model").getVectors().collect()
    assert {row.word: row.vector for row in rows} == {
        word: list(vector) for word, vector in stored
    }
    assert {row.word for row in rows} == {word for word, n in counts.items() if n >= 2}


def test_oversized_vocabulary_raises_error(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(word_vectors, "MAX_WORDS", 50)
    with pytest.raises(ValueError, match="min_count"):
        word_vectors_fit(spark, sample_dir)


def test_synonyms_are_deterministic_with_single_training_partition(spark, sample_dir):
    first_df, second_df, multi_partition_df = (
        title_embeddings(spark, sample_dir, n_partitions=n) for n in (1, 1, 4)
    )
    assert first_df.first() == second_df.first() != multi_partition_df.first()


def test_query_word_synonyms_occur_in_similar_contexts(spark, sample_dir, usage):
    words = list(usage[0])
    context_similarity = usage[1]
    n_rows, vocab_size, *synonym_lists, oov_synonyms = title_embeddings(
        spark, sample_dir, words=[*QUERY_WORDS, "no such word"]
    ).first()
    assert n_rows == len(read_rows(sample_dir, "products_processed"))
    assert (vocab_size, oov_synonyms) == (len(words), [])
    for word, matches in zip(QUERY_WORDS, synonym_lists, strict=True):
        synonyms, similarities = zip(*matches)
        assert len(set(synonyms) - {word}) == 10
        assert list(similarities) == sorted(similarities, reverse=True)
        context_scores = dict(zip(words, context_similarity[words.index(word)]))
        other_words = set(words) - {word, *synonyms}
        assert (
            np.mean([context_scores[w] for w in synonyms])
            > np.mean([context_scores[w] for w in other_words]) + 0.05
        )


def test_empty_vocabulary_returns_empty_results(spark, empty_dir):
    assert word_vectors_fit(spark, empty_dir).collect() == []
    assert title_embeddings(spark, empty_dir).first() == (0, 0, [], [], [])


def test_single_word_vocabulary_has_vector_but_no_synonyms(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, products_processed=[(None, "Black", "Books")] * 100
    )
    (row,) = word_vectors_fit(spark, data_dir).collect()
    assert row[:2] == ("black", 100) and any(row.vector)
    assert title_embeddings(spark, data_dir).first() == (100, 1, [], [], [])


def test_title_vectors_match_with_and_without_broadcast(spark, data_dir):
    titles_df, vectors_df = read_tables(
        spark, data_dir, "products_processed", "word_vectors"
    )
    joined_df = with_title_vectors(titles_df, vectors_df, max_broadcast_words=0)
    assert_same_rows(
        records(joined_df), records(with_title_vectors(titles_df, vectors_df))
    )


def test_exact_search_merges_blocks_and_breaks_ties_by_id(spark):
    matrix = np.random.default_rng(0).normal(size=(90, 16))
    matrix[::3] = matrix[0]
    ids = [f"w{i:02}" for i in range(len(matrix))]
    vectors_df = make_vector_df(spark, {**dict(zip(ids, matrix)), "zero": np.zeros(16)})
    expected = []
    for query_id, row in zip(ids, cosine_similarity_matrix(matrix).tolist()):
        ranked = sorted(
            (-round(s, 12), neighbor_id, s)
            for neighbor_id, s in zip(ids, row)
            if neighbor_id != query_id
        )
        expected += [
            (query_id, rank, neighbor_id, s)
            for rank, (_, neighbor_id, s) in enumerate(ranked[:5], 1)
        ]
    assert_same_rows(
        exact_neighbors(vectors_df, vectors_df, 5, block_size=35).collect(), expected
    )
    subset_df = exact_neighbors_for_ids(vectors_df, ["w00", "w01", "zero", "absent"], 5)
    assert_same_rows(subset_df.collect(), expected[:10])


@pytest.mark.parametrize("max_in_plan", [0, 10], ids=["in blocks", "in the plan"])
def test_assigns_nearest_neighbor_to_each_row(spark, max_in_plan):
    candidates = {"b": [2.0, 0.0], "a": [1.0, 0.0], "c": [0.0, 1.0], "zero": [0.0, 0.0]}
    queries_df = make_vector_df(
        spark, {"x": [4.0, 3.0], "y": [-3.0, 4.0], "z": [0.0, 0.0]}
    )
    neighbors_df = with_nearest_neighbor(
        queries_df.union(queries_df),
        "vector",
        make_vector_df(spark, candidates),
        max_in_plan,
    )
    expected = [("x", "a", 0.8), ("y", "c", 0.8), ("z", None, None)]
    assert_same_rows(neighbors_df.drop("vector").collect(), 2 * expected)


def precision_at_k(neighbor_rows, vectors, k=10):
    """Validate the structure of approximate results and return the fraction in the true top k."""
    index_by_id = {vector_id: i for i, vector_id in enumerate(vectors)}
    similarity = cosine_similarity_matrix(list(vectors.values()))
    np.fill_diagonal(similarity, -2)
    k = min(k, len(index_by_id) - 1)
    neighbors_by_id = defaultdict(list)
    for query_id, rank, neighbor_id, score in sorted(neighbor_rows):
        neighbors_by_id[query_id].append((rank, index_by_id[neighbor_id], score))
    assert neighbors_by_id.keys() == index_by_id.keys()
    hits = 0
    for query_id, neighbors in neighbors_by_id.items():
        ranks, neighbor_indices, scores = map(list, zip(*neighbors))
        exact_scores = similarity[index_by_id[query_id]]
        assert ranks == list(range(1, k + 1)) and len(set(neighbor_indices)) == k
        assert scores == sorted(scores, reverse=True)
        assert np.abs(exact_scores[neighbor_indices] - scores).max() < 1e-12
        hits += np.sum(
            exact_scores[neighbor_indices] >= np.partition(exact_scores, -k)[-k] - 0.005
        )
    return hits / len(neighbor_rows)


def product_vectors(data_dir):
    embeddings = {
        row["word"]: np.array(row["vector"])
        for row in read_rows(data_dir, "word_vectors")
    }
    products = read_rows(data_dir, "products_processed")
    products.sort(key=lambda row: row["title"], reverse=True)
    sums = {
        r["asin"]: sum(embeddings.get(t, np.zeros(16)) for t in tokens(r["title"]))
        for r in products
    }
    return {
        asin: vector
        for asin, vector in sums.items()
        if asin is not None and vector.any()
    }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_similar_products_has_high_precision(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    neighbor_rows = approx_similar_products(spark, data_dir).collect()
    assert precision_at_k(neighbor_rows, product_vectors(data_dir)) > 0.9


def test_approx_similar_products_has_high_recall_on_large_dataset(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors = product_vectors(data_dir)
    index_by_asin = {asin: i for i, asin in enumerate(vectors)}
    unit_vectors = np.array(list(vectors.values()))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    query_asins = list(vectors)[::100]
    neighbors_df = approx_similar_products(spark, data_dir)
    neighbors_by_asin = defaultdict(list)
    for row in neighbors_df.where(neighbors_df["asin"].isin(query_asins)).collect():
        neighbors_by_asin[row.asin].append(index_by_asin[row.similar_asin])
    hits = 0
    for asin in query_asins:
        exact_scores = unit_vectors @ unit_vectors[index_by_asin[asin]]
        hits += np.sum(
            exact_scores[neighbors_by_asin[asin]]
            >= np.partition(exact_scores, -11)[-11] - 0.005
        )
    assert hits / (10 * len(query_asins)) > 0.9


def test_approximate_search_maintains_precision_with_many_duplicate_vectors(spark):
    matrix = np.random.default_rng(1).normal(size=(4500, 16))
    matrix[::3] = matrix[0]
    vectors = {f"p{i}": vector for i, vector in enumerate(matrix)}
    neighbors_df = approximate_neighbors(
        make_vector_df(spark, vectors), 10, n_orders=4, stretch_length=1024
    )
    assert precision_at_k(neighbors_df.collect(), vectors) > 0.85


def random_vectors(n):
    return {
        f"p{i}": row
        for i, row in enumerate(np.random.default_rng(2).normal(size=(n, 16)))
    }


def shuffle_write_bytes(plan):
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    child_bytes = sum(
        shuffle_write_bytes(children.apply(i)) for i in range(children.size())
    )
    return child_bytes + (metric.get().value() if metric.isDefined() else 0)


def test_shuffle_bytes_per_vector_do_not_grow_with_input_size(spark):
    def measure_bytes_per_vector(n):
        vectors_df = make_vector_df(spark, random_vectors(n))
        neighbors_df = approximate_neighbors(vectors_df, 10, stretch_length=128)
        assert neighbors_df.toArrow().num_rows == 10 * n
        return (
            shuffle_write_bytes(neighbors_df._jdf.queryExecution().executedPlan()) / n
        )

    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        small_input_bytes = measure_bytes_per_vector(2000)
        large_input_bytes = measure_bytes_per_vector(16_000)
    assert 0 < large_input_bytes < 1.05 * small_input_bytes
    assert large_input_bytes < 6 * 16 * 8


def test_finds_neighbors_across_region_boundaries(spark):
    vectors = random_vectors(3000)
    neighbors_df = approximate_neighbors(
        make_vector_df(spark, vectors), 10, region_size=300
    )
    assert precision_at_k(neighbors_df.collect(), vectors) > 0.85


def test_duplicate_vectors_do_not_skew_region_sizes(spark):
    vectors = random_vectors(6000)
    vectors |= dict.fromkeys(list(vectors)[::2], vectors["p0"])
    assignments = partition_by_region(
        make_vector_df(spark, vectors), len(vectors), 40, 80, 0
    ).collect()
    assert sorted(row.id for row in assignments if row.at_home) == sorted(vectors)
    assert (
        len({row[:2] for row in assignments})
        == len(assignments)
        == REGIONS_PER_VECTOR * len(vectors)
    )
    region_sizes = Counter(row.region for row in assignments).values()
    assert 80 <= min(region_sizes) and max(region_sizes) <= 2 * len(assignments) / 40


@pytest.mark.parametrize("n", [2, 7, 2000])
def test_identical_vectors_have_complete_neighbor_lists(spark, n):
    vectors = {f"p{i}": [3.0, 4.0] for i in range(n)}
    neighbors_df = approximate_neighbors(
        make_vector_df(spark, vectors), 10, region_size=100
    )
    assert precision_at_k(neighbors_df.collect(), vectors) == 1


@pytest.mark.parametrize("vectors", [{}, {"only": [1.0, 0.0], "zero": [0.0, 0.0]}])
def test_returns_no_neighbors_with_fewer_than_two_nonzero_vectors(spark, vectors):
    vectors_df = make_vector_df(spark, vectors)
    assert approximate_neighbors(vectors_df, 10).collect() == []
    assert exact_neighbors(vectors_df, vectors_df, 10).collect() == []
