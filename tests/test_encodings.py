"""Test category encodings and principal components against NumPy and Spark ML."""

import json

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, OneHotEncoder, StringIndexer
from pyspark.ml.stat import Summarizer
from pyspark.sql.functions import col

from shelfloom.ml.encoding import CategoryEncoder
from shelfloom.plans.encodings import jobs
from shelfloom.plans.tasks.jobs import category_encoding
from shelfloom.sources.tables import read_table, create_small_df
from tests.support.brute_force import is_sound
from tests.support.tables import assert_same_rows, read_rows, records, write_tables


def assert_leading_eigenvectors(components, covariance):
    eigenvalues = np.linalg.eigvalsh(covariance)[::-1][: components.shape[1]]
    assert np.allclose(
        components.T @ components, np.eye(components.shape[1]), atol=1e-9
    )
    assert np.allclose(covariance @ components, components * eigenvalues, atol=1e-9)
    return eigenvalues


@pytest.mark.parametrize(
    "counts",
    [
        [4],
        [3, 3],
        [1] * 20,
        [9, 5, 5, 5, 2, 1, 1],
        [5000, 4999, *range(1, 40)],
        [10_000, 1],
    ],
    ids=len,
)
def test_components_are_eigenvectors_of_one_hot_covariance(spark, counts):
    rows = [{"category": f"c{i}"} for i, n in enumerate(counts) for _ in range(n)]
    encoder = CategoryEncoder.fit(create_small_df(spark, rows, "category string"), 15)
    entries = encoder.dictionary.orderBy("categoryIndex").collect()
    frequencies = np.array(sorted(counts, reverse=True)) / sum(counts)
    components = np.array([entry.categoryPCA for entry in entries])
    assert components.shape == (len(counts), min(15, len(counts)))
    assert_leading_eigenvectors(
        components, np.diag(frequencies) - np.outer(frequencies, frequencies)
    )


def test_each_row_gets_its_category_vectors(spark, sample_dir):
    rows = jobs.category_pca_features(spark, sample_dir).collect()
    source = read_rows(sample_dir, "products_processed")
    assert_same_rows(
        [row[:2] for row in rows], [(r["asin"], r["category"]) for r in source]
    )
    one_hot = np.array([row.categoryOneHot for row in rows])
    pca_by_index = dict(
        sorted({(row.categoryIndex, tuple(row.categoryPCA)) for row in rows})
    )
    components = np.array(list(pca_by_index.values()))
    assert np.array_equal(one_hot @ components, [row.categoryPCA for row in rows])
    assert_leading_eigenvectors(components, np.cov(one_hot.T))


def test_mean_vectors_match_spark_ml_up_to_sign(spark, tmp_path):
    rows = [
        (f"P{n}" if i else None, "title", f"c{n}")
        for n in range(1, 19)
        for i in range(n * n)
    ]
    data_dir = write_tables(tmp_path, products_processed=rows)
    products_df = read_table(spark, data_dir, "products_processed")
    stages = [
        StringIndexer(inputCol="category", outputCol="index"),
        OneHotEncoder(inputCol="index", outputCol="slots", dropLast=False),
        PCA(k=15, inputCol="slots", outputCol="reduced"),
    ]
    encoded_df = Pipeline(stages=stages).fit(products_df).transform(products_df)
    one_hot, pca = encoded_df.agg(
        *(Summarizer.mean(col(c)) for c in ("slots", "reduced"))
    ).first()

    count_total, mean_one_hot, mean_pca = category_encoding(spark, data_dir).first()
    assert count_total == len(rows) - 18
    assert np.allclose(mean_one_hot, one_hot.toArray())
    assert np.allclose(np.abs(mean_pca), np.abs(pca.toArray()))


def test_saved_encoder_transforms_new_rows(spark, awkward_dir, tmp_path):
    jobs.category_index(spark, awkward_dir, str(tmp_path))
    encoded_df = jobs.category_one_hot_apply(spark, awkward_dir, str(tmp_path))
    encoder = CategoryEncoder.load(spark, f"{tmp_path}/category_index.parquet")
    reencoded_df = encoder.transform(encoded_df.select("asin", "category")).drop(
        "categoryPCA"
    )
    assert_same_rows(records(reencoded_df), records(encoded_df))
    report = json.loads((tmp_path / "encoded_categories.json").read_text())
    assert report == {"n_rows": 14, "n_null": 5, "n_unseen": 2}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_feature_pca_matches_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features = [row["features"] for row in read_rows(data_dir, "rating_train")]
    matrix = np.array(list(filter(is_sound, features)))
    indices, variances, ratios, loadings, means = zip(
        *jobs.feature_pca(spark, data_dir).collect()
    )
    components = np.array(loadings).T
    covariance = np.cov(matrix.T)
    assert indices == tuple(range(1, 16))
    assert np.allclose(variances, assert_leading_eigenvectors(components, covariance))
    assert np.allclose(ratios, np.array(variances) / np.trace(covariance))
    assert np.allclose(means, (matrix @ components).mean(axis=0))


def test_degenerate_inputs(spark, empty_dir, tmp_path):
    assert category_encoding(spark, empty_dir).first() == (0, [], [])
    assert jobs.category_pca_features(spark, empty_dir).collect() == []
    single_row_dir = write_tables(
        tmp_path / "single", rating_train=[(1, [0.1] * 20, None)]
    )
    assert jobs.feature_pca(spark, single_row_dir).collect() == []
    constant_dir = write_tables(
        tmp_path / "equal", rating_train=[(i, [0.1] * 20, 1.0) for i in range(3)]
    )
    assert {row[1:3] for row in jobs.feature_pca(spark, constant_dir).collect()} == {
        (0.0, None)
    }
