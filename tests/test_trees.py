"""Tests for the rating decision trees against an exact greedy tree and their own invariants."""

import json
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from shelfloom.ml import trees
from shelfloom.ml.examples import is_held_out, usable, with_example_ids
from shelfloom.ml.tuning import DEPTHS, evaluate_depths
from shelfloom.plans.models import jobs
from shelfloom.plans.models.catalog import (
    catalog_rating_model,
    predict_catalog,
    score_catalog,
)
from shelfloom.plans.models.reviews import rating_examples_build, review_rating_model
from shelfloom.plans.tasks.jobs import rating_depth_report, rating_regression
from shelfloom.plans.tasks.summaries import summarize_depths, summarize_regression
from shelfloom.sources.tables import read_tables
from tests.support import awkward
from tests.support.brute_force import (
    predict_with_greedy_tree,
    is_sound,
    rmse,
    load_valid_examples,
)
from tests.support.tables import (
    assert_same_rows,
    get_file_mtimes,
    read_rows,
    write_tables,
)

COLUMNS = ["features", "overall"]


@pytest.fixture(scope="module")
def train(sample_dir):
    return load_valid_examples(sample_dir, "rating_train")


@pytest.fixture(scope="module")
def greedy_test_error(sample_dir, train):
    x, y, _ = load_valid_examples(sample_dir, "rating_test")
    return rmse(y, predict_with_greedy_tree(*train[:2], 5, x))


def test_validation_split_is_unbiased_and_determined_by_id_and_seed(
    spark, sample_dir, tmp_path
):
    rows = sorted(jobs.train_valid_split(spark, sample_dir).collect())
    midpoint = len(rows) // 2
    labels = {row.overall for row in rows}
    by_label = [[row for row in rows if row.overall == label] for label in labels]
    for subset in [rows, rows[:midpoint], rows[midpoint:], *by_label]:
        n_valid = sum(row.split == "valid" for row in subset)
        assert abs(n_valid - len(subset) / 4) <= 2 * math.sqrt(len(subset))

    sampled_rows = rows[::-7]
    other_dir = write_tables(
        tmp_path, rating_train=[(r.example_id, [], r.overall) for r in sampled_rows]
    )
    assert jobs.train_valid_split(spark, other_dir).collect() == sampled_rows
    assert jobs.train_valid_split(spark, other_dir, seed=1).collect() != sampled_rows


def test_tree_rmse_is_close_to_exact_greedy_tree(
    spark, sample_dir, train, greedy_test_error
):
    _, labels, _ = load_valid_examples(sample_dir, "rating_test")
    result = rating_regression(spark, sample_dir).first()
    assert result.test_rmse == pytest.approx(greedy_test_error, rel=0.05)
    assert result[1:] == pytest.approx(
        (rmse(labels, train[1].mean()), len(train[1]), len(labels))
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_node_statistics_match_training_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    x, y, _ = load_valid_examples(data_dir, "rating_train")
    node_masks = {1: np.ones(len(y), dtype=bool)}
    nodes = sorted(jobs.rating_tree_fit(spark, data_dir).collect())
    for node_id, feature, threshold, n_rows, mean in nodes:
        mask = node_masks.pop(node_id)
        assert (
            node_id < 64
            and n_rows == mask.sum() > 0
            and mean == pytest.approx(y[mask].mean())
        )
        if feature is not None:
            left_mask = x[:, feature] <= threshold
            node_masks |= {
                2 * node_id: mask & left_mask,
                2 * node_id + 1: mask & ~left_mask,
            }
    assert not node_masks


def test_predictions_keep_all_rows_and_score_only_valid_features(
    spark, sample_dir, greedy_test_error
):
    result = {
        row.example_id: row
        for row in jobs.rating_predictions(spark, sample_dir).collect()
    }
    examples = read_rows(sample_dir, "rating_test")
    assert len(result) == len(examples)
    for example in examples:
        row = result[example["example_id"]]
        assert (
            row.scored == is_sound(example["features"]) == (row.prediction is not None)
        )
        assert (row.squared_error is None) == (None in (row.overall, row.prediction))
    errors = [
        row.squared_error for row in result.values() if row.squared_error is not None
    ]
    assert math.sqrt(np.mean(errors)) == pytest.approx(greedy_test_error, rel=0.05)


def test_truncated_tree_matches_tree_fit_at_same_depth(spark, sample_dir):
    train_df, test_df = map(
        usable, read_tables(spark, sample_dir, "rating_train", "rating_test")
    )
    errors = evaluate_depths(train_df, {"test": test_df}, [0, 3, 8])["test"]
    for depth in (0, 3, 8):
        scored = trees.predict(trees.fit_tree(train_df, depth), test_df).toArrow()
        expected = rmse(scored["overall"], scored["prediction"].to_numpy())
        assert errors.rmse(depth) == pytest.approx(expected)


def test_depth_report_evaluates_on_training_rows(
    spark, sample_dir, train, greedy_test_error
):
    x, y, _ = train
    result = rating_depth_report(spark, sample_dir).first()
    assert result.test_rmse == pytest.approx(greedy_test_error, rel=0.05)
    for depth in DEPTHS:
        expected = rmse(y, predict_with_greedy_tree(x, y, depth, x))
        assert result[f"valid_rmse_depth_{depth}"] == pytest.approx(
            expected, abs=y.std() / 10
        )


def test_tuning_evaluates_on_held_out_rows(spark, sample_dir, train):
    x, y, ids = train
    valid_split = (
        jobs.train_valid_split(spark, sample_dir).where("split = 'valid'").toArrow()
    )
    held_out = np.isin(ids, valid_split["example_id"])
    result = jobs.rating_regression_tuning(spark, sample_dir).first()
    assert (result.n_train, result.n_valid) == (len(y), held_out.sum())
    for depth in DEPTHS:
        expected = rmse(
            y[held_out],
            predict_with_greedy_tree(x[~held_out], y[~held_out], depth, x[held_out]),
        )
        assert result[f"valid_rmse_depth_{depth}"] == pytest.approx(expected, rel=0.1)


def test_tuning_selects_smallest_optimal_depth(spark, tmp_path):
    bits = np.random.default_rng(0).integers(0, 2, size=(3000, 20)).astype(float)
    rows = [
        (i, row, float(row[:7] @ 2.0 ** np.arange(7))) for i, row in enumerate(bits)
    ]
    data_dir = write_tables(tmp_path, rating_train=rows, rating_test=rows[:100])
    result = jobs.rating_regression_tuning(spark, data_dir, str(tmp_path)).first()
    assert (result.best_depth, result.test_rmse) == (7, 0.0)
    assert (
        json.loads((tmp_path / "rating_regression_tuning.json").read_text())
        == result.asDict()
    )


def test_cross_validation_scores_every_example_once(spark, sample_dir, train):
    x, y, _ = train
    folds = np.random.default_rng(0).integers(0, 4, len(y))
    result = jobs.rating_depth_cross_validation(spark, sample_dir).collect()
    assert [row for row in result if row.is_best] == [
        min(result, key=lambda row: row.cv_rmse)
    ]
    for depth, n_scored, cv_rmse, _ in result:
        predicted = np.empty(len(y))
        for held_out in (folds == fold for fold in range(4)):
            predicted[held_out] = predict_with_greedy_tree(
                x[~held_out], y[~held_out], depth, x[held_out]
            )
        assert (n_scored, cv_rmse) == (
            len(y),
            pytest.approx(rmse(y, predicted), rel=0.1),
        )


def test_error_metrics_are_null_without_valid_training_rows(spark, tmp_path):
    invalid_row = (1, [], 5.0)
    valid_row = (1, [0.0] * 20, 5.0)
    data_dir = write_tables(
        tmp_path, rating_train=[invalid_row], rating_test=[valid_row]
    )
    assert rating_regression(spark, data_dir).first() == (None, None, 0, 1)
    assert rating_depth_report(spark, data_dir).first() == (*[None] * 5, 0, 1)
    assert jobs.rating_regression_tuning(spark, data_dir).first() == (
        *[None] * 6,
        0,
        0,
        1,
    )
    assert jobs.rating_depth_cross_validation(spark, data_dir).first() == (
        5,
        0,
        None,
        True,
    )
    assert jobs.rating_tree_fit(spark, data_dir).collect() == []
    assert jobs.rating_predictions(spark, data_dir).collect() == [
        (1, 5.0, False, None, None)
    ]


def test_tasks_accept_vectors_of_any_dimension_without_ids(spark):
    rows = [(Vectors.dense(0, 2), 5.0), (Vectors.sparse(2, {}), 1.0)] * 20
    examples_df = spark.createDataFrame(
        [*rows, (None, 3.0), (Vectors.dense(1), 3.0)], COLUMNS
    )
    assert summarize_regression(examples_df, examples_df, None).first() == (
        0.0,
        2.0,
        40,
        40,
    )
    assert summarize_depths(examples_df, examples_df, None).first() == (
        *[0.0] * 5,
        40,
        40,
    )


def test_reports_feature_count_mismatch_that_rejects_all_examples(
    spark, tmp_path, caplog
):
    examples_df = spark.createDataFrame([([0.0, 2.0], 5.0), (None, 1.0)], COLUMNS)
    result = summarize_regression(examples_df, examples_df, str(tmp_path), n_features=3)
    assert result.first() == (None, None, 0, 0)
    report = json.loads((tmp_path / "examples_of_task_7.json").read_text())
    assert (report["n_other_width"], report["n_incomplete"]) == (2, 2)
    assert "2 examples that do not have 3 features" in caplog.text


def test_duplicates_without_ids_are_split_independently_regardless_of_partitioning(
    spark,
):
    examples_df = spark.range(250_000).selectExpr(
        "array(1D) AS features", "5D AS overall"
    )
    held_out_counts = {
        with_example_ids(examples_df.repartition(n)).where(is_held_out()).count()
        for n in (1, 5)
    }
    assert with_example_ids(examples_df).distinct().count() == 250_000
    assert len(held_out_counts) == 1 and abs(held_out_counts.pop() - 62_500) < 1000


def test_single_training_row_produces_single_leaf(spark, tmp_path):
    data_dir = write_tables(tmp_path, rating_train=[(1, [0.0] * 20, 4.0)])
    assert jobs.rating_tree_fit(spark, data_dir).collect() == [(1, None, None, 1, 4.0)]
    assert rating_regression(spark, data_dir).first() == (None, None, 1, 0)


def test_catalog_model_outperforms_decision_stump_on_price(spark, sample_dir, tmp_path):
    predictions_df = catalog_rating_model(spark, sample_dir, str(tmp_path)).where(
        "split = 'train'"
    )
    examples_df = spark.read.parquet(f"{tmp_path}/catalog_examples.parquet")
    joined_df = predictions_df.join(examples_df, "asin").selectExpr(
        "features[0]", "overall", "prediction"
    )
    prices, ratings, predicted = np.array(joined_df.collect()).T
    stump_predictions = predict_with_greedy_tree(
        prices[:, None], ratings, 1, prices[:, None]
    )
    assert rmse(ratings, predicted) < rmse(ratings, stump_predictions)
    assert len(examples_df.first().features) == 4 + 15 + 16


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_catalog_model_predicts_leaf_means_and_reloads(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    rows = catalog_rating_model(spark, data_dir, str(tmp_path)).collect()
    asins = {product["asin"] for product in read_rows(data_dir, "products")} - {None}
    assert sorted(row.asin for row in rows) == sorted(asins)
    assert all((row.split == "unrated") == (row.meanRating is None) for row in rows)

    ratings_by_leaf = defaultdict(list)
    for row in rows:
        ratings_by_leaf[row.prediction] += (
            [row.meanRating] if row.split == "train" else []
        )
    assert len(ratings_by_leaf) <= 32
    assert list(ratings_by_leaf) == pytest.approx(
        [np.mean(ratings) for ratings in ratings_by_leaf.values()]
    )

    reloaded = predict_catalog(spark, data_dir, f"{tmp_path}/catalog_model").collect()
    assert_same_rows(reloaded, [(row.asin, row.prediction) for row in rows])
    if test_pairs := [
        (row.meanRating, row.prediction) for row in rows if row.split == "test"
    ]:
        report = json.loads((tmp_path / "catalog_predictions.json").read_text())
        ratings, predictions = np.array(test_pairs).T
        train_mean = np.mean([row.meanRating for row in rows if row.split == "train"])
        assert report["test_rmse"] == pytest.approx(rmse(ratings, predictions))
        assert report["baseline_rmse"] == pytest.approx(rmse(ratings, train_mean))


def test_updated_catalog_is_scored_without_retraining(spark, sample_dir, tmp_path):
    rows = score_catalog(spark, sample_dir, str(tmp_path)).collect()
    updated_asins = {
        update["asin"] for update in read_rows(sample_dir, "product_updates")
    }
    affected_asins = set(updated_asins)
    for product in read_rows(sample_dir, "products"):
        if updated_asins & set(dict(product["related"] or {}).get("also_viewed") or []):
            affected_asins.add(product["asin"])
    leaf_values = {row.prediction_before for row in rows if row.split == "train"}
    assert {row.status for row in rows} == {"added", "removed", "kept"}
    for row in rows:
        assert (row.split is None) == (row.status == "added")
        assert (
            row.prediction is None
            if row.status == "removed"
            else row.prediction in leaf_values
        )
        assert row.asin in affected_asins or row.prediction == row.prediction_before
    assert any(
        row.status == "kept" and row.prediction != row.prediction_before for row in rows
    )

    model_path = tmp_path / "catalog_model"
    mtimes_before = get_file_mtimes(model_path)
    other_dir = write_tables(tmp_path / "other", products=awkward.PRODUCTS)
    scored = predict_catalog(spark, other_dir, str(model_path)).collect()
    assert {row.prediction for row in scored} <= leaf_values
    assert get_file_mtimes(model_path) == mtimes_before


def test_catalog_predictions_are_null_without_ratings(spark, tmp_path):
    data_dir = write_tables(tmp_path, products=awkward.PRODUCTS[:1])
    expected = (awkward.A1, "kept", None, "unrated", None, None)
    assert score_catalog(spark, data_dir).collect() == [expected]


def test_review_model_rmse_is_comparable_to_best_exact_greedy_tree(
    spark, sample_dir, tmp_path
):
    rows = review_rating_model(spark, sample_dir, str(tmp_path)).collect()
    x, y, split, depth, predicted = map(np.array, zip(*rows))
    fit_mask, valid_mask, test_mask = (
        split == name for name in ("fit", "valid", "test")
    )
    examples_pdf = rating_examples_build(spark, sample_dir).toPandas()
    features_pdf = examples_pdf.iloc[:, 3:].fillna(
        examples_pdf[examples_pdf.split == "train"].iloc[:, 3:].mean()
    )
    assert_same_rows(
        zip(x.tolist(), y.tolist()),
        zip(features_pdf.values.tolist(), examples_pdf.overall),
    )
    assert abs(valid_mask.sum() - (~test_mask).sum() / 4) <= 2 * math.sqrt(
        (~test_mask).sum()
    )

    greedy_rmse = min(
        rmse(
            y[valid_mask],
            predict_with_greedy_tree(x[fit_mask], y[fit_mask], d, x[valid_mask]),
        )
        for d in DEPTHS
    )
    assert rmse(y[valid_mask], predicted[valid_mask]) < 1.02 * greedy_rmse
    for leaf_value in set(predicted):
        assert y[fit_mask & (predicted == leaf_value)].mean() == pytest.approx(
            leaf_value
        )
    report = json.loads((tmp_path / "review_rating_model.json").read_text())
    assert set(depth) == {min(DEPTHS, key=lambda d: report[f"valid_rmse_depth_{d}"])}
    assert report["test_rmse"] == pytest.approx(
        rmse(y[test_mask], predicted[test_mask])
    )


def test_review_predictions_are_null_without_historical_reviews(spark, tmp_path):
    data_dir = write_tables(tmp_path, reviews=[awkward.REVIEWS[9]])
    assert review_rating_model(spark, data_dir).collect() == [
        ([0.0] * 6, 10.0, "test", None, None)
    ]
