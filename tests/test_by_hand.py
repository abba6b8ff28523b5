"""Test job outputs against hand-computed values for a minimal shop dataset."""

from datetime import datetime
from math import sqrt

import pytest

from shelfloom.cli import JOBS
from tests.support.tables import assert_same_rows, write_tables

BEFORE = datetime(2024, 1, 1)
AFTER = datetime(2024, 8, 1)

PRODUCTS = [
    (
        "A",
        "a",
        10.0,
        [["Books", "Crime"]],
        [("Books", 4)],
        [("also_viewed", ["B", "B", "C", "X"])],
    ),
    (
        "B",
        "",
        20.0,
        [["Books"]],
        [("Toys", 8), ("Books", 1)],
        [("also_viewed", ["A", "D"])],
    ),
    ("C", "b", 50.0, [["Toys"]], [("Toys", 3)], [("also_bought", ["C", "A"])]),
    ("D", None, None, [["Books"]], None, None),
    ("D", "d", None, None, None, None),
]
REVIEWS = [
    (review_id, reviewer_id, asin, overall, None, None, None, received_at)
    for review_id, (reviewer_id, asin, overall, received_at) in enumerate(
        [
            ("u", "A", 5.0, BEFORE),
            ("v", "A", 3.0, AFTER),
            ("v", "B", 1.0, BEFORE),
            ("u", "D", None, BEFORE),
            ("w", "X", 4.0, AFTER),
        ]
    )
]
PADDING = [0.0] * 14

EXPECTED = {
    "product_rating_features": [
        ("A", 4.0, 2),
        ("B", 1.0, 1),
        ("C", None, None),
        ("D", None, 0),
        ("D", None, 0),
    ],
    # The counts 2, 1, 0, 0 have mean 3/4, and their squared deviations sum to 11/4.
    "rating_features_summary": [(5, 2.5, 4.5, 3, 0.75, 11 / 12, 1)],
    "product_flatten_features": [
        ("A", "Books", "Books", 4),
        ("B", "Books", "Toys", 8),
        ("C", "Toys", "Toys", 3),
        ("D", "Books", None, None),
        ("D", None, None, None),
    ],
    "flatten_features_summary": [(5, 5.0, 7.0, 1, 2, 2, 2)],
    "product_neighbor_features": [
        ("A", 30.0, 4),
        ("B", 10.0, 2),
        ("C", None, None),
        ("D", None, None),
        ("D", None, None),
    ],
    "neighbor_features_summary": [(5, 20.0, 200.0, 3, 3.0, 2.0, 3)],
    "product_feature_table": [
        ("A", 4.0, 2, "Books", "Books", 4, 4, 30.0, 10.0, "a"),
        ("B", 1.0, 1, "Books", "Toys", 8, 2, 10.0, 20.0, "unknown"),
        ("C", None, None, "Toys", "Toys", 3, None, None, 50.0, "b"),
        ("D", None, 0, "Books", None, None, None, None, 80 / 3, "unknown"),
        ("D", None, 0, None, None, None, None, None, 80 / 3, "d"),
    ],
    "priced_reviews": [
        (0, "A", 5.0, 10.0, "Books"),
        (1, "A", 3.0, 10.0, "Books"),
        (2, "B", 1.0, 20.0, "Books"),
        (3, "D", None, None, "Books"),
        (3, "D", None, None, None),
    ],
    "related_edges": [
        ("A", "also_viewed", 0, "B", True),
        ("A", "also_viewed", 1, "B", True),
        ("A", "also_viewed", 2, "C", True),
        ("A", "also_viewed", 3, "X", False),
        ("B", "also_viewed", 0, "A", True),
        ("B", "also_viewed", 1, "D", True),
        ("C", "also_bought", 0, "C", True),
        ("C", "also_bought", 1, "A", True),
    ],
    "price_category_imputation": [
        ("A", "Books", 10.0, 10.0, "own"),
        ("B", "Books", 20.0, 20.0, "own"),
        ("C", "Toys", 50.0, 50.0, "own"),
        ("D", "Books", 15.0, 10.0, "category"),
        ("D", None, 80 / 3, 20.0, "catalog"),
    ],
    "rating_category_imputation": [
        ("A", "Books", 4.0, "own"),
        ("B", "Books", 1.0, "own"),
        ("C", "Toys", 2.5, "catalog"),
        ("D", "Books", 2.5, "category"),
        ("D", None, 2.5, "catalog"),
    ],
    "neighbor_rating_features": [
        ("A", "also_viewed", 4, 2, 1.0, 4.0),
        ("B", "also_viewed", 2, 1, 4.0, 1.0),
        ("C", "also_bought", 2, 1, 4.0, None),
    ],
    "inbound_reference_features": [
        ("A", 2, 1, 2),
        ("B", 1, 1, 1),
        ("C", 1, 1, 1),
        ("D", 1, 1, 1),
    ],
    "numeric_describe": [
        ("price", 3, 80 / 3, sqrt(1300 / 3), 10.0, 15.0, 20.0, 35.0, 50.0),
        ("bestSalesRank", 3, 5.0, sqrt(7), 3.0, 3.5, 4.0, 6.0, 8.0),
        ("overall", 4, 3.25, sqrt(35 / 12), 1.0, 2.5, 3.5, 4.25, 5.0),
    ],
    "duplicate_product_keys": [("D", 2, 0, 1, 1, 1)],
    # The pairs (10, 5), (10, 3), (20, 1) have co-moment -20 and centered sums of squares 200/3 and 8.
    "category_scorecard": [
        ("Books", 3, 2, 15.0, 3, 3.0, -sqrt(3) / 2),
        ("Toys", 1, 1, 50.0, 0, None, None),
        (None, 1, 0, None, 0, None, None),
    ],
    "category_tree_counts": [
        ("Books", 1, 3, 15.0),
        ("Books > Crime", 2, 1, 10.0),
        ("Toys", 1, 1, 50.0),
    ],
    "relation_integrity": [
        ("also_viewed", 6, 5, 1, 0, 2),
        ("also_bought", 2, 2, 0, 1, 0),
    ],
    "sales_rank_leaders": [
        ("Books", 1, "A", 4, 4.0, 2),
        ("Toys", 1, "C", 3, None, None),
        ("Toys", 2, "B", 8, 1.0, 1),
    ],
    # The historical mean is 3. For ratings 3 and 4, the baselines predict (3, 3), (5, 3) and (1, 3).
    "rating_baseline_rmse": [
        ("global", 2, 0, sqrt(0.5)),
        ("product", 2, 1, sqrt(2.5)),
        ("reviewer", 2, 1, sqrt(2.5)),
    ],
    # The labels 1, 1, 4 have variance 2, fully explained by a split after the second row.
    "rating_best_splits": [
        (0, 2.0, 2.0, 2, 1, 1.0, 4.0),
        *((feature, *[None] * 6) for feature in range(1, 20)),
    ],
    # The title vectors are (1, 2) and (1, 0) for Books, and (0, 4) for Toys.
    "category_title_centroids": [
        *(("Books", dim, 2, value) for dim, value in enumerate([1.0, 1.0, *PADDING])),
        *(("Toys", dim, 1, value) for dim, value in enumerate([0.0, 4.0, *PADDING])),
    ],
    "category_from_title": [
        ("A", "Books", "Books", sqrt(0.5), "Books"),
        ("B", "Books", None, None, "Books"),
        ("C", "Toys", "Toys", 1.0, "Toys"),
        ("D", "Books", None, None, "Books"),
        ("D", None, "Toys", 0.0, "Toys"),
    ],
    "rating_examples_build": [
        (0, "train", 5.0, 10.0, 4, None, 0, None, 0),
        (1, "test", 3.0, 10.0, 4, 5.0, 1, 1.0, 1),
        (2, "train", 1.0, 20.0, 8, None, 0, None, 0),
        (4, "test", 4.0, 7.0, None, None, 0, None, 0),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    vectors = {"a": [2.0, 0.0], "b": [0.0, 4.0], "d": [-1.0, 0.0]}
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        products=PRODUCTS,
        reviews=REVIEWS,
        product_updates=[
            (1, "upsert", BEFORE, BEFORE, "X", "x", 7.0),
            (2, "delete", BEFORE, AFTER, "A"),
        ],
        products_processed=[
            ("P", "A b", "Books"),
            ("Q", "a c", "Books"),
            ("R", "b", "Toys"),
        ],
        word_vectors=[(word, [*vector, *PADDING]) for word, vector in vectors.items()],
        rating_train=[
            (n, [float(n)] + [0.0] * 19, y) for n, y in [(1, 1.0), (2, 1.0), (3, 4.0)]
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_values(spark, shop_dir, name):
    assert_same_rows(JOBS[name](spark, shop_dir).collect(), EXPECTED[name])
