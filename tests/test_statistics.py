"""Tests for correlation, quantiles, approximate aggregates and imputation."""

from collections import defaultdict
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfloom.functions.numeric import percent, round_half_even
from shelfloom.ml.examples import is_held_out
from shelfloom.operators.moments import (
    correlation,
    aggregate_moments,
    build_pair_summary,
    merge_pair_summaries,
)
from shelfloom.operators.profiling import compute_correlation_matrix, text_cardinality
from shelfloom.plans.audit.jobs import audit_price_statistics
from shelfloom.plans.features.jobs import price_fill_errors, product_imputation
from shelfloom.plans.profiles import jobs as profiles
from shelfloom.plans.tasks.jobs import imputation_summary
from shelfloom.sources.tables import read_table, create_small_df
from tests.support.brute_force import is_finite, rank_error, rmse, top_category
from tests.support.tables import assert_same_rows, read_rows, settings, write_tables


def test_rounds_half_to_even(spark):
    values = [round_half_even(lit(value)) for value in (0.125, 0.375, -0.001, 1e308)]
    percentages = [
        percent(lit(part), lit(total)) for part, total in [(1, 32), (3, 32), (0, 0)]
    ]
    row = spark.range(1).select(*values, *percentages).first()
    assert list(map(repr, row)) == [
        "0.12",
        "0.38",
        "0.0",
        "1e+308",
        "3.12",
        "9.38",
        "None",
    ]


def pooled_correlation(spark, xs, ys):
    def aggregate_by_key(pairs, name):
        df = create_small_df(
            spark, [{"key": k, "v": v} for k, v in pairs], "key int, v double"
        )
        return df.groupBy("key").agg(aggregate_moments(col("v")).alias(name))

    summaries_df = (
        aggregate_by_key(xs, "x")
        .join(aggregate_by_key(ys, "y"), "key")
        .select(*build_pair_summary("x", "y"))
    )
    return merge_pair_summaries(summaries_df).select(correlation()).first()[0]


def test_correlation_is_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(0)
    xs = [(int(key), 1e9 + key + rng.normal()) for key in rng.integers(0, 30, 80)]
    ys = [(int(key), key + 9 * rng.normal()) for key in rng.integers(0, 30, 200)]
    pairs = np.array([(x, y) for x_key, x in xs for y_key, y in ys if x_key == y_key])
    assert pooled_correlation(spark, xs, ys) == pytest.approx(
        np.corrcoef(pairs.T)[0, 1], abs=1e-7
    )


def test_correlation_is_null_for_constant_column_despite_rounding_error(spark):
    xs = [(key, 0.1) for key in range(9) for _ in range(key)]
    assert (
        pooled_correlation(spark, xs, [(key, float(key)) for key in range(9)]) is None
    )


def test_pairwise_correlation_merges_batches_with_missing_values(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(200, 1)) + rng.normal(size=(200, 3)) + [0, 1e8, 0]
    values[rng.random(values.shape) < 0.3] = np.nan
    df = create_small_df(spark, [{"v": row} for row in values], "v array<double>")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        result = compute_correlation_matrix(df, col("v"), 3).collect()
    for a, b, n_rows, r in result:
        complete_pairs = values[:, [a, b]][np.isfinite(values[:, [a, b]]).all(axis=1)]
        assert (n_rows, r) == (
            len(complete_pairs),
            pytest.approx(np.corrcoef(complete_pairs.T)[0, 1], abs=1e-7),
        )


@pytest.mark.parametrize("length", [0, 47, 48, 5000])
def test_text_cardinality_distinguishes_strings_with_common_prefix(spark, length):
    suffixes = {
        "tied": "ccbbaazy",
        "clear": "aabccccd",
        "shortest": ["", "", *"aabbcd"],
    }
    rows = [
        dict(zip(suffixes, ("é" * length + s for s in row)))
        for row in zip(*suffixes.values())
    ]
    df = create_small_df(spark, rows, "tied string, clear string, shortest string")
    profile_df = text_cardinality(df).select(
        "column_name", "n_distinct", "top_value", "top_count"
    )
    expected = [("tied", 5, "a", 2), ("clear", 4, "c", 4), ("shortest", 5, "", 2)]
    assert_same_rows(
        profile_df.collect(), [(c, n, "é" * length + s, k) for c, n, s, k in expected]
    )


def test_price_statistics_ignore_non_numeric_values(spark, awkward_dir, empty_dir):
    assert audit_price_statistics(spark, awkward_dir).first() == (
        5,
        6.0,
        5.6,
        7.0,
        0.0,
        12.5,
    )
    assert audit_price_statistics(spark, empty_dir).first() == (0, *[None] * 5)


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    prices = defaultdict(list)
    for product in read_rows(data_dir, "products"):
        if is_finite(product["price"]):
            prices[top_category(product)].append(product["price"])
    result = profiles.approx_category_price_quartiles(spark, data_dir).collect()
    assert len(result) == len(prices)
    for category, n, min_price, *quartiles, max_price in result:
        observed = prices[category]
        assert (n, min_price, max_price) == (
            len(observed),
            min(observed),
            max(observed),
        )
        assert all(
            rank_error(q, observed, p) <= 1
            for q, p in zip(quartiles, (0.25, 0.5, 0.75))
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    groups_by_asin = defaultdict(set)
    for product in read_rows(data_dir, "products"):
        if product["asin"] is not None and top_category(product):
            groups_by_asin[product["asin"]] |= {
                ("category", top_category(product)),
                ("all", None),
            }
    reviews_by_group = defaultdict(list, {("all", None): []})
    for review in read_rows(data_dir, "reviews"):
        for group in groups_by_asin[review["asin"]]:
            reviews_by_group[group].append(review)

    result = profiles.approx_category_distinct_counts(spark, data_dir).collect()
    assert len(result) == len(reviews_by_group)
    for level, category, n_reviews, *estimates in result:
        reviews = reviews_by_group[level, category]
        exact = [
            len({r[name] for r in reviews} - {None}) for name in ("reviewer_id", "asin")
        ]
        assert n_reviews == len(reviews)
        assert estimates == pytest.approx(exact, rel=0.03)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_prices_are_cast_to_float32_and_imputed(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    products = read_rows(data_dir, "products")
    prices = [
        float(np.float32(p["price"])) if is_finite(p["price"]) else None
        for p in products
    ]
    observed = sorted(price for price in prices if price is not None)
    fill_values = float(np.mean(observed)), observed[(len(observed) - 1) // 2]
    expected = [
        (
            row["asin"],
            *(fill_values if price is None else (price, price)),
            row["title"] or "unknown",
        )
        for row, price in zip(products, prices)
    ]
    assert_same_rows(product_imputation(spark, data_dir).collect(), expected)

    asins, *imputed, titles = zip(*expected)
    statistics = [
        s for column in imputed for s in (np.mean(column), np.var(column, ddof=1), 0)
    ]
    summary = (len(asins) - asins.count(None), *statistics, titles.count("unknown"))
    assert tuple(imputation_summary(spark, data_dir).first()) == pytest.approx(summary)


def test_imputed_prices_are_null_without_valid_prices(spark, tmp_path):
    result = product_imputation(
        spark, write_tables(tmp_path, products=[("A", "", 1e300)])
    )
    assert result.collect() == [("A", None, None, "unknown")]
    assert dict(result.dtypes)["medianImputedPrice"] == "double"


def test_imputation_is_evaluated_on_held_out_prices(spark, sample_dir):
    products_df = read_table(spark, sample_dir, "products")
    held_out = {
        row.asin
        for row in products_df.where(is_held_out("asin")).select("asin").collect()
    }
    by_category = defaultdict(list)
    by_asin = defaultdict(list)
    also_viewed = defaultdict(list)
    test_products = []
    for product in read_rows(sample_dir, "products"):
        asin, price = product["asin"], product["price"]
        also_viewed[asin] += filter(
            None, dict(product["related"] or []).get("also_viewed") or []
        )
        if is_finite(price) and asin in held_out:
            test_products.append(product)
        elif is_finite(price):
            by_category[top_category(product)].append(price)
            by_asin[asin].append(price)
    catalog_prices = [price for prices in by_category.values() for price in prices]
    prices_by_scope = {
        "catalog": [catalog_prices for _ in test_products],
        "category": [
            top_category(p) and by_category[top_category(p)] for p in test_products
        ],
        "neighbor": [
            p["asin"]
            and [
                price
                for neighbor in also_viewed[p["asin"]]
                for price in by_asin[neighbor]
            ]
            for p in test_products
        ],
    }

    result = price_fill_errors(spark, sample_dir).collect()
    assert len(result) == 5
    for method, *metrics in result:
        scope, strategy = method.split("_")
        aggregate = np.mean if strategy == "mean" else median_low
        imputed = np.array(
            [
                aggregate(observed or catalog_prices)
                for observed in prices_by_scope[scope]
            ]
        )
        errors = np.abs(imputed - [product["price"] for product in test_products])
        n_fallback = sum(not observed for observed in prices_by_scope[scope])
        assert metrics == pytest.approx(
            [len(test_products), n_fallback, rmse(errors, 0), errors.mean()]
        )
