"""Test that product link jobs minimize shuffled data and count edge-case links correctly."""

import re
from unittest.mock import patch

import pytest

from shelfloom.operators import integrity
from shelfloom.operators.links import mark_listed
from shelfloom.plans.features.jobs import neighbor_rating_features
from shelfloom.plans.profiles.jobs import relation_integrity
from tests.support.tables import assert_same_rows, settings, write_tables

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def product(asin, **related):
    return {"asin": asin, "related": list(related.items())}


# Synthetic data: duplicates, a repeated ASIN, and null or empty values at every nesting level.
EDGE_CASE_PRODUCTS = [
    product("A", viewed=[None, "B", "B", "A", "X"], bought=["B"]),
    product("A", viewed=[None, "B", "B", "A", "X"], bought=["B"]),
    product("A", viewed=["", "0"]),
    product("B", viewed=["A"], bought=[], compared=[None]),
    product("", viewed=None, bought=["X", "X"]),
    product(None, viewed=["A"], compared=["B"]),
    {"asin": "C"},
]


def test_catalog_lookup_includes_only_non_reciprocal_link_targets(spark, tmp_path):
    clique = [product(asin, viewed=list("ABCD")) for asin in "ABCD"]
    data_dir = write_tables(
        tmp_path, products=[*clique, product("E", viewed=["A", "X"])]
    )
    with patch.object(integrity, "mark_listed", wraps=mark_listed) as mark_listed_spy:
        report_df = relation_integrity(spark, data_dir)
    targets_df = mark_listed_spy.call_args.args[0]
    assert_same_rows(targets_df.select("dst").collect(), [("A",), ("X",), (None,)])
    assert report_df.collect() == [("viewed", 18, 18, 1, 4, 12)]


def test_relation_integrity_handles_edge_case_links(spark, tmp_path):
    with settings(spark, NO_BROADCASTS):
        report = relation_integrity(
            spark, write_tables(tmp_path, products=EDGE_CASE_PRODUCTS)
        ).collect()
    assert_same_rows(report, [("viewed", 11, 6, 2, 1, 2), ("bought", 4, 2, 1, 0, 0)])


def test_shuffle_by_target_excludes_source_and_relation_columns(
    spark, sample_dir, capsys
):
    with settings(spark, NO_BROADCASTS):
        neighbor_rating_features(spark, sample_dir).explain("formatted")
    dst_exchange_pattern = (
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(dst#"
    )
    shuffled_columns = " ".join(
        re.findall(dst_exchange_pattern, capsys.readouterr().out)
    )
    assert "dst#" in shuffled_columns and not re.search(
        "src#|asin#|relation#", shuffled_columns
    )


@pytest.mark.parametrize("values", [{}, NO_BROADCASTS])
def test_neighbor_ratings_handle_edge_case_links(spark, tmp_path, values):
    ratings = [
        ("A", 5.0),
        ("A", 5.0),
        ("A", 2.0),
        ("B", 1.0),
        ("X", 3.0),
        ("", None),
        (None, 2.0),
    ]
    reviews = [{"asin": asin, "overall": overall} for asin, overall in ratings]
    data_dir = write_tables(tmp_path, products=EDGE_CASE_PRODUCTS, reviews=reviews)
    with settings(spark, values):
        features = neighbor_rating_features(spark, data_dir).collect()
    expected = [
        ("A", "viewed", 10, 6, 2.0, 4.0),
        ("A", "bought", 2, 2, 1.0, 4.0),
        ("B", "viewed", 1, 1, 4.0, 1.0),
        ("", "bought", 2, 0, None, None),
    ]
    assert_same_rows(features, expected)
