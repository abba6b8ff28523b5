"""Test reconciliation of mismatches between tables. The malformed IDs are synthetic."""

from math import nan

from shelfloom.plans.profiles.jobs import catalog_crawl_diff, dangling_review_causes
from tests.support.awkward import A1, A2, A3, A4, A5, ZEROS
from tests.support.tables import assert_same_rows, write_tables


def test_dangling_review_cause_is_minimal_matching_normalization(spark, tmp_path):
    expected = [
        (f" {A1}", 1, "padded", A1),
        (f"{A1.lower()} ", 1, "lower_case", A1),
        ("42", 2, "lost_zeros", ZEROS),
        (A1 + "0", 1, "unlisted", None),
        (" ", 1, "unlisted", None),
        ("N/A", 1, "missing", None),
        (None, 3, "missing", None),
    ]
    reviews = [{"asin": asin} for asin, n, *_ in [*expected, (A1, 1)] for _ in range(n)]
    products = [{"asin": asin} for asin in (A1, A1, ZEROS, "0" * 10)]
    data_dir = write_tables(tmp_path, reviews=reviews, products=products)
    assert_same_rows(dangling_review_causes(spark, data_dir).collect(), expected)


def test_crawl_diff_compares_parsed_values_not_raw_text(spark, tmp_path):
    typed_rows = [
        (A1, "Café", 5.0, [["é"]], [("a", 1)], [("also_viewed", [A2])]),
        (A2, "", nan, None, None, None),
        (A3, "Old", 1.0, [], [("a", 1), ("b", 2)], None),
        (A3, "New", 1.0, [], [("a", 1), ("b", 2)], None),
        (A4,),
        (None,),
    ]
    csv_rows = [
        *[
            (
                A1,
                "Café",
                " 5e0",
                r"[['\xe9']]",
                '{"a":1}',
                f"{{'also_viewed': ['{A2}']}}",
            )
        ]
        * 2,
        (A2, "NA", "$3", "[["),
        (A3, "New", "1", None, "{'b': 2, 'a': 1}"),
        (A5,),
        ("NULL",),
    ]
    data_dir = write_tables(tmp_path, products=typed_rows, products_csv=csv_rows)
    assert sorted(catalog_crawl_diff(spark, data_dir).collect()) == [
        (A1, "both", []),
        (A2, "both", []),
        (A3, "both", ["title", "categories", "salesrank"]),
        (A4, "first", []),
        (A5, "second", []),
    ]
