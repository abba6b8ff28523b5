"""Test CSV ingestion and auditing. All files, including malformed records, are synthetic."""

import json

import pytest

from shelfloom.plans.audit import jobs as audit
from shelfloom.plans.audit.report import audit_csv_files
from shelfloom.plans.ingest.jobs import load_product_export, load_review_files, scan_csv
from shelfloom.sources.tables import read_table
from tests.support.awkward import A1, A2, A3, HEADER, UNLISTED
from tests.support.tables import assert_same_rows, records, write_tables

PRODUCT_HEADER = "asin,title,price,categories,salesrank,related,brand,description"
PRODUCTS = f"""{PRODUCT_HEADER}
{A1},Ring,10,"[['Books', 'Fiction']]","{{'z': 9, 'a': 1}}","{{'also_viewed': ['{A2}']}}",,"two
lines, one ""quote""\"
{A2},NA,20,[['Books']],,"{{'also_viewed': ['{A1}', '{A3}', '0000000004']}}",Acme,
{A3},Toy,60,"[[""Kids' Toys""]]",{{}},,Acme,
0000000004, ,$5,[['Cut,,,N/A
"""
REVIEWS = f"""review_id,reviewer_id,asin,overall,summary,review_text,review_time,received_at
1,U1,{A1},5.0,Good,"It is
fine",2023-01-01T00:00:00,2023-01-01T00:01:00
2,U2,{A2},4.0,,,,2023-01-01T00:01:00
3,,{A3},2.0,null,,,2023-01-01T00:01:00
"""


def write(path, text):
    path.write_bytes(text.encode())
    return str(path)


def load_saved_result(out_dir, name):
    return json.loads((out_dir / f"{name}.json").read_text())


def test_scan_csv_infers_types_from_all_values(spark, tmp_path):
    path = write(
        tmp_path / "any.csv", "asin,n.votes,price,note\n007,1,2,3\n008,NA,2.5,x\n"
    )
    assert scan_csv(spark, path).collect() == [
        ("007", 1, 2.0, "3"),
        ("008", None, 2.5, "x"),
    ]
    selected_df = scan_csv(spark, path, ["price", "n.votes"])
    assert selected_df.dtypes == [("price", "double"), ("n.votes", "bigint")]


def test_text_columns_preserve_leading_zeros(spark, tmp_path):
    path = write(tmp_path / "any.csv", "zip,n\n00501,007\n")
    assert scan_csv(spark, path, text_columns=["zip"]).collect() == [("00501", 7)]


@pytest.mark.parametrize("multi_line", [True, False])
def test_wrong_field_count_raises_or_preserves_raw_record(spark, tmp_path, multi_line):
    path = write(
        tmp_path / "any.csv", "asin,note,overall\nA,fine,5\nB,bad, very bad,1\nC\n"
    )
    with pytest.raises(ValueError, match="2 records with the wrong number of fields"):
        scan_csv(spark, path, ["asin"], multi_line)
    permissive_df = scan_csv(spark, path, ["overall"], multi_line, keep_misshapen=True)
    assert permissive_df.collect() == [
        (5, None),
        (None, "B,bad, very bad,1"),
        (None, "C"),
    ]


def test_large_multiline_file_is_split_for_parallel_type_inference(
    spark, tmp_path, caplog
):
    csv_body = "".join(f'{number},"{"two" * 30}\nlines"\n' for number in range(50_000))
    df = scan_csv(spark, write(tmp_path / "large.csv", f"number,text\n{csv_body}"))
    assert len(df.inputFiles()) > 2 and "a single task must parse" in caplog.text
    assert df.groupBy().sum("number").first()[0] == sum(range(50_000))


def test_review_lines_are_accepted_rejected_or_skipped(spark, tmp_path):
    lines = [HEADER, "1,U1,0042,five,NA,17", "", '2,U2,A,3,"open,18', "3,U3"]
    path = write(tmp_path / "May 1+2.csv", "\r\n".join(lines))
    out = tmp_path / "out"

    reviews_df = load_review_files(spark, path, str(out), columns=["overall", "asin"])

    assert records(reviews_df) == [{"overall": None, "asin": "0042"}]
    assert load_saved_result(out, "delivered_reviews") == {
        "n_accepted": 1,
        "n_rejected": 2,
        "n_skipped": 2,
    }
    rejected = spark.read.parquet(f"{out}/rejected_lines.parquet").collect()
    assert_same_rows(rejected, [("May 1+2.csv", line) for line in lines[3:]])


def test_product_export_loads_catalog_and_quarantines_invalid_values(spark, tmp_path):
    out = tmp_path / "out"
    products_df = load_product_export(
        spark, write(tmp_path / "products.csv", PRODUCTS), str(out)
    )

    by_asin = {row["asin"]: row for row in records(products_df)}
    assert by_asin[A1]["description"] == 'two\nlines, one "quote"'
    assert by_asin[A1]["salesrank"] == [
        {"key": "z", "value": 9},
        {"key": "a", "value": 1},
    ]
    assert by_asin["0000000004"]["bad_columns"] == ["price", "categories"]
    assert read_table(spark, str(out), "products").count() == 4
    assert load_saved_result(out, "products") == {
        "n_rows": 4,
        "n_unreadable_cells": 2,
        "n_misshapen": 1,
    }
    assert_same_rows(
        spark.read.parquet(f"{out}/unreadable_cells.parquet").collect(),
        [("0000000004", "price", "$5"), ("0000000004", "categories", "[['Cut")],
    )


def test_product_export_rejects_mismatched_header(spark, tmp_path):
    path = write(
        tmp_path / "products.csv", PRODUCTS.replace("asin,title", "title,asin")
    )
    with pytest.raises(Exception, match="header does not conform"):
        load_product_export(spark, path)


def test_report_contains_all_six_answers_and_is_overwritten_on_rerun(spark, tmp_path):
    products = write(tmp_path / "products.csv", PRODUCTS)
    report_path = str(tmp_path / "report.json")
    row = audit_csv_files(
        spark, write(tmp_path / "a.csv", REVIEWS), products, report_path
    ).first()

    report = load_saved_result(tmp_path, "report")
    assert list(report) == ["q1", "q2", "q3", "q4", "q5", "q6"]
    assert list(report["q1"]["products"]) == PRODUCT_HEADER.split(",")
    assert list(report["q1"]["products"].values()) == [0, 25, 0, 0, 50, 50, 50, 75]
    assert list(report["q1"]["reviews"].values()) == [
        0,
        33.33,
        0,
        0,
        66.67,
        66.67,
        66.67,
        0,
    ]
    assert report["q3"] == {"mean": 30, "std": 26.46, "50%": 20, "min": 10, "max": 60}
    assert list(report["q4"].items()) == [("Books", 2), ("Kids' Toys", 1)] == row.q4
    assert (
        [report[q] for q in ("q2", "q5", "q6")]
        == [-0.99, 0, 0]
        == [row.q2, row.q5, row.q6]
    )

    reviews = write(tmp_path / "b.csv", REVIEWS.replace(A3, UNLISTED))
    products = write(tmp_path / "c.csv", PRODUCTS + "B000000001,,,,,,,")
    audit_csv_files(spark, reviews, products, report_path)
    assert [load_saved_result(tmp_path, "report")[q] for q in ("q2", "q5", "q6")] == [
        -1,
        1,
        1,
    ]


def test_audit_counts_and_saves_malformed_records(spark, tmp_path):
    extra_field_line = "4,U4,B,1.0,bad, very bad,,,"
    reviews = write(tmp_path / "reviews.csv", f"{REVIEWS}{extra_field_line}\n")
    products = write(tmp_path / "products.csv", PRODUCTS)
    audit_csv_files(spark, reviews, products, str(tmp_path / "report.json"))

    problems_dir = tmp_path / "report.json.problems"
    assert load_saved_result(problems_dir, "counts") == {
        "n_malformed_categories": 1,
        "n_misshapen_reviews": 1,
        "n_misshapen_products": 1,
    }
    assert_same_rows(
        spark.read.parquet(f"{problems_dir}/misshapen_records.parquet").collect(),
        [
            ("reviews", "B", extra_field_line),
            ("products", "0000000004", PRODUCTS.splitlines()[-1]),
        ],
    )


@pytest.mark.parametrize(("match", "answers"), [(False, (-1, 1)), (True, (-0.99, 0))])
def test_missing_ids_match_only_when_enabled(spark, tmp_path, match, answers):
    reviews = write(tmp_path / "reviews.csv", REVIEWS.replace(A3, "NA"))
    products = write(tmp_path / "products.csv", PRODUCTS.replace(f"\n{A3}", "\n"))
    path = str(tmp_path / "report.json")
    report_df = audit_csv_files(spark, reviews, products, path, match_missing_ids=match)
    assert report_df.select("q2", "q5").first() == answers


def test_report_profiles_undeclared_columns_and_empty_files(spark, tmp_path):
    reviews = write(tmp_path / "reviews.csv", "overall,helpful.`votes`,asin\n")
    products = write(
        tmp_path / "products.csv", f"related,asin,categories,price\n,{A1},,\n"
    )
    audit_csv_files(
        spark, reviews, products, str(tmp_path / "report.json"), any_columns=True
    )
    assert load_saved_result(tmp_path, "report") == {
        "q1": {
            "reviews": {"overall": None, "helpful.`votes`": None, "asin": None},
            "products": {"related": 100, "asin": 0, "categories": 100, "price": 100},
        },
        "q2": None,
        "q3": dict.fromkeys(["mean", "std", "50%", "min", "max"]),
        "q4": {},
        "q5": 0,
        "q6": 1,
    }


@pytest.mark.parametrize(
    ("names", "drop_first", "expected"),
    [("abb", False, ["b", "a"]), ("abb", True, ["b"]), (["", "a"], True, ["a"])],
)
def test_category_counts_can_drop_first_category(
    spark, tmp_path, names, drop_first, expected
):
    rows = [
        {"asin": A1, "categories": cell}
        for cell in ["[[", *(f"[['{n}']]" for n in names)]
    ]
    data_dir = write_tables(tmp_path, products_csv=rows)
    counts_df = audit.audit_category_counts(spark, data_dir, str(tmp_path), drop_first)
    assert [row.category for row in counts_df.orderBy("position").collect()] == expected
    assert load_saved_result(tmp_path, "category_counts") == {"n_malformed": 1}


def test_integrity_flags_are_reported(spark, awkward_dir, empty_dir, tmp_path):
    cases = [(awkward_dir, [1, 4], [1, 1, 6]), (empty_dir, [0, 0], [0, 0, 0])]
    for data_dir, expected_reviews, expected_related in cases:
        audit.audit_dangling_reviews(spark, data_dir, str(tmp_path))
        audit.audit_dangling_related(spark, data_dir, str(tmp_path))
        assert (
            list(load_saved_result(tmp_path, "dangling_reviews").values())
            == expected_reviews
        )
        assert (
            list(load_saved_result(tmp_path, "dangling_related").values())
            == expected_related
        )
