"""Check physical plans for performance problems that run times on small inputs would not reveal."""

import re

import pytest

from shelfloom.cli import JOBS


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job_name):
        JOBS[job_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job_name", "columns"),
    [
        ("product_rating_features", {"asin", "overall"}),
        ("product_neighbor_features", {"asin", "price", "related"}),
        ("audit_price_rating_correlation", {"asin", "overall", "price"}),
        ("audit_price_statistics", {"price"}),
        ("category_scorecard", {"asin", "categories", "overall", "price"}),
        ("rating_baseline_rmse", {"asin", "overall", "received_at", "reviewer_id"}),
    ],
)
def test_jobs_prune_columns_and_avoid_python_udfs_and_cross_joins(
    plan_of, job_name, columns
):
    plan = plan_of(job_name)
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert set(re.findall(r"(\w+):", schemas)) == columns
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("job_name", ["title_vocabulary", "category_title_centroids"])
def test_titles_are_tokenized_once(plan_of, job_name):
    assert plan_of(job_name).count("split(") == 1


def test_table_read_does_not_rebuild_arrays_and_maps(plan_of):
    assert not re.search("lambdafunction|Exchange", plan_of("product_flatten_features"))


@pytest.mark.parametrize(
    "job_name", ["neighbor_rating_features", "dangling_review_causes"]
)
def test_joins_are_not_pushed_below_review_aggregation(plan_of, job_name):
    assert not re.search("LeftSemi|LeftAnti", plan_of(job_name))
