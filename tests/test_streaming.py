"""Tests that streaming jobs recover from mid-batch failures without data loss or duplicates."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfloom.ml import trees
from shelfloom.operators.ratings import product_ratings
from shelfloom.sources.tables import read_table
from shelfloom.streaming.product_ratings import track_product_ratings
from shelfloom.streaming.rating_scoring import (
    score_arriving_examples,
    get_scoring_tables,
)
from shelfloom.streaming.review_audit import audit_arriving_reviews, get_audit_tables
from shelfloom.streaming.review_ingest import ingest_review_files, get_ingest_tables
from shelfloom.streaming.review_quality import (
    monitor_review_quality,
    get_quality_tables,
)
from tests.support import awkward
from tests.support.failures import stop_while_writing
from tests.support.tables import arrow_table, assert_same_rows, settings

REVIEWS_BY_ARRIVAL = sorted(awkward.REVIEWS, key=lambda review: review[-1])

# The first review and its duplicate land in different files.
REVIEW_BATCHES = [
    REVIEWS_BY_ARRIVAL[:1],
    REVIEWS_BY_ARRIVAL[1:12],
    REVIEWS_BY_ARRIVAL[12:],
]


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def write_landing_files(landing_dir, table_name, batches):
    for rows in batches:
        file_index = len(os.listdir(landing_dir))
        staging_path = f"{landing_dir}/.draft"
        pq.write_table(arrow_table(table_name, rows), staging_path)
        os.utime(staging_path, (1e9 + file_index, 1e9 + file_index))
        os.rename(staging_path, f"{landing_dir}/{file_index}.parquet")


def ids(table):
    return sorted(row[0] for row in table.read().collect())


def test_review_files_are_ingested_exactly_once(spark, tmp_path, landing, out):
    # The truncated lines are synthetic test data.
    for i in range(3):
        lines = [awkward.HEADER, f"{i},U,A,{i},ok,1", f"{i},U,A,NA,ok,1", '9,"cut']
        (tmp_path / "landing" / f"{i}.csv").write_text("\n".join(lines))
    with stop_while_writing("rejected_lines", nth=2):
        ingest_review_files(spark, landing, out, files_per_batch=1)

    result = ingest_review_files(spark, landing, out, files_per_batch=1)
    assert sorted(result.collect()) == [
        (f"{n}.csv", 2, 1, 1, float(n)) for n in range(3)
    ]
    _, quarantine = get_ingest_tables(spark, out)
    assert sorted(quarantine.read().collect()) == [
        (f"{n}.csv", '9,"cut') for n in range(3)
    ]


@pytest.mark.parametrize(
    "finished", [False, True], ids=["during the write", "just after it"]
)
def test_streaming_ratings_match_batch_job(spark, awkward_dir, landing, out, finished):
    write_landing_files(landing, "reviews", REVIEW_BATCHES)
    with stop_while_writing("product_ratings", nth=2, finished=finished):
        track_product_ratings(spark, landing, out, files_per_batch=1)

    result = track_product_ratings(spark, landing, out, files_per_batch=1)
    expected = product_ratings(read_table(spark, awkward_dir, "reviews"))
    assert_same_rows(result.collect(), expected.collect())


def test_job_with_trigger_interval_runs_until_stopped(spark, landing, out):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not os.path.exists(f"{out}/checkpoint/commits/{batch_id}"):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    write_landing_files(landing, "reviews", REVIEW_BATCHES[:1])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            track_product_ratings, spark, landing, out, interval="1 second"
        )
        try:
            wait_for_batch(0)
            write_landing_files(landing, "reviews", REVIEW_BATCHES[:1])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().collect() == [(awkward.A1, 2, 2, 5.0)]


def test_monthly_metrics_are_independent_of_batch_size(
    spark, awkward_dir, landing, out
):
    write_landing_files(landing, "reviews", reversed(REVIEW_BATCHES))
    with stop_while_writing("dangling_reviews", nth=2):
        audit_arriving_reviews(spark, awkward_dir, landing, out, files_per_batch=1)

    result = audit_arriving_reviews(
        spark, awkward_dir, landing, out, files_per_batch=1
    ).collect()
    single_batch_rows = audit_arriving_reviews(
        spark, awkward_dir, landing, out + "-at-once"
    ).collect()
    assert_same_rows(result, single_batch_rows)
    assert min(result) == (date(2023, 1, 1), 2, 0, 4, None)
    assert ids(get_audit_tables(spark, out)[1]) == [7, 8, 9, 10, 14, 16]


@pytest.mark.parametrize(
    "finished", [False, True], ids=["during the write", "just after it"]
)
def test_daily_metrics_count_on_time_reviews_exactly_once(
    spark, landing, out, finished
):
    write_landing_files(landing, "reviews", REVIEW_BATCHES)
    # Some of the reviews span daylight saving time transitions in this time zone.
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        with stop_while_writing("daily_figures", nth=2, finished=finished):
            monitor_review_quality(spark, landing, out, files_per_batch=1)
        write_landing_files(landing, "reviews", [REVIEWS_BY_ARRIVAL])
        result = monitor_review_quality(
            spark, landing, out, files_per_batch=1
        ).collect()

    metrics_by_date = {row.review_date: row[1:] for row in result}
    assert sum(row.n_reviews for row in result) == 14
    assert metrics_by_date[date(2023, 1, 1)] == (1, 0, 0, 5.0)
    assert metrics_by_date[date(2024, 8, 1)] == (2, 1, 0, 5.0)
    assert metrics_by_date[date(2024, 8, 2)] == (1, 0, 1, None)
    assert metrics_by_date[date(2024, 12, 31)] == (1, 0, 0, 2.0)
    assert ids(get_quality_tables(spark, out)[1]) == [4, 6, 17]


def test_daily_metrics_are_independent_of_file_order_and_batch_size(
    spark, landing, out
):
    write_landing_files(landing, "reviews", reversed(REVIEW_BATCHES))
    multi_batch_rows = monitor_review_quality(
        spark, landing, out, files_per_batch=1
    ).collect()
    assert sum(row.n_reviews for row in multi_batch_rows) == 14
    assert_same_rows(
        multi_batch_rows,
        monitor_review_quality(spark, landing, out + "-at-once").collect(),
    )


@pytest.mark.parametrize(
    "job",
    [ingest_review_files, track_product_ratings, monitor_review_quality]
    + [audit_arriving_reviews, score_arriving_examples],
)
def test_file_with_month_old_mtime_is_processed_after_restart(
    spark, awkward_dir, landing, out, job
):
    def ingest_and_count(file_index, age_days):
        path = f"{landing}/{file_index}"
        if job is ingest_review_files:
            Path(path).write_text(f"{file_index},U,A,5,ok,1")
        else:
            table_name = "rating_test" if job is score_arriving_examples else "reviews"
            pq.write_table(
                arrow_table(table_name, [awkward.TABLES[table_name][file_index]]), path
            )
        os.utime(path, (0, 1e9 - age_days * 86400))
        needs_tables = job in (audit_arriving_reviews, score_arriving_examples)
        result = job(spark, *[awkward_dir] * needs_tables, landing, out).collect()
        return sum(row.asDict().get("n_reviews", 1) for row in result)

    assert [ingest_and_count(1, age_days=0), ingest_and_count(2, age_days=30)] == [1, 2]


def test_streaming_scores_match_batch_scores_from_original_model(
    spark, awkward_dir, sample_dir, landing, out
):
    examples = awkward.TABLES["rating_test"]
    write_landing_files(
        landing, "rating_test", [examples[start::3] for start in range(3)]
    )
    with stop_while_writing("predictions", nth=2):
        score_arriving_examples(spark, awkward_dir, landing, out, files_per_batch=1)
    tree = trees.load_tree(f"{out}/rating_tree")
    expected = trees.score_examples(
        tree, read_table(spark, awkward_dir, "rating_test")
    ).collect()

    result = score_arriving_examples(spark, sample_dir, landing, out, files_per_batch=1)
    scored = [
        (row.example_id, row.overall, row.prediction) for row in expected if row.scored
    ]
    assert_same_rows(result.collect(), scored)
    assert ids(get_scoring_tables(spark, out)[1]) == [
        r.example_id for r in expected if not r.scored
    ]
