"""Test the task suite, the CLI, and the handling of inputs, outputs and scratch space."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfloom import cli
from shelfloom.operators import features
from shelfloom.plans.features.jobs import (
    processed_products_build,
    product_feature_table,
)
from shelfloom.plans.models.jobs import rating_tree_fit
from shelfloom.plans.tasks import suite
from shelfloom.sources.scratch import materialize, create_scratch_folder
from shelfloom.sources.tables import read_table
from tests.support import awkward
from tests.support.tables import arrow_table, get_file_mtimes, write_tables


def test_suite_resumes_without_rewriting_completed_results(
    spark, awkward_dir, tmp_path
):
    invalid_dir = write_tables(tmp_path / "broken", **awkward.TABLES)
    out = tmp_path / "out"
    table_without_title = arrow_table("products_processed", []).drop("title")
    pq.write_table(table_without_title, f"{invalid_dir}/products_processed.parquet")
    with pytest.raises(ValueError, match="lacks the columns: title"):
        suite.run_tasks(spark, invalid_dir, str(out))
    completed = {
        path: mtime
        for path, mtime in get_file_mtimes(out).items()
        if path.match("task_*")
    }
    assert sorted(path.stem for path in completed) == list(suite.FEATURE_TASKS)

    rows = suite.run_tasks(spark, awkward_dir, str(out)).collect()
    totals = [12, 12, 12, 12, 215, 213, None, None]
    assert [row[:3] for row in rows] == list(
        zip(suite.TASKS, [1] * 4 + [2] * 4, totals)
    )
    assert json.loads(rows[6].result)["n_train"] == 61
    second_run_mtimes = get_file_mtimes(out)
    assert completed.items() <= second_run_mtimes.items()

    assert suite.task_suite_resume(spark, awkward_dir, str(out)).collect() == rows
    assert get_file_mtimes(out) == second_run_mtimes


def test_unknown_tasks_are_rejected_before_any_task_runs(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="task_9"):
        suite.run_tasks(spark, awkward_dir, str(tmp_path), ["task_1", "task_9"])
    assert not get_file_mtimes(tmp_path)


def test_rerun_overwrites_only_its_output_table(
    spark, awkward_dir, empty_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    product_feature_table(spark, awkward_dir, str(tmp_path))
    assert product_feature_table(spark, empty_dir, str(tmp_path)).count() == 0
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_failed_validation_preserves_existing_feature_table(
    spark, awkward_dir, tmp_path, monkeypatch
):
    product_feature_table(spark, awkward_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    monkeypatch.setattr(
        features, "all_features", lambda products, reviews: products.limit(1)
    )
    with pytest.raises(RuntimeError, match="1 rows for 14 products"):
        product_feature_table(spark, awkward_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_directory_with_unrelated_files_is_not_overwritten(
    spark, awkward_dir, tmp_path
):
    outputs = {
        product_feature_table: "product_features.parquet",
        rating_tree_fit: "rating_tree",
    }
    for job, name in outputs.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "notes.txt").write_text("mine")
        with pytest.raises(FileExistsError, match="notes.txt"):
            job(spark, awkward_dir, str(tmp_path))
        assert (tmp_path / name / "notes.txt").read_text() == "mine"


def test_job_output_is_readable_as_downstream_input(spark, awkward_dir, tmp_path):
    processed_products_build(spark, awkward_dir, str(tmp_path))
    assert read_table(spark, str(tmp_path), "products_processed").count() == 9
    report = json.loads((tmp_path / "products_processed.json").read_text())
    assert report == {"n_rows": 9, "n_without_category": 5}


def test_intermediate_tables_remain_in_checkpoint_dir_until_discarded(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    table = materialize(spark.range(5))
    assert table.n_rows == 5 and Path(table.folder.path).parent == checkpoint_dir
    table.discard()
    assert checkpoint_dir.exists() and not Path(table.folder.path).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)


def test_cli_passes_typed_options(spark, awkward_dir, tmp_path, capsys):
    out = str(tmp_path / "leaders")
    cli.main(
        [
            "sales_rank_leaders",
            "--data-dir",
            awkward_dir,
            "--top",
            "1",
            "--save-as",
            out,
        ]
    )
    assert {row.position for row in spark.read.parquet(out).collect()} == {1}

    dir_args = ["--data-dir", awkward_dir, "--out-dir", str(tmp_path)]
    cli.main(["run_tasks", *dir_args, "--tasks", "task_2"])
    assert "task_2" in capsys.readouterr().out


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for args in [[], *([name] for name in cli.JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
