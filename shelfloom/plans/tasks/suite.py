"""A resumable task runner that writes all results to one output directory."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfloom.plans.tasks import jobs
from shelfloom.sources.outputs import OutputFolder
from shelfloom.sources.tables import create_small_df

log = logging.getLogger(__name__)

FEATURE_TASKS = {
    "task_1": jobs.rating_features_summary,
    "task_2": jobs.flatten_features_summary,
    "task_3": jobs.neighbor_features_summary,
    "task_4": jobs.imputation_summary,
}
MODEL_TASKS = {
    "task_5": jobs.title_embeddings,
    "task_6": jobs.category_encoding,
    "task_7": jobs.rating_regression,
    "task_8": jobs.rating_depth_report,
}
TASKS = FEATURE_TASKS | MODEL_TASKS

# Name of the saved result that maps each task to the run that last started it.
_RUN_LOG_NAME = "suite_runs"

_RESULTS_SCHEMA = "task string, saved_by_run int, count_total bigint, result string"


def run_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    tasks: Sequence[str] = tuple(TASKS),
) -> DataFrame:
    """Run the named tasks in order, skipping those whose result is already in `out_dir`.

    Results are written atomically, so an interrupted run leaves only complete results, which the
    next run does not overwrite. Returns all task results saved in `out_dir`.
    """
    if unknown := [name for name in tasks if name not in TASKS]:
        raise ValueError(f"Unknown tasks {unknown}; choose from {list(TASKS)}")
    output = OutputFolder(spark, out_dir)
    run_log = _load_run_log(output)
    run_id = max(run_log.values(), default=0) + 1
    for name in tasks:
        if output.has_result(name):
            log.info("Skipping %s, which is finished", name)
            continue
        run_log[name] = run_id
        output.save_result(_RUN_LOG_NAME, run_log)
        TASKS[name](spark, data_dir, out_dir)
    return saved_results(spark, out_dir)


def _load_run_log(output: OutputFolder) -> dict[str, int]:
    return output.load_result(_RUN_LOG_NAME) if output.has_result(_RUN_LOG_NAME) else {}


def saved_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return one row per completed task in `out_dir`, with its run id and its result as JSON."""
    output = OutputFolder(spark, out_dir)
    run_log = _load_run_log(output)
    results = {
        name: output.load_result(name) for name in TASKS if output.has_result(name)
    }
    rows = [
        {
            "task": name,
            "saved_by_run": run_log.get(name),
            "count_total": result.get("count_total"),
            "result": json.dumps(result, ensure_ascii=False),
        }
        for name, result in results.items()
    ]
    return create_small_df(spark, rows, _RESULTS_SCHEMA)


def task_suite_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the fast feature tasks first, then resume the full suite in the same output directory."""
    output_path = OutputFolder(spark, out_dir).path
    run_tasks(spark, data_dir, output_path, list(FEATURE_TASKS))
    return run_tasks(spark, data_dir, output_path)
