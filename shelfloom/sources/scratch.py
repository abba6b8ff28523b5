"""Intermediate tables, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from shelfloom.sources.files import TempFolder
from shelfloom.sources.tables import StoredTable, write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class ScratchTable(StoredTable):
    """An intermediate table that exists until `discard` is called or the application exits."""

    folder: TempFolder

    def discard(self) -> None:
        """Delete the table's files. DataFrames derived from `rows` can no longer be evaluated."""
        self.folder.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> TempFolder:
    """A new folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    return TempFolder(spark, _get_scratch_root(spark), "shelfloom")


def materialize(
    rows: DataFrame, *, partition_by: Sequence[str] = (), **metrics: Column
) -> ScratchTable:
    """Materialize a DataFrame and truncate its lineage, computing the given metrics in the same pass.

    Unlike `checkpoint`, writing a table enables column pruning downstream and gives the optimizer
    accurate size statistics for broadcast join decisions.
    """
    folder = create_scratch_folder(rows.sparkSession)
    table = write_table(
        rows, f"{folder.path}/rows", partition_by=partition_by, **metrics
    )
    return ScratchTable(table.rows, table.n_rows, table.metrics, folder)
