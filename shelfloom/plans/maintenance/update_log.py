"""An append-only log of the catalog updates ingested for a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from shelfloom.operators import changes
from shelfloom.operators.joins import skew_lookup_join
from shelfloom.sources.batch_tables import AppendTable
from shelfloom.sources.schemas import PRODUCT_UPDATES_SCHEMA
from shelfloom.sources.scratch import materialize


class UpdateLog(AppendTable):
    """A write-ahead log of update batches, numbered from 0.

    An update is new if its id is not in the log, regardless of its arrival timestamp. Batches are
    logged before they are merged, so an interrupted merge is retried with the same rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, exclude_columns: Sequence[str] = ()
    ):
        fields = [
            field
            for field in PRODUCT_UPDATES_SCHEMA
            if field.name not in exclude_columns
        ]
        super().__init__(spark, path, StructType(fields))

    def record(self, updates: DataFrame, months_per_batch: int | None = None) -> None:
        """Append new updates as a single batch, or one per calendar period in arrival order."""
        logged_batches = self.batches()
        new_updates = updates.select(*self._schema.names)
        if logged_batches:
            new_updates = skew_lookup_join(
                new_updates, self.read().select("update_id"), "update_id", "left_anti"
            )
        period = changes.period_start(months_per_batch) if months_per_batch else lit(0)
        staged = materialize(
            new_updates.withColumn("_period", period),
            partition_by=["_period"],
            periods=collect_set("_period"),
        )
        for batch_id, period_start in enumerate(
            sorted(staged.metrics["periods"]), len(logged_batches)
        ):
            self.append(batch_id, staged.rows.where(col("_period") == period_start))
        staged.discard()
