"""Job output storage: tables as Parquet, small results as JSON documents."""

import json
import logging
import math
from collections.abc import Mapping
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession

from shelfloom.sources import files
from shelfloom.sources.scratch import create_scratch_folder
from shelfloom.sources.tables import StoredTable, create_small_df, write_table

log = logging.getLogger(__name__)


def _replace_non_finite(value: Any) -> Any:
    """Recursively replace NaN and infinite values with None, since JSON cannot represent them."""
    if isinstance(value, Mapping):
        return {key: _replace_non_finite(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_replace_non_finite(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value


def write_json(spark: SparkSession, path: str, document: Mapping[str, Any]) -> None:
    """Atomically write or replace a JSON file, preserving key order and nulls."""
    text = json.dumps(_replace_non_finite(document), ensure_ascii=False)
    files.write_text(spark, path, text + "\n")
    log.info("Saved %s", path)


def write_model(spark: SparkSession, path: str, model: MLWritable) -> None:
    """Save or overwrite a model in Spark ML's native format."""
    files.require_replaceable(spark, path, ["metadata", "data"])
    model.write().overwrite().save(path)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether `write_model` completed at the path. The `data` directory is written last."""
    return files.exists(spark, f"{path}/data/_SUCCESS")


class OutputFolder:
    """A directory of `<name>.parquet` tables and `<name>.json` results.

    Defaults to a scratch directory, which is useful for trial runs. Saving overwrites only the
    output with the same name. Results are written atomically.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = spark
        self.path = path or create_scratch_folder(spark).path

    def table_path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{name}.parquet"

    def save_table(self, name: str, df: DataFrame, **metrics: Column) -> StoredTable:
        """Save a table and compute the given aggregate metrics in the same pass."""
        return write_table(df, self.table_path(name), **metrics)

    def has_result(self, name: str) -> bool:
        """Return whether a result has been saved."""
        return files.exists(self._spark, f"{self.path}/{name}.json")

    def load_result(self, name: str) -> dict[str, Any]:
        """Load a saved result as a dict."""
        return json.loads(files.read_text(self._spark, f"{self.path}/{name}.json"))

    def save_result(self, name: str, fields: Mapping[str, Any]) -> None:
        """Save a result as JSON."""
        write_json(self._spark, f"{self.path}/{name}.json", fields)

    def save_row(self, name: str, summary: DataFrame) -> DataFrame:
        """Evaluate a one-row DataFrame once, save it as a result, and return the saved row."""
        rows = summary.take(2)
        if len(rows) != 1:
            raise ValueError(f"The result {name} must have exactly one row")
        fields = rows[0].asDict(recursive=True)
        self.save_result(name, fields)
        return create_small_df(self._spark, [fields], summary.schema)
