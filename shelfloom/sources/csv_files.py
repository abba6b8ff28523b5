"""Read and write CSV files with headers. Quotes are escaped by doubling; backslashes are literal."""

import logging
import math

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode, when
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from shelfloom.sources.schemas import STRING, to_string_schema, with_column
from shelfloom.sources.sizes import estimate_input_bytes

log = logging.getLogger(__name__)

CORRUPT_RECORD_COLUMN = "misshapen_record"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # With the default value, the parser drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LEAST_BYTES_PER_TASK = 1 << 20
_MOST_BYTES_PER_TASK = 128 << 20
_FILE_PARTITION_PREFIX = "/file_name="

# Spark's placeholder in a partition directory name when the value is an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_csv_cells(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read all fields as strings, so IDs keep leading zeros and invalid values can be reported.

    Each file's header is validated against `schema`; without one, column names come from the header.
    A record with too few or too many fields is padded or truncated, and its raw text is kept in
    a trailing column, `CORRUPT_RECORD_COLUMN`.

    With `multi_line`, quoted fields may contain line breaks, so each file must be parsed by a single
    task. Large files are then repartitioned to parallelize downstream work. Disable it for exports
    without multiline fields so that large files are split on read.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    )
    read_schema = with_column(
        to_string_schema(schema or reader.csv(path).schema),
        CORRUPT_RECORD_COLUMN,
        STRING,
    )
    # With column pruning, the parser cannot check the number of fields in a record.
    reader.options(columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN, columnPruning=False)
    df = reader.schema(read_schema).csv(path)
    return _repartition_large_files(df, path) if multi_line else df


def _repartition_large_files(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    n_bytes = estimate_input_bytes(df)
    bytes_per_core = n_bytes / spark.sparkContext.defaultParallelism
    bytes_per_task = min(
        max(bytes_per_core, _LEAST_BYTES_PER_TASK), _MOST_BYTES_PER_TASK
    )
    (max_file_bytes,) = (
        spark.read.format("binaryFile").load(path).agg(F.max("length")).first()
    )
    if (max_file_bytes or 0) <= 2 * bytes_per_task:
        return df
    log.warning(
        "%s has a file of %d MB that a single task must parse, since its cells may hold line "
        "breaks. Deliver it as many files, or turn multi_line off if they hold none.",
        path,
        max_file_bytes >> 20,
    )
    return df.repartition(math.ceil(n_bytes / bytes_per_task))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a flat table to a new directory of CSV files that round-trip through `read_csv_cells`."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).csv(path)


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all files under a path as (file_name, raw_line) rows, in batch or streaming mode.

    A large file may be delivered as part files in a directory named `file_name=<its name>`.
    """
    lines = reader.schema("value string").option("recursiveFileLookup", True).text(path)
    file_path = col("_metadata.file_path")
    partition_value = substring_index(
        substring_index(file_path, _FILE_PARTITION_PREFIX, -1), "/", 1
    )
    partition_value = replace(partition_value, lit(_HIVE_DEFAULT_PARTITION))
    # Spark reports paths as URIs, so partition values, which are already escaped, are encoded twice.
    file_name = when(
        file_path.contains(_FILE_PARTITION_PREFIX), _percent_decode(partition_value)
    )
    file_name = _percent_decode(file_name.otherwise(col("_metadata.file_name")))
    return lines.select(file_name.alias("file_name"), col("value").alias("raw_line"))


def _percent_decode(name: Column) -> Column:
    """Decode %XX escapes. Unlike in form encoding, a plus sign is not treated as a space."""
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)
