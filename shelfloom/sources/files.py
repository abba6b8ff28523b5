"""File operations that the DataFrame API does not provide.

They use the Hadoop FileSystem API, so they work on any path that Spark can read.
"""

import uuid
from collections.abc import Sequence
from fnmatch import fnmatchcase

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def require_replaceable(
    spark: SparkSession, path: str, allowed_patterns: Sequence[str]
) -> None:
    """Raise if the path contains anything but Spark's markers and names matching `allowed_patterns`.

    Spark's overwrite mode deletes everything at a path. With this check first, a mistyped path
    can overwrite an earlier output of the same kind, but never unrelated files.
    """
    patterns = [*allowed_patterns, "_SUCCESS", "_temporary", ".*.crc"]
    for name in list_names(spark, path):
        if not any(fnmatchcase(name, pattern) for pattern in patterns):
            raise FileExistsError(f"Will not write over {path}, which holds {name}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or replace a small file, so readers never see a partial write."""
    file_system, hadoop_path = _resolve_path(spark, path)
    target = file_system.makeQualified(hadoop_path)
    temp_path = _get_hadoop_class(spark, "Path")(
        target.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_enum = _get_hadoop_class(spark, "Options").Rename
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_class(spark, "FileContext").getFileContext(
        target.toUri(), file_system.getConf()
    )
    context.rename(temp_path, target, options)


class TempFolder:
    """A uniquely named temporary directory that is deleted when the application exits.

    This is the library's only way to delete files, so it can only delete files it created.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory now instead of on exit."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
