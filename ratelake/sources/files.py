"""File utilities for any Hadoop-compatible file system available to Spark."""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def iter_child_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of a folder's direct children, skipping the hidden ones Spark ignores.

    Names are fetched lazily, so stopping early is cheap. A missing folder yields nothing.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name


def list_input_files(rows: DataFrame) -> list[str]:
    """List the input files of `rows` without opening them."""
    # Fetch the list in one JVM call; `DataFrame.inputFiles` makes one call per file.
    mapper = rows.sparkSession._jvm.com.fasterxml.jackson.databind.ObjectMapper()
    return json.loads(mapper.writeValueAsString(rows._jdf.inputFiles()))


def compute_version(paths: Iterable[str]) -> str:
    """Hash file paths into a version string. Spark gives every output file a unique name, so the
    version changes on each write."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON metadata file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(note, indent=2).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read metadata written by `write_note`. Return `{}` if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(
            spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        )
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


class ScratchFolder:
    """A uniquely named temporary folder. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to this folder as Parquet and return a DataFrame that reads them back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
