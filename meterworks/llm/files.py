"""Read and write binary files directly from tasks, on any filesystem that PyArrow supports.

Each task attempt writes to unique file names and returns them as rows. Spark commits the rows of one attempt
to the directory's manifest, and readers only open the files listed there. Orphaned files from failed or
speculative attempts are never read, and no file is ever overwritten.
"""

import itertools
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from meterworks import folders
from meterworks.errors import MissingInputError, OutputConflictError
from meterworks.operators.lookup import get_shuffle_partitions
from meterworks.sinks.files import write_table

_MANIFEST_DIR = "manifest"


def prepare_output_dir(spark: SparkSession, path: str) -> str:
    """Return the qualified URI of an output directory, which must be new or empty."""
    if not folders.is_empty(spark, path):
        raise OutputConflictError(f"{path} is not empty")
    return folders.get_qualified_uri(spark, path)


def generate_unique_file_names(suffix: str) -> Iterator[str]:
    """Generate file names that are unique across tasks and attempts."""
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    return (
        f"{partition_id:07d}-{file_number:05d}-{attempt_id}{suffix}"
        for file_number in itertools.count()
    )


def create(folder: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    return fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(folder)
    return fs.open_input_file(f"{path}/{name}")


def write_manifest(manifest: DataFrame, path: str) -> int:
    return write_table(manifest, f"{path}/{_MANIFEST_DIR}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    if not folders.is_complete(spark, f"{path}/{_MANIFEST_DIR}"):
        raise MissingInputError(f"{path} holds no finished output")
    return spark.read.parquet(f"{path}/{_MANIFEST_DIR}")


def spread(file_list: DataFrame) -> DataFrame:
    """Repartition a file list across tasks. Spark only sees the size of the names and would otherwise use one task."""
    return file_list.repartition(get_shuffle_partitions(file_list.sparkSession))
