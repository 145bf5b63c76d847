"""File utilities for any Hadoop-compatible file system, using Spark's Hadoop configuration."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.errors import MissingInputError

SUCCESS_MARKER = "_SUCCESS"

_PATHS_PER_TASK = 5_000


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise MissingInputError(f"{path} does not exist")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a success marker, indicating a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{path}/{SUCCESS_MARKER}")
    fs.create(hadoop_path, False).close()


def is_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or is an empty directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return not (fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)))


def _java_array_to_strings(spark: SparkSession, java_array: Any) -> list[str]:
    """Fetch a Java array as sorted strings in one Py4J call; fetching a million paths one by one would take minutes."""
    joined = spark._jvm.scala.Predef.genericWrapArray(java_array).mkString("\0")
    return sorted(joined.split("\0")) if joined else []


def _statuses_to_paths(spark: SparkSession, statuses: Any) -> list[str]:
    return (
        []
        if statuses is None
        else _java_array_to_strings(
            spark, spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
    )


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [
        entry.rpartition("/")[2]
        for entry in _statuses_to_paths(spark, fs.listStatus(hadoop_path))
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return _statuses_to_paths(spark, fs.globStatus(hadoop_path))


def _uris_to_df(spark: SparkSession, uris: Any, num_partitions: int = 1) -> DataFrame:
    """Convert a Java string array to a DataFrame without copying to Python. ``file:///name`` becomes ``file:/name``."""
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uri_seq = spark._jvm.scala.Predef.genericWrapArray(uris)
    num_partitions = max(
        min(num_partitions, len(uris)), len(uris) // _PATHS_PER_TASK + 1
    )
    uri_rdd = spark.sparkContext._jsc.sc().parallelize(
        uri_seq.toList(), num_partitions, encoder.clsTag()
    )
    dataset = spark._jsparkSession.createDataset(uri_rdd, encoder)
    return DataFrame(dataset.toDF(), spark).select(
        F.regexp_replace("value", r"\A(\w+):///", "$1:/").alias("path")
    )


def glob_paths_df(
    spark: SparkSession, path: str, patterns: Sequence[str], num_partitions: int
) -> DataFrame:
    """Glob a directory with one pattern per level; return each match's relative ``path``, spread across partitions."""
    base_dir = get_absolute_path(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(
        spark, "/".join([re.sub(r"([*?\[\]{}\\])", r"\\\1", base_dir), *patterns])
    )
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    paths = spark._jvm.java.util.regex.Pattern.compile("\0").split(
        _joined(spark, matches)
    )
    paths_df = _uris_to_df(spark, paths, num_partitions).where(F.col("path") != "")
    return paths_df.select(F.substring_index("path", "/", -len(patterns)).alias("path"))


def _joined(spark: SparkSession, java_array: Any) -> Any:
    """Concatenate a Java array into a JVM-side ``StringBuilder``, with a NUL after each element."""
    java_builder = spark._jvm.java.lang.StringBuilder()
    scala_builder = spark._jvm.scala.collection.mutable.StringBuilder(java_builder)
    spark._jvm.scala.Predef.genericWrapArray(java_array).addString(
        scala_builder, "", "\0", "\0"
    )
    return java_builder


def list_input_files(df: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame with the ``path`` of each input file, including zero-byte files, and the file count."""
    uris = df._jdf.inputFiles()
    return _uris_to_df(df.sparkSession, uris), len(uris)


def is_read_from_parquet(df: DataFrame) -> bool:
    """Return whether the DataFrame's only source is a single Parquet table."""
    uris = df._jdf.inputFiles()
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sources.size() == 1 and len(uris) > 0 and uris[0].endswith(".parquet")


def is_read_from_path(df: DataFrame, path: str) -> bool:
    """Return whether any of the DataFrame's input files is located under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    dir_uri = fs.makeQualified(hadoop_path).toUri().toString().replace(":///", ":/", 1)
    files_df, num_files = list_input_files(df)
    return (
        num_files > 0
        and not files_df.where(
            F.concat("path", F.lit("/")).startswith(f"{dir_uri}/")
        ).isEmpty()
    )


def find_unexpected_entry(
    spark: SparkSession, path: str, prefixes: Sequence[str]
) -> str | None:
    """Return the name of a directory entry matching none of the prefixes, if any. The listing stays in the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    listing = _joined(
        spark,
        spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path)),
    )
    prefix_pattern = "|".join(map(re.escape, prefixes))
    matcher = spark._jvm.java.util.regex.Pattern.compile(
        rf"/(?!{prefix_pattern})([^/\x00]+)\x00"
    ).matcher(listing)
    return matcher.group(1) if matcher.find() else None


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, destination_path = _resolve_hadoop_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise OSError(f"cannot move {source} to {destination}")


@contextmanager
def temporary(
    spark: SparkSession, parent: str, label: str = "temporary"
) -> Iterator[str]:
    """Create a temporary directory under ``parent``, and delete only that directory on exit."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def write_json_atomic(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Create a small JSON file atomically."""
    write_bytes(spark, path, json.dumps(record).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    parent, _, name = path.rpartition("/")
    temp_path = f"{parent}/_{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
