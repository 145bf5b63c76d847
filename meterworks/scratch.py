"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

An intermediate result that is read more than once is written there as Parquet. Unlike a cache it
outlives any executor, and its size is known afterwards, which is what join decisions rest on.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterworks import folders
from meterworks.errors import MeterworksError
from meterworks.sinks.files import write_table

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class SizedFrame(NamedTuple):
    """A DataFrame with its exact row count, or a guaranteed upper bound on it."""

    frame: DataFrame
    rows: int


def scratch_root(spark: SparkSession) -> str:
    """Return the root scratch directory for this application."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise MeterworksError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterworks-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/meterworks-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path."""
    return f"{_scope.get() or scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch files created within the block on exit. Write out or consume results before then."""
    with folders.temporary(spark, scratch_root(spark)) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def stash(
    df: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> SizedFrame:
    """Materialize a DataFrame to scratch storage and read it back. ``options`` are passed to the Parquet writer."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "stash")
    row_count = write_table(df, path, partition_by=partition_by, **options)
    return SizedFrame(spark.read.schema(df.schema).parquet(path), row_count)
