"""Parquet tables bucketed by key, so that a join on the key shuffles only the other side.

Spark supports bucketing only through its catalog. Each directory is registered under a temporary table name just
long enough to write it or plan a read. The table is external, so dropping it leaves the files in place.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterworks import folders
from meterworks.operators.lookup import get_shuffle_partitions
from meterworks.sinks.files import MARK_SUCCESS, require_replaceable

_LAYOUT_FILE = "_layout.json"


def replace_bucketed(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Overwrite a bucketed table, writing one bucket per shuffle partition and one file per bucket."""
    spark = df.sparkSession
    num_buckets = get_shuffle_partitions(df.sparkSession)
    require_replaceable(df, path, also=(_LAYOUT_FILE, f".{_LAYOUT_FILE}"))
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
        .option(MARK_SUCCESS, "false")
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=folders.get_absolute_path(spark, path),
        )
    layout = {
        "columns": df.schema.toNullable().toDDL(),
        "keys": list(keys),
        "buckets": num_buckets,
    }
    folders.write_json_atomic(spark, f"{path}/{_LAYOUT_FILE}", layout)
    folders.write_success_marker(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Return the table and its bucket count, which the other side of a join should use as its partition count."""
    layout = folders.read_json(spark, f"{path}/{_LAYOUT_FILE}")
    keys = ", ".join(f"`{key}`" for key in layout["keys"])
    location = (
        folders.get_absolute_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet "
            f"CLUSTERED BY ({keys}) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name), layout["buckets"]


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"meterworks_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
