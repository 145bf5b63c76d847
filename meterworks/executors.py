"""Run the library's Python code in Spark tasks without requiring it to be installed on the executors."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterworks import folders
from meterworks.scratch import scratch_root

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]

_PACKAGE_DIR = Path(__file__).parent
_package_recipients = weakref.WeakSet()
_distribution_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield dicts mapping column names to arrays or lists."""
    _distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        # Python workers are reused, and their allocators retain memory freed by earlier tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _distribute_package(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors via the shared scratch directory, once per application."""
    with _distribution_lock:
        if spark.sparkContext in _package_recipients:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
                )
        zip_path = f"{scratch_root(spark)}/{_PACKAGE_DIR.name}.zip"
        if not folders.exists(spark, zip_path):
            folders.write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folders.get_qualified_uri(spark, zip_path))
        _package_recipients.add(spark.sparkContext)
