"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.lookup import join_lookup
from meterworks.scratch import SizedFrame, stash
from meterworks.session import using_settings

BATCH_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_NARROW_ROWS_PER_FILE = 50_000


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary").alias(name)


def text_key() -> Column:
    """Return a hash of the text to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to about ``BATCH_BYTES``.

    Spark's defaults allow a batch of documents to reach 64 MB, and each task holds several copies of a batch.
    """
    return using_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def materialize_and_release_shuffles(
    df: DataFrame, rows_at_most: int | None = None, **options: str
) -> SizedFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up the shuffle files it no longer needs.

    For a narrow table with a known maximum row count, pass ``rows_at_most`` to avoid writing many small files.
    """
    if rows_at_most is not None:
        df = df.coalesce(rows_at_most // _NARROW_ROWS_PER_FILE + 1)
    with using_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF), limit_arrow_batch_size(
        df.sparkSession
    ):
        return stash(df, **options)


def filter_by_keys(
    docs: DataFrame, keys: Mapping[str, Column], key_table: SizedFrame, how: str
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows whose keys appear in ``key_table``.

    Input columns are wrapped in a struct so their names cannot collide with the join keys.
    """
    keyed = docs.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )
    lookup = SizedFrame(key_table.frame.select(*keys), key_table.rows)
    return join_lookup(
        keyed, lookup, list(keys), how, spread_by=F.col("row.text")
    ).select("row.*")
