"""Many-to-one joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from meterworks.schema import ROW_ID
from meterworks.scratch import SizedFrame

SMALL_TABLE_CONF_KEY = "spark.meterworks.smallTableBytes"
_DEFAULT_SMALL_TABLE_BYTES = 64 << 20

ROWS_PER_TASK_CONF_KEY = "spark.meterworks.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

# Size estimates assume no free text: strings and arrays in lookup tables are paths, labels and column positions.
_FIXED_FIELD_BYTES = 8
_VARIABLE_FIELD_BYTES = 160

_MAX_SALTS = 8_192
_BUCKETS_PER_SALT = 8


def is_small(table: SizedFrame) -> bool:
    """Return whether a table can be broadcast or processed by one task, based on row count and estimated row size."""
    field_sizes = (
        (
            _VARIABLE_FIELD_BYTES
            if isinstance(field.dataType, (StringType, ArrayType, StructType))
            else _FIXED_FIELD_BYTES
        )
        for field in table.frame.schema
    )
    max_bytes = table.frame.sparkSession.conf.get(
        SMALL_TABLE_CONF_KEY, str(_DEFAULT_SMALL_TABLE_BYTES)
    )
    return table.rows * (_FIXED_FIELD_BYTES + sum(field_sizes)) <= int(max_bytes)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(table: SizedFrame) -> int:
    """Estimate the number of partitions needed for each task to sort or aggregate in memory."""
    rows_per_task = int(
        table.frame.sparkSession.conf.get(
            ROWS_PER_TASK_CONF_KEY, str(_DEFAULT_ROWS_PER_TASK)
        )
    )
    return -(-table.rows // rows_per_task)


def repartition_by_size(table: SizedFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition on ``keys`` for a window, join or aggregation, scaling the partition count with the row count.

    Spark's own partition count never exceeds the session's shuffle partitions and is based on compressed size,
    which greatly underestimates the memory use of narrow rows. A table that fits one task is returned unchanged.
    """
    num_partitions = estimate_num_partitions(table)
    parallelism = table.frame.sparkSession.sparkContext.defaultParallelism
    return (
        table.frame.repartition(max(num_partitions, parallelism), *keys)
        if num_partitions > 1
        else table.frame
    )


def join_lookup(
    df: DataFrame,
    lookup: SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str | Column = ROW_ID,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    A small lookup table is broadcast to avoid shuffling ``df``. A large one uses a salted shuffle join,
    which distributes the rows of each hot key across tasks by hashing ``spread_by``, a column that
    distinguishes them. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = list(on)
    lookup_df = lookup.frame
    can_broadcast = is_small(lookup)
    if not can_broadcast:
        df, lookup_df = _salt_join_keys(df, lookup_df, keys, spread_by)
        keys.append("_salt")
    lookup_df = lookup_df.withColumnsRenamed({key: f"_lookup_{key}" for key in keys})
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_lookup_{key}")) for key in keys]
    joined = df.join(
        F.broadcast(lookup_df) if can_broadcast else lookup_df, join_conditions, how
    )
    return joined.drop("_salt", *(f"_lookup_{key}" for key in keys))


def join_unique(
    df: DataFrame, lookup: SizedFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on unique, non-null keys, which need no skew detection or salting."""
    return df.join(
        F.broadcast(lookup.frame) if is_small(lookup) else lookup.frame, list(on), how
    )


def _salt_join_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str | Column
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of ``df`` one of its key's salts, and replicate each lookup row once per salt.

    Keys are counted in hash buckets, and a bucket gets salts in proportion to its row count. Most need
    only one, so the lookup table grows by about an eighth even if all rows share one key.
    """
    num_salts = min(2 * get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
    num_buckets = _BUCKETS_PER_SALT * num_salts
    # Cast the keys so that both sides hash them identically, even if one side uses a narrower type.
    typed_keys = [
        F.col(field.name).cast(field.dataType) for field in df.select(*keys).schema
    ]
    bucket = F.pmod(F.xxhash64(*typed_keys), F.lit(num_buckets)).cast("int")

    bucket_counts = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = sum(bucket_counts.values()) // num_salts + 1
    salts_per_bucket = (
        str(bucket_counts.get(bucket_id, 0) // rows_per_salt + 1)
        for bucket_id in range(num_buckets)
    )
    key_salt_count = F.get(F.expr(f"array({', '.join(salts_per_bucket)})"), bucket)
    return (
        df.withColumn("_salt", F.pmod(F.hash(spread_by), key_salt_count)),
        lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), key_salt_count - 1))
        ),
    )
