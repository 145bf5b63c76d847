"""A mergeable quantile sketch stored as DataFrame rows of counts in logarithmic buckets.

Implements DDSketch (Masson, Rim and Lee, 2019). Merging sums the counts, so estimates are independent of
partitioning and task retries, and are within 1% of the true value. Values from 0 to 2^31 need at most
1,540 buckets, regardless of row count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values up to approximately this threshold are treated as 0.
_ZERO_THRESHOLD = 1e-4
_ZERO_BUCKET = math.ceil(math.log(_ZERO_THRESHOLD, _GAMMA))


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch per key as ``(*keys, bucket, n)`` rows. ``value`` must be non-null and non-negative."""
    bucket = F.ceil(F.log(_GAMMA, F.greatest(value, F.lit(_ZERO_THRESHOLD))))
    return df.groupBy(*keys, bucket.alias("bucket")).agg(F.count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, to roll up finer-grained groups or combine separate loads."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's value count ``n`` and one quantile column per entry in ``probabilities``."""
    cumulative_window = Window.partitionBy(*keys).orderBy("bucket")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_value = F.when(
        F.col("bucket") > _ZERO_BUCKET, F.pow(_GAMMA, "bucket") * 2 / (_GAMMA + 1)
    ).otherwise(0.0)
    ranked = sketches.withColumn(
        "rank", F.sum("n").over(cumulative_window) / F.sum("n").over(full_window)
    )
    quantile_cols = (
        F.min(F.when(F.col("rank") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    )
    return ranked.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
