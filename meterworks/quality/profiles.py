"""Column profiling and distribution drift between deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.numbers import finite_or_null
from meterworks.operators.running import group_sum, with_window_columns, running_sum
from meterworks.schema import MEASURES, ROW_ID, column
from meterworks.scratch import stash
from meterworks.sources.tables import read_table, read_valid_trips

_SLOT_TYPES = {"whole": "bigint", "real": "double", "text": "string"}
_SLOTS_BY_TYPE = {
    **dict.fromkeys(("tinyint", "smallint", "int", "bigint"), "whole"),
    **dict.fromkeys(("float", "double"), "real"),
}


def _create_names_df(
    spark: SparkSession, names: Sequence[str], alias: str
) -> DataFrame:
    return spark.range(1).select(F.explode(F.lit(list(names))).alias(alias))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, non-finite and exact distinct counts, min, max and top value frequency.

    Min and max of strings refer to their length. All columns share one scan and one shuffle of distinct values.
    """

    def to_struct(index: int, name: str, dtype: str) -> Column:
        slot_values = {_SLOTS_BY_TYPE.get(dtype, "text"): column(name)}
        slots = (
            slot_values.get(slot, F.lit(None)).cast(slot_type).alias(slot)
            for slot, slot_type in _SLOT_TYPES.items()
        )
        return F.struct(F.lit(index).alias("place"), *slots)

    unpivoted = df.select(
        F.inline(
            F.array(
                *(to_struct(index, *field) for index, field in enumerate(df.dtypes))
            )
        )
    )
    frequencies = unpivoted.groupBy(unpivoted.columns).count()
    frequencies = frequencies.withColumn(
        "column_name", F.get(F.lit(df.columns), F.col("place"))
    )
    row_count = F.col("count")
    value = F.coalesce(
        F.col("whole").cast("double"),
        finite_or_null(F.col("real")),
        F.length("text").cast("double"),
    )
    is_null = F.col("whole").isNull() & F.col("real").isNull() & F.col("text").isNull()

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.when(condition, row_count), F.lit(0))

    column_names_df = _create_names_df(df.sparkSession, df.columns, "column_name")
    return (
        frequencies.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count_where(F.lit(True))).alias("row_count"),
            F.sum(count_where(is_null)).alias("null_rows"),
            F.sum(count_where(~is_null & value.isNull())).alias("non_finite_rows"),
            F.count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max(count_where(value.isNotNull())).alias("top_rows"),
        )
    )


def measure_drift(
    old: DataFrame, new: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute both deliveries' counts and means, and the exact Kolmogorov-Smirnov distance, for each measure."""
    combined = old.select(*measures, F.lit(True).alias("is_old")).union(
        new.select(*measures, F.lit(False))
    )
    histogram = stash(
        combined.select(
            "is_old", F.posexplode(F.array(*measures)).alias("place", "value")
        )
        .groupBy("place", "value")
        .agg(
            F.count_if("is_old").alias("old"), F.count_if(~F.col("is_old")).alias("new")
        )
    )
    window_cols = {}
    for side in ("old", "new"):
        window_cols |= {
            f"{side}_reached": running_sum(F.col(side)),
            f"{side}_size": group_sum(F.col(side)),
        }
    cumulative = with_window_columns(histogram, ["place"], ["value"], window_cols)

    def empirical_cdf(side: str) -> Column:
        return F.try_divide(f"{side}_reached", f"{side}_size")

    def mean(side: str) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(
            f"{side}_mean"
        )

    return (
        cumulative.withColumn("measure", F.get(F.lit(list(measures)), F.col("place")))
        .unionByName(
            _create_names_df(old.sparkSession, measures, "measure"),
            allowMissingColumns=True,
        )
        .groupBy("measure")
        .agg(
            F.coalesce(F.sum("old"), F.lit(0)).alias("old_trips"),
            F.coalesce(F.sum("new"), F.lit(0)).alias("new_trips"),
            mean("old"),
            mean("new"),
            F.max(F.abs(empirical_cdf("old") - empirical_cdf("new"))).alias("max_gap"),
        )
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column, to explore a delivery that has no validation rules yet."""
    return profile_columns(read_table(spark, data_dir, "trips_raw").drop(ROW_ID))


def measure_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift since the last delivery, e.g. from new prices or faulty meters."""
    return measure_drift(
        read_valid_trips(spark, data_dir),
        read_valid_trips(spark, data_dir, "trips_next"),
    )
