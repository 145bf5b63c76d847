"""Surrogate key mapping between full loads, for reports that still reference the old keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.star import (
    DIM_PAYMENT,
    DIM_TIME,
    Dimension,
    get_first_occurrences,
    assign_surrogate_keys,
)
from meterworks.scratch import SizedFrame
from meterworks.sources.tables import read_valid_trips


def _labelled_members(
    occurrences: SizedFrame, dimension: Dimension, side: str
) -> DataFrame:
    label_parts = (
        F.coalesce(F.col(name).cast("string"), F.lit("null"))
        for name in dimension.attributes
    )
    return assign_surrogate_keys(occurrences, dimension).frame.select(
        F.lit(dimension.table.removeprefix("dim_")).alias("dimension"),
        F.concat_ws("/", *label_parts).alias("member"),
        F.col(dimension.key).alias(f"{side}_id"),
        F.col("trips").alias(f"{side}_trips"),
    )


def build_key_mapping(old_trips: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Return one row per dimension member in either load, with its old and new keys, fact counts and outcome."""

    def get_members(trips: DataFrame, side: str) -> DataFrame:
        occurrences = get_first_occurrences(trips)
        return _labelled_members(occurrences, DIM_TIME, side).union(
            _labelled_members(occurrences, DIM_PAYMENT, side)
        )

    old_id, new_id = F.col("old_id"), F.col("new_id")
    outcome = (
        F.when(old_id.isNull(), "added")
        .when(new_id.isNull(), "dropped")
        .when(old_id == new_id, "same")
        .otherwise("renumbered")
    )
    joined = get_members(old_trips, "old").join(
        get_members(new_trips, "new"), ["dimension", "member"], "full"
    )
    return joined.fillna(0, ["old_trips", "new_trips"]).select(
        "dimension",
        "member",
        old_id,
        new_id,
        "old_trips",
        "new_trips",
        outcome.alias("outcome"),
    )


def map_keys_between_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each dimension member's old key to its key after a full reload, so consumers can migrate saved keys."""
    return build_key_mapping(
        read_valid_trips(spark, data_dir),
        read_valid_trips(spark, data_dir, "trips_next"),
    )
