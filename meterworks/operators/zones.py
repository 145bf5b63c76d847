"""Enrich zone IDs with names, districts and service areas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.rules import DEFAULT_RULES, TripRules

UNKNOWN_DISTRICT = "unknown"


def with_zone_details(
    df: DataFrame,
    zones_df: DataFrame,
    zone_col: str,
    col_mapping: Mapping[str, str],
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Add zone lookup columns, given as ``{output name: lookup name}``. Unmatched zones get nulls."""
    # Zone IDs are unique and range-limited by the rules, which bounds the broadcast size.
    lookup_df = zones_df.where(rules.zone_ok("location_id")).select(
        F.col("location_id").alias("_listed_zone"),
        *(F.col(old).alias(new) for new, old in col_mapping.items())
    )
    return df.join(
        F.broadcast(lookup_df), F.col(zone_col) == F.col("_listed_zone"), "left"
    ).drop("_listed_zone")


def with_district(
    df: DataFrame,
    zones_df: DataFrame,
    zone_col: str,
    output_col: str,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Add each zone's district, defaulting to ``UNKNOWN_DISTRICT`` for unmatched zones and null districts."""
    return with_zone_details(
        df, zones_df, zone_col, {output_col: "district"}, rules
    ).fillna({output_col: UNKNOWN_DISTRICT})
