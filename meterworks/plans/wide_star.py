"""An extended star schema with date and zone dimensions. The basic schema collapses dates and drops zones.

It uses natural keys (``yyyymmdd`` and the zone number), which do not depend on row order and can be
derived for the facts without a join.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.errors import IntegrityError
from meterworks.functions.times import is_weekend
from meterworks.operators.lookup import join_lookup
from meterworks.operators.star import FACT_MEASURES, FACT_TABLE
from meterworks.operators.zones import with_zone_details
from meterworks.plans.load import Target
from meterworks.rules import DEFAULT_RULES, TripRules
from meterworks.schema import DESTINATION, FARE, ORIGIN, PAYMENT, PICKUP, ROUTE, ROW_ID
from meterworks.scratch import SizedFrame, new_scratch_path, stash
from meterworks.sinks.files import TableFolder
from meterworks.sources.tables import read_table, read_valid_trips

log = logging.getLogger(__name__)


def _date_id(timestamp: Column) -> Column:
    return (
        F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    ).alias("date_id")


def _get_referenced_keys(facts: DataFrame) -> DataFrame:
    """Return one row per distinct ``date_id`` and one per distinct ``location_id``, scanning the facts once."""
    keys = ("date_id", *ROUTE)
    key_counts = facts.groupingSets([[key] for key in keys], *keys).agg(F.count("*"))
    return key_counts.select(
        "date_id", F.coalesce(*ROUTE).alias("location_id")
    ).distinct()


def publish_wide_star(
    trips: DataFrame, zones: DataFrame, target: Target, rules: TripRules = DEFAULT_RULES
) -> None:
    """Overwrite ``dim_date``, ``dim_zone`` and the fact table in that order, then check referential integrity."""
    facts = trips.select(
        ROW_ID, _date_id(F.col(PICKUP)), "pickup_hour", *ROUTE, PAYMENT, *FACT_MEASURES
    )
    keys = stash(_get_referenced_keys(facts)).frame

    date_id = F.col("date_id")
    date = F.make_date(
        (date_id / 10_000).cast("int"), (date_id / 100).cast("int") % 100, date_id % 100
    )
    dim_date = keys.where(date_id.isNotNull()).select(
        date_id,
        date.alias("pickup_date"),
        F.weekday(date).alias("day_of_week"),
        is_weekend(date).alias("is_weekend"),
    )
    zone_columns = {"zone_name": "zone_name", "district": "district"}
    dim_zone = with_zone_details(
        keys.select("location_id").dropna(), zones, "location_id", zone_columns, rules
    )

    for name, table in {
        "dim_date": dim_date,
        "dim_zone": dim_zone,
        FACT_TABLE: facts,
    }.items():
        log.info("published %d rows as %s", target.replace(name, table), name)
    check_wide_star(target)


def check_wide_star(target: Target) -> None:
    """Raise unless every foreign key in the fact table matches exactly one dimension row."""
    members = target.read("dim_date").select(F.col("date_id").alias("member_date"))
    members = members.unionByName(
        target.read("dim_zone").select(F.col("location_id").alias("member_zone")),
        allowMissingColumns=True,
    )
    join_cond = [
        F.equal_null("date_id", "member_date"),
        F.equal_null("location_id", "member_zone"),
    ]
    unique_keys = members.groupBy(members.columns).count().where(F.col("count") == 1)
    if (
        invalid_key := _get_referenced_keys(target.read(FACT_TABLE))
        .join(unique_keys, join_cond, "left_anti")
        .first()
    ):
        raise IntegrityError(
            f"a key of the facts has no member, or several: {invalid_key.asDict()}"
        )


def load_star_with_dates_and_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema with date and zone dimensions, and return its facts joined to both."""
    target = TableFolder(spark, new_scratch_path(spark, "wide-star"))
    publish_wide_star(
        read_valid_trips(spark, data_dir), read_table(spark, data_dir, "zones"), target
    )
    dim_date = target.read("dim_date")
    dim_zone = target.read("dim_zone")
    facts = join_lookup(
        target.read(FACT_TABLE), SizedFrame(dim_date, dim_date.count()), ["date_id"]
    )
    columns = [ROW_ID, *dim_date.columns, "pickup_hour"]
    for zone_key, prefix in ((ORIGIN, "pickup"), (DESTINATION, "dropoff")):
        zone_columns = {f"{prefix}_zone": "zone_name", f"{prefix}_district": "district"}
        facts = with_zone_details(facts, dim_zone, zone_key, zone_columns)
        columns += [zone_key, *zone_columns]
    return facts.select(*columns, FARE)
