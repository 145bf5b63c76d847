"""Model trips as a star schema: a time dimension, a payment dimension and a fact table.

Surrogate keys start at 1 and follow the order in which members first appear in the source. The trips
are never shuffled for this: one aggregation finds the members of both dimensions, and lookup joins add
the keys to the trips.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.times import is_weekend
from meterworks.operators.lookup import is_small, join_lookup
from meterworks.operators.running import with_row_number
from meterworks.schema import (
    DISTANCE,
    FARE,
    MEASURES,
    PASSENGERS,
    PAYMENT,
    PICKUP,
    ROW_ID,
    column_types,
    empty_table,
    require_columns,
)
from meterworks.scratch import SizedFrame, stash


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table definition: table name, surrogate key, source column and attribute types."""

    table: str
    key: str
    source: str
    attribute_types: Mapping[str, str]
    max_members: int | None = None

    @property
    def attributes(self) -> list[str]:
        return list(self.attribute_types)

    def empty(self, spark: SparkSession) -> DataFrame:
        return empty_table(spark, {**self.attribute_types, self.key: "bigint"})


# "day" is the day of the month; month and year are not part of the grain. A null pickup time gets its own member.
DIM_TIME = Dimension(
    "dim_time",
    "time_id",
    PICKUP,
    {"hour": "int", "day": "int", "is_weekend": "boolean"},
    max_members=24 * 31 * 2 + 1,
)
DIM_PAYMENT = Dimension("dim_payment", "payment_id", PAYMENT, {PAYMENT: "bigint"})
DIMENSIONS = (DIM_TIME, DIM_PAYMENT)
ATTRIBUTES = (*DIM_TIME.attributes, *DIM_PAYMENT.attributes)

FACT_TABLE = "fact_trips"
FACT_MEASURES = (*MEASURES, PASSENGERS)
FACT_COLUMNS = (DIM_TIME.key, DIM_PAYMENT.key, *FACT_MEASURES)
PARTIAL_STAR_MEASURES = (FARE, DISTANCE, PASSENGERS)


@dataclass(frozen=True)
class StarSchema:
    dim_time: DataFrame
    dim_payment: DataFrame
    fact_trips: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables in publishing order, with dimensions before facts to preserve referential integrity."""
        return {
            DIM_TIME.table: self.dim_time,
            DIM_PAYMENT.table: self.dim_payment,
            FACT_TABLE: self.fact_trips,
        }

    def members(self, dimension: Dimension) -> DataFrame:
        return self.tables()[dimension.table]

    def resolve(self, facts_df: DataFrame | None = None) -> DataFrame:
        """Join dimension attributes onto the fact table, or onto an aggregate of it that has both keys."""
        joined_df = self.fact_trips if facts_df is None else facts_df
        for dimension in DIMENSIONS:
            members_df = self.members(dimension)
            lookup = SizedFrame(members_df, dimension.max_members or members_df.count())
            # Fact rows can be exact duplicates, so salt by partition ID rather than by a column.
            joined_df = join_lookup(
                joined_df, lookup, [dimension.key], spread_by=F.spark_partition_id()
            )
        return joined_df


def with_time_attributes(trips_df: DataFrame) -> DataFrame:
    pickup = F.col(PICKUP)
    return trips_df.withColumns(
        {
            "hour": F.hour(pickup),
            "day": F.dayofmonth(pickup),
            "is_weekend": is_weekend(pickup),
        }
    )


def get_first_occurrences(
    trips_df: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    order: Sequence[str] = (ROW_ID,),
) -> SizedFrame:
    """Return each distinct attribute combination with its ``first_seen`` position and ``trips`` count."""
    attributes = [name for dimension in dimensions for name in dimension.attributes]
    if DIM_TIME in dimensions:
        trips_df = with_time_attributes(trips_df)
    # min() is a hash aggregate on a number but a sort aggregate on a struct, so aggregate the number first.
    *leading_cols, last_col = order
    occurrences_df = trips_df.groupBy(*attributes, *leading_cols).agg(
        F.min(last_col).alias("first_seen"), F.count("*").alias("trips")
    )
    if leading_cols:
        occurrences_df = occurrences_df.groupBy(attributes).agg(
            F.min(F.struct(*leading_cols, "first_seen")).alias("first_seen"),
            F.sum("trips").alias("trips"),
        )
    return stash(occurrences_df)


def assign_surrogate_keys(
    occurrences: SizedFrame, dimension: Dimension, existing: SizedFrame | None = None
) -> SizedFrame:
    """Return a dimension's members with their surrogate keys and ``trips`` counts.

    Given the ``existing`` members of a stored dimension, return only new members and continue the key sequence.
    """
    occurrences_df = (
        occurrences.frame.coalesce(1) if is_small(occurrences) else occurrences.frame
    )
    members_df = occurrences_df.groupBy(dimension.attributes).agg(
        F.min("first_seen").alias("first_seen"), F.sum("trips").alias("trips")
    )
    existing_count = 0 if existing is None else existing.rows
    if existing_count:
        members_df = join_lookup(
            members_df, existing, dimension.attributes, "left_anti", "first_seen"
        )
    max_rows = min(occurrences.rows, dimension.max_members or occurrences.rows)
    keyed_df = with_row_number(
        SizedFrame(members_df, max_rows), ["first_seen"], dimension.key
    )
    surrogate_key = (F.col(dimension.key) + existing_count).alias(dimension.key)
    return SizedFrame(
        keyed_df.select(*dimension.attributes, surrogate_key, "trips"), max_rows
    )


def build_dimension(
    trips_df: DataFrame, dimension: Dimension, order: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Build a single dimension table. Null attribute values are treated as regular members."""
    require_columns(trips_df, [dimension.source, *order])
    return assign_surrogate_keys(
        get_first_occurrences(trips_df, [dimension], order), dimension
    ).frame.drop("trips")


def with_dimension_keys(
    trips_df: DataFrame,
    members: Mapping[Dimension, SizedFrame],
    spread_by: str = ROW_ID,
) -> DataFrame:
    """Add a foreign key column for each of the given dimensions."""
    keyed_df = with_time_attributes(trips_df) if DIM_TIME in members else trips_df
    for dimension, (members_df, row_count) in members.items():
        lookup = SizedFrame(
            members_df.select(*dimension.attributes, dimension.key), row_count
        )
        keyed_df = join_lookup(
            keyed_df, lookup, dimension.attributes, "left", spread_by
        )
    return keyed_df


def build_star(
    trips_df: DataFrame, order: Sequence[str] = (ROW_ID,), traced: bool = False
) -> StarSchema:
    """Build a star schema from transformed trips. If ``traced``, facts keep the source ``order`` columns."""
    require_columns(trips_df, [PICKUP, PAYMENT, *FACT_MEASURES, *order])
    return _assemble_star(
        trips_df, DIMENSIONS, [*FACT_MEASURES, *(order if traced else ())], order
    )


def build_partial_star(
    records_df: DataFrame, order: Sequence[str] = (ROW_ID,)
) -> StarSchema:
    """Build a star schema from records that may be missing columns.

    A dimension whose source column is missing is empty. The fact table omits that dimension's key and
    any missing measures.
    """
    dtypes = column_types(records_df)
    dimensions = [dimension for dimension in DIMENSIONS if dimension.source in dtypes]
    return _assemble_star(
        records_df,
        dimensions,
        [name for name in PARTIAL_STAR_MEASURES if name in dtypes],
        order,
    )


def _assemble_star(
    trips_df: DataFrame,
    dimensions: Sequence[Dimension],
    measures: Sequence[str],
    order: Sequence[str],
) -> StarSchema:
    members = {}
    if dimensions:
        occurrences = get_first_occurrences(trips_df, dimensions, order)
        members = {
            dimension: assign_surrogate_keys(occurrences, dimension)
            for dimension in dimensions
        }
    facts_df = with_dimension_keys(trips_df, members, order[-1]).select(
        *(dimension.key for dimension in members), *measures
    )
    dim_time_df, dim_payment_df = (
        (
            members[dimension].frame.drop("trips")
            if dimension in members
            else dimension.empty(trips_df.sparkSession)
        )
        for dimension in DIMENSIONS
    )
    return StarSchema(dim_time_df, dim_payment_df, facts_df)
