"""Reprocessing of quarantined records with relaxed validation rules."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.star import ATTRIBUTES, FACT_MEASURES
from meterworks.operators.trips import valid_trips, with_rejection_reasons
from meterworks.plans.increments import IncrementalStar
from meterworks.rules import DEFAULT_RULES, TripRules
from meterworks.schema import ROW_ID
from meterworks.scratch import new_scratch_path
from meterworks.sinks.batches import KeyedTable
from meterworks.sources.tables import read_table

log = logging.getLogger(__name__)

RELAXED_RULES = TripRules(
    max_fare=1000.0, max_distance=200.0, min_minutes=0.5, max_speed=100.0
)


@dataclass(frozen=True)
class ReplayCounts:
    replayed: int
    still_quarantined: int


class StarWithQuarantine:
    """A delivery split into facts and quarantined records. Facts from replay ``n`` are stored as delivery ``n``."""

    def __init__(self, spark: SparkSession, path: str):
        self.star = IncrementalStar(spark, f"{path}/star")
        self.quarantine = KeyedTable(spark, f"{path}/quarantine", [ROW_ID])

    def load(self, records: DataFrame, rules: TripRules = DEFAULT_RULES) -> None:
        """Publish valid trips and quarantine all other records unchanged, with their rejection ``reasons``."""
        self.star.add(0, valid_trips(records, rules))
        self.quarantine.create(
            with_rejection_reasons(records, rules).where(F.col("reasons") != "")
        )

    def replay(self, rules: TripRules = RELAXED_RULES) -> ReplayCounts:
        """Move the quarantined records that pass ``rules`` into the star schema.

        The stored facts determine which records leave quarantine. A replay interrupted between the two
        writes is therefore completed by the next call, even with different rules.
        """
        version = self.quarantine.version() + 1
        quarantined = self.quarantine.read()
        self.star.add(version, valid_trips(quarantined, rules))
        loaded = self.star.read().fact_trips.where(F.col("delivery") == version)
        replayed_count = self.quarantine.add(
            version, quarantined.limit(0), removed=loaded
        )
        counts = ReplayCounts(replayed_count, self.quarantine.read().count())
        log.info("replay %d: %s", version, counts)
        return counts


def replay_quarantined_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quarantined trips that pass the relaxed rules into the star schema, preserving existing surrogate keys."""
    tables = StarWithQuarantine(spark, new_scratch_path(spark, "quarantined-star"))
    tables.load(read_table(spark, data_dir, "trips_raw"))
    tables.replay()
    tables.replay()
    replayed = (F.col("delivery") > 0).alias("replayed")
    return (
        tables.star.read()
        .resolve()
        .select(ROW_ID, replayed, "time_id", "payment_id", *ATTRIBUTES, *FACT_MEASURES)
    )
