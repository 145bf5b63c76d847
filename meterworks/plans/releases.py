"""Atomic publishing of the three star schema tables.

Each full load reassigns surrogate keys, so joining new dimensions to old facts silently gives wrong
results. Each load therefore writes a separate *release*, and a one-line commit record switches
readers to it once all three tables are complete.
"""

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks import folders
from meterworks.errors import IntegrityError, MissingInputError
from meterworks.operators.star import (
    DIM_PAYMENT,
    DIMENSIONS,
    FACT_TABLE,
    StarSchema,
    build_star,
)
from meterworks.plans.load import publish_star, read_star
from meterworks.schema import FARE, PAYMENT
from meterworks.scratch import new_scratch_path
from meterworks.sinks.files import TableFolder
from meterworks.sources.tables import read_valid_trips


@dataclass(frozen=True)
class StarReleases:
    """Versioned releases of a star schema. Old releases are retained so in-flight reads can finish."""

    spark: SparkSession
    path: str

    def publish(self, star: StarSchema) -> dict[str, int]:
        release = self.begin()
        counts = publish_star(star, release)
        self.commit(release)
        return counts

    def begin(self) -> TableFolder:
        """Start an empty release, invisible to readers and isolated from the partial output of interrupted loads."""
        return TableFolder(self.spark, f"{self.path}/releases/{uuid.uuid4().hex}")

    def commit(self, release: TableFolder) -> None:
        for table in (*(dimension.table for dimension in DIMENSIONS), FACT_TABLE):
            if not folders.is_complete(self.spark, f"{release.path}/{table}"):
                raise IntegrityError(
                    f"the release at {release.path} has no complete {table}"
                )
        commit_path = f"{self.path}/commits/{self._last_commit() + 1}.json"
        folders.write_json_atomic(
            self.spark, commit_path, {"release": release.path.rpartition("/")[2]}
        )

    def current(self) -> StarSchema:
        """Read the star schema as of the latest commit."""
        last_commit = self._last_commit()
        if not last_commit:
            raise MissingInputError(f"no star has been committed at {self.path}")
        release_id = folders.read_json(
            self.spark, f"{self.path}/commits/{last_commit}.json"
        )["release"]
        return read_star(TableFolder(self.spark, f"{self.path}/releases/{release_id}"))

    def _last_commit(self) -> int:
        names = folders.list_names(self.spark, f"{self.path}/commits")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )


def payment_totals(star: StarSchema) -> DataFrame:
    """Aggregate totals per payment member, using all three tables so that inconsistencies between them show up."""
    return (
        star.resolve()
        .groupBy(DIM_PAYMENT.key, PAYMENT)
        .agg(
            F.count("*").alias("trips"),
            F.count_if("is_weekend").alias("weekend_trips"),
            F.sum(FARE).alias("fare_total"),
        )
    )


def publish_star_atomically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a reload interrupted after writing its dimensions, and report what readers see at each step."""
    releases = StarReleases(spark, new_scratch_path(spark, "releases"))
    releases.publish(build_star(read_valid_trips(spark, data_dir)))
    snapshots = {"first": releases.current()}

    new_star = build_star(read_valid_trips(spark, data_dir, "trips_next"))
    uncommitted = releases.begin()
    for dimension in DIMENSIONS:
        uncommitted.replace(dimension.table, new_star.members(dimension))
    snapshots["after_stop"] = releases.current()

    releases.publish(new_star)
    snapshots["after_retry"] = releases.current()
    totals = [
        payment_totals(star).select(F.lit(label).alias("moment"), "*")
        for label, star in snapshots.items()
    ]
    return reduce(DataFrame.union, totals)
