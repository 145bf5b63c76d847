"""Incrementally sync a star schema with a growing list of remote exports.

Each run lands the fetched files, records their outcomes in a manifest, and then loads the facts. The manifest
write is the commit point: a run interrupted before it restarts from the beginning, and a run interrupted after
it resumes from the landed files without downloading them again.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.lookup import join_lookup
from meterworks.operators.trips import valid_trips
from meterworks.plans.increments import IncrementalStar
from meterworks.plans.ingest import LANDED, land_download
from meterworks.quality.repeats import compute_content_digests
from meterworks.rules import (
    DEFAULT_ROW_BOUNDS,
    DEFAULT_RULES,
    RowCountBounds,
    TripRules,
)
from meterworks.schema import CORE, EXPORT_ORDER, FARE, empty_table
from meterworks.scratch import stash
from meterworks.sinks.batches import KeyedTable
from meterworks.sources.exports import ExportFolder
from meterworks.sources.fetching import (
    DEFAULT_POLICY,
    FetchPolicy,
    Transport,
    http_transport,
)
from meterworks.sources.remote import Download

log = logging.getLogger(__name__)

NOT_FETCHED = "not_fetched"
REFUSED = "refused"
REPEAT = "repeat"
LOADED = "loaded"

_MANIFEST_TYPES = {
    "file_id": "bigint",
    "requests": "int",
    "last_run": "int",
    "status": "string",
    "content": "string",
}


class FeedSync:
    """Manages one feed's star schema, file manifest and landed exports, all stored under ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: TripRules = DEFAULT_RULES,
        gate: RowCountBounds = DEFAULT_ROW_BOUNDS,
    ):
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._gate = gate
        self._record = KeyedTable(spark, f"{folder}/record", ["file_id"])
        self.star = IncrementalStar(spark, f"{folder}/star", order=EXPORT_ORDER)

    def run(
        self,
        files_df: DataFrame,
        policy: FetchPolicy = DEFAULT_POLICY,
        transport: Transport = http_transport,
    ) -> dict[str, int]:
        """Fetch and load each pending ``(file_id, url)``, or resume an interrupted run. Return file counts by status."""
        run_id, headers_df = self._record.version(), None
        if not run_id or self.star.has(run_id):
            run_id += 1
            manifest_updates_df, headers_df = self._fetch(
                run_id, files_df, policy, transport
            )
            self._record.add(run_id, manifest_updates_df)

        accepted_files = stash(
            self._record.changes(run_id)
            .where(F.col("status") == LOADED)
            .select("file_id")
        )
        records_df = ExportFolder.open(
            self._spark, self._landing(run_id), headers=headers_df
        ).records()
        self.star.add(
            run_id,
            valid_trips(
                join_lookup(
                    records_df, accepted_files, ["file_id"], "left_semi", "row_no"
                ),
                self._rules,
            ),
        )

        counts = dict.fromkeys((LOADED, REFUSED, REPEAT, NOT_FETCHED), 0)
        counts.update(self._known().groupBy("status").count().collect())
        log.info("files after run %d: %s", run_id, counts)
        return counts

    def files(self) -> DataFrame:
        """Return each requested file's ``requests``, ``last_run``, ``status``, fact row count and fare total."""
        agg_exprs = [F.count("*").alias("trips"), F.sum(FARE).alias("fare_total")]
        fact_totals_df = self.star.read().fact_trips.groupBy("file_id").agg(*agg_exprs)
        return (
            self._known()
            .drop("content")
            .join(fact_totals_df, "file_id", "left")
            .fillna(0)
        )

    def _fetch(
        self,
        run_id: int,
        files_df: DataFrame,
        policy: FetchPolicy,
        transport: Transport,
    ) -> tuple[DataFrame, DataFrame]:
        """Download pending files to the landing folder and return their manifest updates and headers."""
        manifest_df = self._known()
        pending_df = files_df.join(
            manifest_df.where(F.col("status") != NOT_FETCHED), "file_id", "left_anti"
        )
        download = Download(pending_df, policy, transport)
        landing_results_df = land_download(
            download, self._landing(run_id), self._gate, required=CORE
        )

        digests_df = compute_content_digests(
            download.numbered_lines(of_files=F.lit(True)), place="place"
        )
        run_digests_df = stash(digests_df.withColumn("last_run", F.lit(run_id))).frame
        all_digests_df = run_digests_df.unionByName(
            manifest_df.where(F.col("status") == LOADED).select(run_digests_df.columns)
        )
        first_occurrences = stash(
            all_digests_df.groupBy("content").agg(
                F.min(F.struct("last_run", "file_id")).file_id.alias("first")
            )
        )
        duplicate_check_df = join_lookup(
            run_digests_df, first_occurrences, ["content"], spread_by="file_id"
        )

        status = (
            F.when(F.col("raw_row_count").isNull(), NOT_FETCHED)
            .when(F.col("status") != LANDED, REFUSED)
            .when(F.col("first") != F.col("file_id"), REPEAT)
            .otherwise(LOADED)
        )
        total_requests = F.col("attempts") + F.coalesce("requests", F.lit(0))
        manifest_updates_df = (
            landing_results_df.join(duplicate_check_df, "file_id", "left")
            .join(manifest_df.select("file_id", "requests"), "file_id", "left")
            .withColumns(
                {
                    "requests": total_requests,
                    "last_run": F.lit(run_id),
                    "status": status,
                }
            )
            .select(*_MANIFEST_TYPES)
        )
        return manifest_updates_df, download.headers.frame

    def _known(self) -> DataFrame:
        return (
            self._record.read()
            if self._record.version()
            else empty_table(self._spark, _MANIFEST_TYPES)
        )

    def _landing(self, run_id: int) -> str:
        return f"{self._folder}/landing/run-{run_id}"
