"""A staged pipeline that can resume after an interruption.

Each stage writes its tables and then a manifest listing them. The manifest is written last and
atomically, so an interrupted stage has none and is rerun.
"""

import logging
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks import folders
from meterworks.errors import MissingInputError
from meterworks.operators.star import build_star
from meterworks.operators.trips import clean, transform
from meterworks.rules import (
    DEFAULT_ROW_BOUNDS,
    DEFAULT_RULES,
    RowCountBounds,
    TripRules,
)
from meterworks.schema import FARE
from meterworks.scratch import new_scratch_path
from meterworks.sinks.files import replace_table
from meterworks.sources.tables import read_table

log = logging.getLogger(__name__)

STAGES = ("ingest", "clean", "transform", "load")


class StagedRun:
    """A four-stage pipeline run for one delivery, with outputs and manifests stored under ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: TripRules = DEFAULT_RULES,
        gate: RowCountBounds = DEFAULT_ROW_BOUNDS,
        retries: int = 1,
    ):
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._gate = gate
        self._retries = retries

    def run(
        self, records: DataFrame | None = None, stop_after: str | None = None
    ) -> bool:
        """Run the remaining stages and return whether all stages are complete.

        ``records`` is required only until ingestion completes. ``stop_after`` simulates a crash by
        ending the run immediately after the named output is written.
        """
        run_no = len(folders.glob_paths(self._spark, f"{self._folder}/runs/*.json")) + 1
        folders.write_json_atomic(
            self._spark,
            f"{self._folder}/runs/{run_no}.json",
            {"stop_after": stop_after},
        )
        for stage in STAGES:
            if self._record(stage) is not None:
                log.info("stage %s is finished and its output is reused", stage)
                continue
            outputs = self._write_with_retries(stage, records, stop_after)
            if stop_after in outputs:
                return False
            folders.write_json_atomic(
                self._spark,
                self._record_path(stage),
                {"run": run_no, "outputs": outputs},
            )
        return True

    def summary(self) -> DataFrame:
        """Return one row per completed output, with its row count, fare total and the run that wrote it."""
        summaries = []
        for manifest in filter(None, map(self._record, STAGES)):
            for name, path in manifest["outputs"].items():
                table = self._spark.read.parquet(path)
                fare = (
                    F.col(FARE)
                    if name != "raw" and FARE in table.columns
                    else F.lit(None).cast("double")
                )
                summaries.append(
                    table.agg(
                        F.lit(name).alias("output_name"),
                        F.count("*").alias("row_count"),
                        F.sum(fare).alias("fare_total"),
                        F.lit(manifest["run"]).alias("written_by_run"),
                    )
                )
        if not summaries:
            raise MissingInputError(f"no stage has finished in {self._folder}")
        return reduce(DataFrame.union, summaries)

    def _tables(self, stage: str, records: DataFrame | None) -> dict[str, DataFrame]:
        match stage:
            case "ingest" if records is None:
                raise MissingInputError("the ingest stage has no records to store")
            case "ingest":
                return {"raw": records}
            case "clean":
                return {"clean": clean(self._output("ingest", "raw"), self._rules)}
            case "transform":
                return {
                    "transformed": transform(
                        self._output("clean", "clean"), self._rules
                    )
                }
            case _:
                return build_star(self._output("transform", "transformed")).tables()

    def _write(
        self, stage: str, records: DataFrame | None, stop_after: str | None
    ) -> dict[str, str]:
        outputs = {}
        for name, table in self._tables(stage, records).items():
            outputs[name] = f"{self._folder}/outputs/{name}"
            row_count = replace_table(table, outputs[name])
            log.info("stage %s stored %d rows as %s", stage, row_count, name)
            if stage == "ingest":
                self._gate.enforce(row_count)
            if name == stop_after:
                break
        return outputs

    def _write_with_retries(
        self, stage: str, records: DataFrame | None, stop_after: str | None
    ) -> dict[str, str]:
        for _ in range(self._retries):
            try:
                return self._write(stage, records, stop_after)
            except Exception:
                log.warning("stage %s failed and is tried again", stage, exc_info=True)
        return self._write(stage, records, stop_after)

    def _output(self, stage: str, name: str) -> DataFrame:
        path = self._record(stage)["outputs"][name]
        if not folders.is_complete(self._spark, path):
            raise MissingInputError(
                f"the output of stage {stage} is no longer at {path}"
            )
        return self._spark.read.parquet(path)

    def _record(self, stage: str) -> dict[str, Any] | None:
        path = self._record_path(stage)
        return (
            folders.read_json(self._spark, path)
            if folders.exists(self._spark, path)
            else None
        )

    def _record_path(self, stage: str) -> str:
        return f"{self._folder}/finished/{stage}.json"


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash during the load stage, resume, and report which run wrote each output."""
    folder = new_scratch_path(spark, "staged-run")
    StagedRun(spark, folder).run(
        read_table(spark, data_dir, "trips_raw"), stop_after="dim_time"
    )
    resumed = StagedRun(spark, folder)
    resumed.run()
    return resumed.summary()
