"""Test helper for reading stage execution metrics from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage executed inside the block."""
    scala_context = spark.sparkContext._jsc.sc()
    stages = []

    def iter_stages_newest_first():
        scala_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iterator = (
            scala_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield stages
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        if stage.numCompleteTasks():
            stages.append(stage)
