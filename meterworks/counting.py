"""Count rows during a write using observed metrics, avoiding an extra pass over the data."""

from collections.abc import Callable
from threading import Thread

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class RowCounter:
    """Counts the rows of ``frame`` during the first action that uses it."""

    def __init__(self, rows: DataFrame):
        self._observation = Observation()
        self.frame = rows.observe(self._observation, F.count("*").alias("rows"))

    def result(
        self, recount: Callable[[], int], patience_seconds: float = 120.0
    ) -> int:
        """Return the row count after the action has run.

        Spark reports the metric through an event queue that drops events when a large job floods it. To avoid
        blocking forever in that case, this times out after ``patience_seconds`` and falls back to ``recount``.
        """
        metrics = {}
        metrics_thread = Thread(
            target=lambda: metrics.update(self._observation.get), daemon=True
        )
        metrics_thread.start()
        metrics_thread.join(patience_seconds)
        return metrics["rows"] if metrics else recount()
