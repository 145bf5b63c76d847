from pyspark.sql import functions as F

from meterworks.executors import map_batches
from meterworks.llm.frames import BATCH_BYTES, materialize_and_release_shuffles


def test_limits_arrow_batch_size_and_preserves_session_config(spark):
    def measure_batches(batches):
        return (
            {"n_bytes": [batch.nbytes], "n_rows": [len(batch)]} for batch in batches
        )

    original_conf = spark.conf.getAll
    texts_df = spark.range(3_000, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 10_000, "x")
    )
    batch_sizes_df = materialize_and_release_shuffles(
        map_batches(texts_df, measure_batches, "n_bytes bigint, n_rows bigint")
    ).frame
    max_bytes, total_rows = batch_sizes_df.agg(
        F.max("n_bytes"), F.sum("n_rows")
    ).first()
    assert max_bytes < 1.1 * BATCH_BYTES and total_rows == 3_000
    assert spark.conf.getAll == original_conf
