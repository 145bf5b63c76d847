"""Helpers for running streaming jobs and replaying stored tables through them.

Each job is a function that returns a configured ``DataStreamWriter`` that checkpoints to the job's own
folder. Start it with any trigger to run continuously, or pass it to :func:`run_available_now` to process
the backlog and stop.

No job sets a watermark. Trips arrive up to a month late and faulty clocks produce timestamps years in the
future, so any watermark would drop valid trips.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from meterworks import folders
from meterworks.scratch import new_scratch_path, scratch_scope
from meterworks.session import using_settings
from meterworks.sinks.batches import BatchTable, KeyedTable
from meterworks.sinks.exports import replace_exports
from meterworks.sinks.files import write_table
from meterworks.sources.exports import LINE_OPTIONS, with_file_metadata

Job = Callable[[DataFrame], DataStreamWriter]

DEFAULT_REPLAY_CHUNKS = 3

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_record_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def read_export_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from the CSV exports in a folder. Each file must appear atomically, e.g. via a rename."""
    return with_file_metadata(spark.readStream.options(**LINE_OPTIONS).text(folder))


def for_each_batch(
    stream_df: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that checkpoints to ``folder`` and calls ``handler`` on micro-batches numbered from 1.

    On restart, an unfinished batch is reprocessed with the same number. Scratch files are cleaned up after
    each batch, so a stream can run indefinitely.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id + 1)

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{folder}/progress"
    )
    return writer.foreachBatch(handle_batch)


def store_updates(
    aggregated_df: DataFrame, folder: str, table: BatchTable | KeyedTable
) -> DataStreamWriter:
    """Return a writer that adds each micro-batch's updated aggregate rows to a table."""

    def write_batch(updates_df: DataFrame, batch_number: int) -> None:
        if table.has(batch_number):
            # A replayed batch that is already stored must still be computed, or its state is not committed.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.add(batch_number, updates_df)

    return for_each_batch(aggregated_df, folder, write_batch, mode="update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    # Cap listing parallelism, or Spark launches a task per file just to get its size, and again on restart.
    spark = writer._spark
    with using_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        writer.trigger(availableNow=True).start().awaitTermination()


def replay_records(
    df: DataFrame, order_col: str, job: Job, num_chunks: int = DEFAULT_REPLAY_CHUNKS
) -> None:
    """Replay a stored table through a job in chunks ordered by a numeric column, stopping after each."""
    folder = new_scratch_path(df.sparkSession, "replay")
    write_table(
        _with_chunk_id(df, order_col, num_chunks),
        f"{folder}/held",
        partition_by=["instalment"],
    )
    _replay_chunks(
        df,
        folder,
        "parquet",
        lambda input_dir: job(
            read_record_stream(df.sparkSession, input_dir, df.schema)
        ),
    )


def replay_exports(
    lines_df: DataFrame, job: Job, num_chunks: int = DEFAULT_REPLAY_CHUNKS
) -> None:
    """Replay archived exports through a job in chunks of complete CSV files, stopping after each."""
    folder = new_scratch_path(lines_df.sparkSession, "replay")
    replace_exports(
        _with_chunk_id(lines_df, "file_id", num_chunks),
        f"{folder}/held",
        ["instalment"],
    )
    _replay_chunks(
        lines_df.select("line_text"),
        folder,
        "text",
        lambda input_dir: job(read_export_stream(lines_df.sparkSession, input_dir)),
    )


def _with_chunk_id(df: DataFrame, order_col: str, num_chunks: int) -> DataFrame:
    bounds = df.approxQuantile(
        order_col, [i / num_chunks for i in range(1, num_chunks)], 0.01
    )
    return df.withColumn(
        "instalment",
        sum(
            ((F.col(order_col) > bound).cast("int") for bound in bounds), start=F.lit(0)
        ),
    )


def _replay_chunks(
    df: DataFrame,
    folder: str,
    file_format: str,
    build_writer: Callable[[str], DataStreamWriter],
) -> None:
    spark = df.sparkSession
    input_dir = f"{folder}/inbox"
    staged_paths = folders.glob_paths(spark, f"{folder}/held/instalment=*")
    if not staged_paths:
        # Stage a chunk even for empty input, so that the job creates its output tables.
        staged_paths = [f"{folder}/held/instalment=0"]
        write_table(df, staged_paths[0], file_format=file_format)
    for chunk_id, path in sorted(
        (int(path.rpartition("=")[2]), path) for path in staged_paths
    ):
        folders.move(spark, path, f"{input_dir}/{chunk_id}")
        run_available_now(build_writer(input_dir))
