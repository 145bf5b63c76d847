"""Streaming tests for mid-batch failure recovery and late-arriving trips."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meterworks.plans.corrections import TripStore
from meterworks.plans.increments import IncrementalStar
from meterworks.schema import PAYMENT
from meterworks.sinks.batches import BatchTable, KeyedTable
from meterworks.streaming.loads import (
    apply_corrections,
    clean_records,
    grow_star,
    load_exports,
    pass_on_once,
)
from meterworks.streaming.monitors import (
    DEMAND_KEYS,
    PERIOD_KEYS,
    track_busy_periods,
    track_hourly_demand,
)
from meterworks.streaming.runner import (
    run_available_now,
    replay_records,
    read_export_stream,
    read_record_stream,
)
from tests.builders import export_text, record, records, collect_sorted_rows
from tests.work_done import stages_run


@pytest.fixture
def out(tmp_path):
    return f"{tmp_path}/out"


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Provide a helper that appends records to the source directory and returns a callable to start the job on it."""

    def append_records(job, *rows):
        input_df = records(spark, *rows)
        input_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        return lambda: job(
            read_record_stream(spark, f"{tmp_path}/inbox", input_df.schema), out
        )

    return append_records


def crash_and_resume(start_query, after_writing=True, meanwhile=lambda: None):
    """Fail the next micro-batch at its first write, before the checkpoint commit, then restart the query."""
    original_add = BatchTable.add

    def failing_add(table, batch_id, df):
        if after_writing:
            original_add(table, batch_id, df)
        else:
            df.collect()
        raise OSError("killed for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed for the test"
    ):
        patch.setattr(BatchTable, "add", failing_add)
        run_available_now(start_query())
    meanwhile()
    run_available_now(start_query())


def test_each_record_is_loaded_or_quarantined_exactly_once(spark, deliver, out):
    crash_and_resume(deliver(clean_records, record(), record(seconds=1)))
    assert collect_sorted_rows(BatchTable(spark, f"{out}/trips").read(), "row_id") == [
        (1,)
    ]
    assert collect_sorted_rows(
        BatchTable(spark, f"{out}/quarantine").read(), "row_id", "reasons"
    ) == [(2, "duration")]


def test_replayed_batch_does_not_duplicate_dimension_or_fact_rows(spark, deliver, out):
    run_available_now(deliver(grow_star, record(payment_type=2))())
    crash_and_resume(
        deliver(
            grow_star, record("2018-01-06", payment_type=None), record(payment_type=2)
        )
    )
    star = IncrementalStar(spark, out).read()
    assert collect_sorted_rows(star.dim_time, "time_id", "day") == [(1, 5), (2, 6)]
    assert collect_sorted_rows(star.resolve(), "time_id", "payment_id", PAYMENT) == [
        (1, 1, 2),
        (1, 1, 2),
        (2, 2, None),
    ]


@pytest.mark.parametrize("after_writing", [True, False])
def test_deduplication_emits_each_trip_only_in_its_first_batch(
    spark, deliver, out, after_writing
):
    run_available_now(
        deliver(pass_on_once, record(payment_type=None), record(payment_type=None))()
    )
    reformatted_duplicate = record(
        payment_type=None, tpep_pickup_datetime="1/5/2018 8:00:00 am"
    )
    crash_and_resume(
        deliver(pass_on_once, reformatted_duplicate, record(payment_type=2)),
        after_writing,
    )
    assert collect_sorted_rows(
        BatchTable(spark, f"{out}/trips").read(), "batch", PAYMENT
    ) == [(1, None), (2, 2)]


def test_late_trip_updates_hourly_window_once_despite_future_timestamp(
    spark, deliver, out
):
    run_available_now(deliver(track_hourly_demand, record(), record("2041-06-19"))())
    crash_and_resume(deliver(track_hourly_demand, record("2018-01-05 08:59:59")))
    assert collect_sorted_rows(
        KeyedTable(spark, out, DEMAND_KEYS).read(), "window_start", "trips"
    ) == [
        (datetime(2018, 1, 5, 8), 2),
        (datetime(2041, 6, 19), 1),
    ]


def test_late_trip_merges_two_busy_periods(spark, deliver, out):
    periods = KeyedTable(spark, out, PERIOD_KEYS)
    pickup_times = [
        "2018-01-05 23:45:00",
        "2018-01-06 00:15:00",
        "2018-01-06 00:30:00.000001",
    ]
    run_available_now(deliver(track_busy_periods, *map(record, pickup_times))())
    assert collect_sorted_rows(periods.read(), "trips") == [(1,), (1,), (1,)]
    run_available_now(deliver(track_busy_periods, record("2018-01-06 00:00:00"))())
    assert collect_sorted_rows(periods.read(), "first_pickup", "trips") == [
        (datetime(2018, 1, 5, 23, 45), 3),
        (datetime(2018, 1, 6, 0, 30, 0, 1), 1),
    ]


@pytest.mark.parametrize("after_writing", [True, False])
def test_busy_period_update_is_atomic_and_rewrites_only_affected_periods(
    spark, deliver, out, after_writing
):
    periods = KeyedTable(spark, out, PERIOD_KEYS)
    rows_after_crash = []
    run_available_now(
        deliver(
            track_busy_periods, record(), record("2018-01-06"), record(pulocationid=11)
        )()
    )
    start_query = deliver(
        track_busy_periods, record("2018-01-05 07:45:00"), record("2018-01-07")
    )
    crash_and_resume(
        start_query,
        after_writing,
        meanwhile=lambda: rows_after_crash.extend(
            collect_sorted_rows(periods.read(), "pulocationid", "trips")
        ),
    )
    expected_rows = [(10, 1), (10, 1), (10, 2), (11, 1)]
    assert rows_after_crash == (
        expected_rows if after_writing else [(10, 1), (10, 1), (11, 1)]
    )
    assert collect_sorted_rows(periods.read(), "pulocationid", "trips") == expected_rows
    assert collect_sorted_rows(periods.changes(2), *PERIOD_KEYS) == [
        (10, datetime(2018, 1, 5, 7, 45)),
        (10, datetime(2018, 1, 7)),
    ]


@pytest.mark.parametrize("after_writing", [True, False])
def test_corrections_apply_exactly_once_after_batch_failure(
    spark, tmp_path, out, after_writing
):
    store = TripStore(spark, out)
    store.create(records(spark, record(), record(), record()))
    corrections_df = records(
        spark, record(fare_amount=20.0), record(), record(row_id=9)
    ).withColumns(
        {
            "change_id": F.col("row_id") + 100,
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "change_kind": F.when(F.col("row_id") == 2, "void").otherwise("upsert"),
        }
    )
    corrections_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = read_record_stream(spark, f"{tmp_path}/inbox", corrections_df.schema)
    crash_and_resume(lambda: apply_corrections(stream_df, out), after_writing)
    assert collect_sorted_rows(store.trips(), "row_id", "fare_amount", "change_id") == [
        (1, 20.0, 101),
        (3, 12.0, None),
        (9, 12.0, 109),
    ]


def test_each_export_file_is_loaded_and_logged_exactly_once(spark, tmp_path, out):
    def start_query():
        return load_exports(read_export_stream(spark, str(landing_dir)), out)

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "monday.csv").write_text(export_text(*[record()] * 100))
    crash_and_resume(start_query)
    (landing_dir / "tuesday.csv").write_text(export_text(record()))
    run_available_now(start_query())
    assert BatchTable(spark, f"{out}/trips").read().count() == 100
    assert collect_sorted_rows(
        BatchTable(spark, f"{out}/load_log").read(),
        "batch",
        "status",
        "loaded_trips",
        "fare_total",
    ) == [
        (1, "loaded", 100, 1200.0),
        (2, "too_few_rows", 0, 0.0),
    ]


def test_replayed_table_is_cleaned_without_buffering_in_memory(spark, out):
    raw_df = records(spark, *[record(), record(fare_amount=0.0)] * 15)
    with stages_run(spark) as stages:
        replay_records(
            raw_df, "row_id", lambda stream_df: clean_records(stream_df, out)
        )
    assert {
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    } == {0}
    trips_table = BatchTable(spark, f"{out}/trips")
    assert trips_table.batches() == [1, 2, 3]
    assert collect_sorted_rows(trips_table.read(), "row_id") == [
        (row_id,) for row_id in range(1, 31, 2)
    ]


def test_multi_file_batch_does_not_launch_one_task_per_file(spark, tmp_path, out):
    session = spark.newSession()
    landing_dir = tmp_path / "landing"
    # Restore Spark's default, since single-node sessions raise this threshold.
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "32")
    landing_dir.mkdir()
    for file_id in range(60):
        (landing_dir / f"file_id={file_id}.csv").write_text(
            export_text(*[record()] * 100)
        )
    with stages_run(session) as stages:
        run_available_now(
            load_exports(read_export_stream(session, str(landing_dir)), out)
        )
    assert max(stage.numTasks() for stage in stages) < 20
    load_log_df = BatchTable(session, f"{out}/load_log").read()
    assert collect_sorted_rows(load_log_df, "file_id", "loaded_trips") == [
        (file_id, 100) for file_id in range(60)
    ]
