"""Test duplicate and reversal detection with broadcast joins disabled."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from meterworks.plans.settlement import settle_records
from tests.builders import record, records, collect_sorted_rows
from tests.work_done import stages_run


def test_settlement_shuffles_each_record_once_despite_key_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.meterworks.smallTableBytes", "0")
    session.conf.set("spark.meterworks.rowsPerTask", "500")
    cases = [
        (record(passenger_count=3), "booked_back"),
        (record(payment_type=None), "booked_back"),
        (record(passenger_count=None), None),
        (record(fare_amount=-12.0), "reversal"),
        (record(fare_amount=-12.0), "repeated"),
        (record(fare_amount=-12.0, payment_type=4), "reversal"),
        (record(fare_amount=-7.0), "reversal"),
        *[(record(payment_type=None), "repeated")] * 1_000,
        *(
            (record(datetime(2018, 2, 1) + timedelta(minutes=minute)), None)
            for minute in range(1_000)
        ),
    ]
    rows, expected_reasons = zip(*cases)
    input_df = records(session, *rows).withColumns(
        {"delivery": F.lit(1), "is_void": F.lit(False)}
    )
    with stages_run(session) as stages:
        actual = collect_sorted_rows(settle_records(input_df), "row_id", "reason")
    assert actual == list(enumerate(expected_reasons, start=1))
    assert (
        len(rows)
        <= sum(stage.shuffleWriteRecords() for stage in stages)
        < 2 * len(rows)
    )
