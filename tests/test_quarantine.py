"""Test that valid and quarantined records are written to separate tables."""

from meterworks.quality.rejections import split_by_validity
from tests.builders import record, records, collect_sorted_rows
from tests.work_done import stages_run


def test_split_by_validity_writes_records_without_buffering_in_memory(spark, tmp_path):
    input_df = records(spark, *[record(), record(fare_amount=0.0)] * 50)
    with stages_run(spark) as stages:
        valid_df, quarantined_df = split_by_validity(input_df, str(tmp_path))
    assert {stage.peakExecutionMemory() for stage in stages} == {0}
    assert collect_sorted_rows(valid_df, "row_id") == [
        (row_id,) for row_id in range(1, 101, 2)
    ]
    assert collect_sorted_rows(quarantined_df, "row_id", "reasons") == [
        (row_id, "fare") for row_id in range(2, 101, 2)
    ]
