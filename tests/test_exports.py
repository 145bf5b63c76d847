"""Tests for reading CSV export directories and running the end-to-end ETL on them. All exports are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from meterworks.errors import MissingInputError, RejectedFilesError
from meterworks.plans.etl import run_etl
from meterworks.plans.ingest import extract_first_rows
from meterworks.rules import RowCountBounds
from meterworks.schema import FARE, PASSENGERS
from meterworks.sinks.exports import replace_exports
from meterworks.sinks.files import TableFolder
from meterworks.sources.exports import ExportFolder
from tests.builders import (
    export_text,
    get_file_mtimes,
    record,
    collect_sorted_rows,
    table,
)


def create_lines_df(spark, *files):
    rows = [
        (file_id, line_no, text)
        for file_id, file in enumerate(files, 1)
        for line_no, text in enumerate(file)
    ]
    return table(
        spark, **dict(zip(("file_id", "line_no", "line_text"), map(list, zip(*rows))))
    )


def test_columns_are_mapped_by_file_header_and_files_numbered_by_path(spark, tmp_path):
    (tmp_path / "b week.csv").write_bytes(
        b'\xef\xbb\xbfFARE_AMOUNT,passenger_count\r\n\r\n"7.5",2\r\n8\r\n'
    )
    (tmp_path / "a.csv").write_text(
        '\n\npassenger_count,note,fare_amount,fare_amount\n1,"x,y",3,4,surplus'
    )
    (tmp_path / "older").mkdir()
    (tmp_path / "older" / "c.csv.gz").write_bytes(
        gzip.compress(b"passenger_count\n5\n")
    )
    assert collect_sorted_rows(
        ExportFolder.open(spark, str(tmp_path)).records([FARE, PASSENGERS, "note"])
    ) == [
        (1, 1, 3.0, 1, "x,y"),
        (2, 1, 7.5, 2, None),
        (2, 2, 8.0, None, None),
        (3, 1, None, 5, None),
    ]


def test_row_order_is_preserved_across_multipart_writes_and_split_reads(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines = ["", PASSENGERS, *(text for i in range(1, 2_001) for text in (str(i), ""))]
    replace_exports(
        create_lines_df(session, lines).withColumn(
            "line_no", (F.col("line_no") - 9) * 4_000
        ),
        f"{tmp_path}/exports",
    )
    assert [file.read_text().splitlines() for file in get_file_mtimes(tmp_path)] == [
        lines
    ]
    records_df = ExportFolder.open(session, f"{tmp_path}/exports").records([PASSENGERS])
    assert collect_sorted_rows(records_df) == [(1, i, i) for i in range(1, 2_001)]
    capped_exports = ExportFolder.open(session, f"{tmp_path}/exports", row_cap=1_500)
    assert capped_exports.placed_records([PASSENGERS]).count() == 1_501
    assert (
        collect_sorted_rows(capped_exports.records([PASSENGERS]))
        == collect_sorted_rows(records_df)[:1_500]
    )


def test_etl_report_accounts_for_every_file_and_row(spark, tmp_path):
    source_dir = tmp_path / "the exports"
    source_dir.mkdir()
    record_over_cap = record(payment_type=4)
    good_file_records = [
        record(payment_type=2),
        record(fare_amount=0),
        record(seconds=5),
        record(),
        record_over_cap,
    ]
    (source_dir / "good.csv").write_text(export_text(*good_file_records))
    (source_dir / "short.csv").write_text(export_text(record()))
    (source_dir / "narrow.csv").write_text("fare_amount\n1\n2\n")
    (source_dir / "empty.csv").touch()

    report = run_etl(
        spark, str(source_dir), f"{tmp_path}/star", gate=RowCountBounds(2, 4), row_cap=4
    )
    assert (
        report.rows_read,
        report.removed_by_cleaning,
        report.removed_as_anomalies,
    ) == (4, 1, 1)
    assert report.rows_loaded == {"dim_time": 1, "dim_payment": 2, "fact_trips": 2}
    assert collect_sorted_rows(
        TableFolder(spark, f"{tmp_path}/star").read("dim_payment")
    ) == [(1, 2), (2, 1)]
    assert {
        row.path.rpartition("/")[2]: row.reason
        for row in report.refused_files.collect()
    } == {
        "short.csv": "too_few_rows",
        "empty.csv": "too_few_rows",
        "narrow.csv": "missing_columns",
    }


def test_etl_publishes_nothing_when_no_file_is_accepted(spark, tmp_path):
    with pytest.raises(MissingInputError, match="does not exist"):
        run_etl(spark, f"{tmp_path}/exports", f"{tmp_path}/star")
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "short.csv").write_text(export_text(*[record()] * 99))
    with pytest.raises(MissingInputError, match="too_few_rows"):
        run_etl(spark, f"{tmp_path}/exports", f"{tmp_path}/star")
    assert not (tmp_path / "star").exists()


def test_strict_etl_publishes_nothing_when_any_file_is_rejected(spark, tmp_path):
    (tmp_path / "good.csv").write_text(export_text(record()))
    (tmp_path / "long.csv").write_text(export_text(record(), record()))
    with pytest.raises(RejectedFilesError, match="'too_many_rows': 1"):
        run_etl(
            spark,
            str(tmp_path),
            f"{tmp_path}/star",
            gate=RowCountBounds(1, 1),
            strict=True,
        )
    assert not (tmp_path / "star").exists()


def test_extract_overwrites_previous_output_and_lists_rejected_files(spark, tmp_path):
    extract_first_rows(
        create_lines_df(spark, "hab", "hab", "hab"), str(tmp_path), cap=3, min_rows=2
    )
    extract_first_rows(
        create_lines_df(spark, ["", "h", "a", "", "b", "h", "d"], "ha", [""]),
        str(tmp_path),
        cap=3,
        min_rows=2,
    )
    assert [
        (file.name, file.read_text()) for file in get_file_mtimes(tmp_path / "extracts")
    ] == [("file_id=1.csv", "h\na\nb\nh\n")]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/refused_files")) == [
        (2, 1),
        (3, 0),
    ]
