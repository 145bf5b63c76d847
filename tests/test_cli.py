"""Tests for the CLI, using the shared test SparkSession."""

import pytest

from meterworks.cli import main
from meterworks.plans.increments import IncrementalStar
from tests.builders import export_text, record, records, collect_sorted_rows


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "monday.csv").write_text(
        export_text(record(), record(fare_amount=90.0), record(seconds=5))
    )
    return str(export_dir)


def test_stages_can_be_run_individually(spark, exports, tmp_path):
    assert main(["clean", exports, f"{tmp_path}/clean"]) == 0
    assert main(["transform", f"{tmp_path}/clean", f"{tmp_path}/trips"]) == 0
    assert main(["load", f"{tmp_path}/trips", f"{tmp_path}/star"]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/star/fact_trips"), "fare_amount"
    ) == [(12.0,), (90.0,)]


def test_append_is_idempotent(spark, tmp_path):
    records(spark, record(), record(seconds=5)).write.parquet(f"{tmp_path}/delivery")
    for _ in range(2):
        assert (
            main(
                [
                    "append",
                    f"{tmp_path}/delivery",
                    f"{tmp_path}/star",
                    "--delivery",
                    "7",
                ]
            )
            == 0
        )
    assert collect_sorted_rows(
        IncrementalStar(spark, f"{tmp_path}/star").read().fact_trips,
        "delivery",
        "row_id",
    ) == [(7, 1)]


def test_catch_up_is_idempotent(spark, exports, tmp_path):
    for _ in range(2):
        assert main(["catch-up", exports, f"{tmp_path}/out", "--min-rows", "1"]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/trips"), "fare_amount"
    ) == [(12.0,), (90.0,)]


@pytest.mark.usefixtures("spark")
def test_rejected_input_prints_error_and_exits_nonzero(exports, tmp_path, capsys):
    assert main(["run", "--folder", exports, "--target", f"{tmp_path}/star"]) == 1
    assert "no file was accepted" in capsys.readouterr().err


def test_jobs_can_be_listed_and_run(spark, small_data, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "audit_run_counts" in capsys.readouterr().out
    assert main(["job", "audit_run_counts", small_data, "--output", str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path)).count() == 9
