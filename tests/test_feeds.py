"""Tests for staged ingestion and incremental sync of remote exports. All sources and exports are synthetic."""

import sys
from hashlib import sha256
from struct import unpack
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle

from meterworks import cli
from meterworks.errors import IntegrityError, MissingInputError, OutputConflictError
from meterworks.plans.feed_stages import audit_exports, clean_ingested, run_ingest_stage
from meterworks.plans.feed_sync import FeedSync
from meterworks.plans.increments import IncrementalStar
from meterworks.plans.stages import StageCounts
from meterworks.quality.repeats import compute_content_digests
from meterworks.rules import RowCountBounds
from meterworks.sinks import exports
from meterworks.sinks.files import TableFolder
from meterworks.sources.fetching import FetchResponse, FetchPolicy
from meterworks.sources.stage_csv import read_stage_csv
from tests.builders import (
    export_text,
    get_file_mtimes,
    record,
    collect_sorted_rows,
    table,
)
from tests.work_done import stages_run

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_fake_transport(**content_by_url):
    def transport(url, offset, policy):
        if url not in content_by_url:
            raise HTTPError(url, 404, "not found", None, None)
        return FetchResponse(chunk for chunk in [content_by_url[url].encode()])

    return transport


def test_cli_stages_load_multipart_export_into_star_schema(
    spark, tmp_path, monkeypatch
):
    long_csv = export_text(
        *(record(fare_amount=float(i)) for i in range(400)), record(seconds=5)
    )
    header, row = export_text(record()).splitlines()
    wide_csv = f"Tip_Amount,file_id,,a.b,{header}\n" + f'2.5,own,x,"y,z",{row}\n' * 100
    monkeypatch.setattr(
        cli,
        "http_transport",
        make_fake_transport(
            long=long_csv, wide=wide_csv, narrow="fare_amount\n" * 200, short=""
        ),
    )
    monkeypatch.setattr(exports, "_PIECE_BITS", 5)
    raw_dir, clean_dir, trips_dir, star_dir = (
        f"{tmp_path}/{name}" for name in ("raw", "clean", "trips", "star")
    )
    with pytest.raises(MissingInputError):
        clean_ingested(spark, raw_dir, clean_dir)

    assert (
        cli.main(
            [
                "ingest",
                raw_dir,
                *(
                    f"--url={url}"
                    for url in ("long", "wide", "narrow", "short", "gone")
                ),
            ]
        )
        == 0
    )
    ingested_files = sorted((tmp_path / "raw" / "exports").glob("*.csv"))
    assert [file.read_text() for file in ingested_files] == [long_csv, wide_csv]
    for command in (
        ["clean", raw_dir, clean_dir],
        ["transform", clean_dir, trips_dir],
        ["load", trips_dir, star_dir],
    ):
        assert cli.main(command) == 0
    assert collect_sorted_rows(
        audit_exports(
            spark, raw_dir, clean_dir, trips_dir, TableFolder(spark, star_dir)
        )
    ) == [
        (1, "loaded", 401, 400, 399, 399, 79_800.0, 0.0),
        (2, "loaded", 100, 100, 100, 100, 1_200.0, 250.0),
        (3, "missing_columns", *[None] * 6),
        (4, "too_few_rows", *[None] * 6),
        (5, "not_fetched", *[None] * 6),
    ]
    passthrough_df = (
        read_stage_csv(spark, trips_dir)
        .where("file_id = 2")
        .select("export_file_id", "export_", "`a.b`")
    )
    assert set(collect_sorted_rows(passthrough_df)) == {("own", "x", "y,z")}

    assert cli.main(["clean", str(ingested_files[0]), clean_dir]) == 0
    assert read_stage_csv(spark, clean_dir).count() == 400
    # Simulate a truncated export.
    ingested_files[0].write_text(export_text(record()))
    with pytest.raises(IntegrityError, match="401 rows"):
        clean_ingested(spark, raw_dir, clean_dir)


def test_clean_ingested_counts_rows_during_write(spark, tmp_path):
    num_rows = 3_000
    raw_dir = f"{tmp_path}/raw"
    clean_dir = f"{tmp_path}/clean"
    files_df = table(spark, file_id=[1], url=["long"])
    long_csv = export_text(
        *[record(), record(fare_amount=None), record(tpep_pickup_datetime=None)]
        * (num_rows // 3)
    )
    run_ingest_stage(files_df, raw_dir, transport=make_fake_transport(long=long_csv))
    with stages_run(spark) as stages:
        assert clean_ingested(spark, raw_dir, clean_dir) == StageCounts(2_000, 1_000)
    # Allow one scan each to validate the exports, parse their lines, number the rows and write them.
    assert sum(stage.inputRecords() for stage in stages) // num_rows <= 4

    run_ingest_stage(files_df, raw_dir, transport=make_fake_transport())
    assert clean_ingested(spark, raw_dir, clean_dir) == StageCounts(0, 0)


def test_sync_fetches_only_pending_files_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    def run_sync(**content_by_url):
        return FeedSync(spark, str(tmp_path), gate=RowCountBounds(2)).run(
            files_df, FetchPolicy(), make_fake_transport(**content_by_url)
        )

    def simulate_crash(*args):
        raise OSError("killed for the test")

    files_df = table(spark, file_id=[1, 2, 3, 4], url=["copy", "cash", "short", "card"])
    cash_csv, card_csv = (
        export_text(record(payment_type=code), record(payment_type=2))
        for code in (2, 1)
    )
    assert run_sync(cash=cash_csv, short="h\n") == {
        "loaded": 1,
        "refused": 1,
        "repeat": 0,
        "not_fetched": 2,
    }
    initial_mtimes = get_file_mtimes(tmp_path / "star")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(IncrementalStar, "add", simulate_crash)
        run_sync(copy=cash_csv, card=card_csv)
    for _ in range(2):
        assert run_sync() == {"loaded": 2, "refused": 1, "repeat": 1, "not_fetched": 0}

    feed = FeedSync(spark, str(tmp_path))
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path / "star").items()
    assert collect_sorted_rows(feed.star.read().dim_payment) == [(1, 2), (2, 1)]
    assert collect_sorted_rows(feed.files()) == [
        (1, 2, 2, "repeat", 0, 0.0),
        (2, 1, 1, "loaded", 2, 24.0),
        (3, 1, 1, "refused", 0, 0.0),
        (4, 2, 2, "loaded", 2, 24.0),
    ]


def test_sync_avoids_extra_scans_for_outcomes_headers_and_positions(spark, tmp_path):
    num_rows = 5_000
    files_df = table(spark, file_id=[1], url=["long"])
    transport = make_fake_transport(long=export_text(*[record()] * num_rows))
    feed = FeedSync(spark, f"{tmp_path}/100% of the fleet's café trips")
    with stages_run(spark) as stages:
        feed.run(files_df, transport=transport)
    assert collect_sorted_rows(feed.files()) == [
        (1, 1, 1, "loaded", num_rows, 12.0 * num_rows)
    ]
    # Allow three scans to count, write and hash the download, and four to load the ingested files.
    assert sum(stage.inputRecords() for stage in stages) // num_rows <= 7
    assert sum(stage.shuffleWriteRecords() for stage in stages) // num_rows <= 1


@pytest.fixture
def short_exports(spark):
    """Return 40 five-line exports, with an Arrow batch size that splits files across batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session.range(200).selectExpr(
        "id % 40 AS file_id", "id AS line_no", "concat('é', id) AS line_text"
    )


def test_exports_are_written_without_per_file_partition_commits(
    short_exports, tmp_path
):
    exports.replace_exports(
        short_exports.withColumn("file_id", short_exports.file_id + 9), str(tmp_path)
    )
    with stages_run(short_exports.sparkSession) as stages:
        assert exports.replace_exports(short_exports, str(tmp_path)) == 40
    assert {stage.outputRecords() for stage in stages} == {0}
    assert {
        file.name: file.read_text()
        for file in tmp_path.iterdir()
        if "_SUCCESS" not in file.name
    } == {
        f"file_id={file_id}.csv": "".join(
            f"é{line_no}\n" for line_no in range(file_id, 200, 40)
        )
        for file_id in range(40)
    }
    (tmp_path / "thesis.txt").touch()
    with pytest.raises(OutputConflictError, match="thesis.txt"):
        exports.replace_exports(short_exports, str(tmp_path))


def test_content_digest_format_is_compatible_with_stored_records(short_exports):
    def expected_digest(file_id):
        line_hashes = (
            sha256(f"é{line_no}".encode()).digest()
            for line_no in range(file_id, 200, 40)
        )
        digests = (
            sha256(line_hash + str(position).encode()).digest()
            for position, line_hash in enumerate(line_hashes, start=1)
        )
        return str(
            [sum(lane) for lane in zip(*(unpack(">4Q", digest) for digest in digests))]
        )

    assert collect_sorted_rows(compute_content_digests(short_exports)) == [
        (file_id, expected_digest(file_id)) for file_id in range(40)
    ]
