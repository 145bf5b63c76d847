"""Tests for load interruption, recovery, idempotency and integrity checks."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterworks.errors import IntegrityError, MissingInputError, RowCountError
from meterworks.operators.star import build_star
from meterworks.plans import resumable
from meterworks.plans.corrections import MergeCounts, TripStore
from meterworks.plans.increments import IncrementalStar, append_to_date_partitions
from meterworks.plans.releases import StarReleases
from meterworks.plans.replay import StarWithQuarantine, ReplayCounts
from meterworks.plans.resumable import StagedRun
from meterworks.plans.settlement import (
    check_settlement,
    with_corrections,
    publish_settled,
)
from meterworks.plans.wide_star import check_wide_star, publish_wide_star
from meterworks.reports.zone_summary import DailyZoneSummary
from meterworks.rules import RowCountBounds, TripRules
from meterworks.schema import FARE
from meterworks.sinks.files import TableFolder
from tests.builders import (
    get_file_mtimes,
    record,
    records,
    collect_sorted_rows,
    table,
    trips,
)


def test_resume_skips_committed_outputs_and_rewrites_uncommitted_output(
    spark, tmp_path
):
    pipeline = StagedRun(spark, str(tmp_path), gate=RowCountBounds(1))
    assert not pipeline.run(
        records(spark, record(), record(seconds=1)), stop_after="transformed"
    )
    committed_mtimes = get_file_mtimes(tmp_path / "outputs" / "raw") | get_file_mtimes(
        tmp_path / "outputs" / "clean"
    )
    assert StagedRun(spark, str(tmp_path)).run()
    assert committed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert collect_sorted_rows(
        pipeline.summary(), "written_by_run", "output_name", "row_count"
    ) == [
        (1, "clean", 2),
        (1, "raw", 2),
        (2, "dim_payment", 1),
        (2, "dim_time", 1),
        (2, "fact_trips", 1),
        (2, "transformed", 1),
    ]


def test_stage_fails_if_upstream_output_is_incomplete(spark, tmp_path):
    pipeline = StagedRun(spark, str(tmp_path), gate=RowCountBounds(1))
    pipeline.run(records(spark, record()), stop_after="clean")
    (tmp_path / "outputs" / "raw" / "_SUCCESS").unlink()
    with pytest.raises(MissingInputError, match="stage ingest"):
        pipeline.run()


def test_delivery_below_min_row_count_is_not_marked_ingested(spark, tmp_path):
    pipeline = StagedRun(spark, str(tmp_path))
    with pytest.raises(RowCountError, match="99 data rows"):
        pipeline.run(records(spark, *[record()] * 99))
    with pytest.raises(MissingInputError, match="no records"):
        pipeline.run()


def test_failed_stage_is_retried_once(spark, tmp_path, monkeypatch):
    remaining_failures = [3]

    def flaky_clean(df, rules):
        if remaining_failures[0]:
            remaining_failures[0] -= 1
            raise OSError("the disk hiccuped")
        return df

    monkeypatch.setattr(resumable, "clean", flaky_clean)
    pipeline = StagedRun(spark, str(tmp_path), gate=RowCountBounds(1))
    with pytest.raises(OSError, match="hiccuped"):
        pipeline.run(records(spark, record()))
    assert remaining_failures == [1]
    assert pipeline.run()


def test_releases_are_atomic_and_readers_keep_their_snapshot(spark, tmp_path):
    releases = StarReleases(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        releases.current()
    releases.publish(build_star(trips(spark, record(payment_type=1))))
    first_snapshot = releases.current()

    second_star = build_star(trips(spark, record(payment_type=2)))
    incomplete_release = releases.begin()
    incomplete_release.replace("dim_time", second_star.dim_time)
    incomplete_release.replace("dim_payment", second_star.dim_payment)
    with pytest.raises(IntegrityError, match="fact_trips"):
        releases.commit(incomplete_release)
    assert collect_sorted_rows(releases.current().dim_payment) == [(1, 1)]

    releases.publish(second_star)
    assert collect_sorted_rows(releases.current().resolve(), "payment_type") == [(2,)]
    assert collect_sorted_rows(first_snapshot.resolve(), "payment_type") == [(1,)]


def test_surrogate_keys_are_stable_when_interrupted_delivery_is_retried_out_of_order(
    spark, tmp_path
):
    def create_trips_df(*payment_types):
        return trips(
            spark,
            *(record(payment_type=payment_type) for payment_type in payment_types)
        )

    star = IncrementalStar(spark, str(tmp_path))
    assert star.add(1, create_trips_df(2))
    initial_mtimes = get_file_mtimes(tmp_path)
    star.add(2, create_trips_df(None, 2))
    (tmp_path / "fact_trips" / "delivery=2" / "_SUCCESS").unlink()
    assert star.add(3, create_trips_df(5, None))
    assert star.add(2, create_trips_df(None, 2))
    assert not star.add(2, create_trips_df(None, 2))
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert collect_sorted_rows(
        star.read().resolve(), "delivery", "payment_id", "payment_type"
    ) == [
        (1, 1, 2),
        (2, 1, 2),
        (2, 2, None),
        (3, 2, None),
        (3, 3, 5),
    ]


def test_backfill_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    append_to_date_partitions(
        trips(spark, record("2018-01-05"), record("2018-01-06")), str(tmp_path), 1
    )
    initial_mtimes = get_file_mtimes(tmp_path)
    for _ in range(2):
        stored_df = append_to_date_partitions(
            trips(spark, record("2018-01-06"), record("2018-01-07")), str(tmp_path), 2
        )
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert collect_sorted_rows(stored_df.select(F.day("pickup_date"), "delivery")) == [
        (5, 1),
        (6, 1),
        (6, 2),
        (7, 2),
    ]


def test_merge_reports_counts_is_idempotent_and_ignores_stale_corrections(
    spark, tmp_path
):
    def create_corrections_df(*changes):
        change_ids, row_ids, days, change_kinds = map(list, zip(*changes))
        changes_df = table(
            spark,
            row_id=row_ids,
            change_id=change_ids,
            change_kind=change_kinds,
            day=days,
        )
        timestamped_df = changes_df.withColumn(
            "changed_at",
            F.make_date(F.lit(2018), F.lit(4), "day").cast("timestamp_ntz"),
        )
        return records(
            spark, *(record(fare_amount=99.0, row_id=row_id) for row_id in row_ids)
        ).join(timestamped_df, "row_id")

    store = TripStore(spark, str(tmp_path))
    store.create(records(spark, record(remark="kept"), record(), record()))
    first_batch_df = create_corrections_df(
        (11, 1, 5, "upsert"),
        (12, 2, 5, "void"),
        (13, 8, 5, "upsert"),
        (14, 9, 5, "void"),
    )
    assert store.merge(first_batch_df) == MergeCounts(inserted=1, updated=1, deleted=1)
    assert store.merge(first_batch_df) == MergeCounts(0, 0, 0)
    assert store.merge(
        create_corrections_df((15, 2, 4, "upsert"), (10, 9, 6, "upsert"))
    ) == MergeCounts(1, 0, 0)
    assert collect_sorted_rows(
        store.trips(), "row_id", FARE, "remark", "origin", "changed_at"
    ) == [
        (1, 99.0, "kept", "updated", datetime(2018, 4, 5)),
        (3, 12.0, None, "original", None),
        (8, 99.0, None, "inserted", datetime(2018, 4, 5)),
        (9, 99.0, None, "inserted", datetime(2018, 4, 6)),
    ]


def create_void_change_df(spark, row_id):
    change_cols = {
        "change_id": F.lit(1).cast("bigint"),
        "changed_at": F.lit(None).cast("timestamp_ntz"),
    }
    return (
        records(spark, record(row_id=row_id))
        .withColumns(change_cols)
        .withColumn("change_kind", F.lit("void"))
    )


def test_replay_interrupted_before_quarantine_commit_loads_no_duplicates(
    spark, tmp_path
):
    store = StarWithQuarantine(spark, str(tmp_path))
    store.load(
        records(
            spark,
            record(),
            record(fare_amount=600.0),
            record(fare_amount=900.0, remark="kept"),
        )
    )
    assert store.replay(TripRules(max_fare=700)) == ReplayCounts(
        replayed=1, still_quarantined=1
    )
    (tmp_path / "quarantine" / "changes" / "version=1" / "_SUCCESS").unlink()
    assert store.replay(TripRules(max_fare=700)) == ReplayCounts(1, 1)
    assert store.replay(TripRules(max_fare=700)) == ReplayCounts(0, 1)
    assert collect_sorted_rows(store.star.read().fact_trips, "row_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        store.quarantine.read(), "row_id", "remark", "reasons"
    ) == [(3, "kept", "fare")]


def test_refresh_writes_only_affected_groups_and_is_idempotent(spark, tmp_path):
    summary = DailyZoneSummary(spark, str(tmp_path))
    summary.create(
        records(
            spark,
            record(),
            record(fare_amount=30.0),
            record("2018-01-06"),
            record(pulocationid=11),
        )
    )
    assert [summary.refresh(create_void_change_df(spark, 2)) for _ in range(2)] == [
        1,
        0,
    ]
    assert collect_sorted_rows(summary.read(), "trips", "max_fare") == [(1, 12.0)] * 3


def test_settlement_loads_each_record_as_fact_or_excludes_it_with_one_reason(
    spark, tmp_path
):
    first_df = records(
        spark,
        record(),
        record(fare_amount=5.0),
        record(seconds=1),
        record(fare_amount=8.0),
    )
    second_df = records(spark, record(), record(fare_amount=-12.0))
    target = TableFolder(spark, str(tmp_path))
    counts = publish_settled(
        [with_corrections(first_df, create_void_change_df(spark, 2)), second_df], target
    )
    expected_exclusions = [
        (1, 1, "booked_back"),
        (1, 2, "voided"),
        (1, 3, "invalid"),
        (2, 1, "repeated"),
        (2, 2, "reversal"),
    ]
    assert (
        collect_sorted_rows(target.read("left_out"), "delivery", "row_id", "reason")
        == expected_exclusions
    )
    assert len(counts) == 8 and set(counts.values()) == {1}
    with pytest.raises(IntegrityError, match="of delivery 2 is stored too often"):
        check_settlement(first_df.withColumn("delivery", F.lit(1)), target)


@pytest.mark.parametrize("zone_members", [[10], [10, 20, 20]])
def test_wide_star_check_requires_exactly_one_dimension_row_per_key(
    spark, tmp_path, zone_members
):
    target = TableFolder(spark, str(tmp_path))
    zones_df = table(spark, location_id=[10], zone_name=["Quay"], district=["Harbour"])
    publish_wide_star(trips(spark, record()), zones_df, target)
    target.replace("dim_zone", table(spark, location_id=zone_members))
    with pytest.raises(IntegrityError, match="20"):
        check_wide_star(target)
