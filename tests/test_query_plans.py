"""Test the query plan properties that core pipeline performance depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from meterworks.operators.star import build_star
from meterworks.operators.trips import clean, transform
from meterworks.plans.corrections import TripStore
from meterworks.plans.ingest import ingest_first_rows
from meterworks.plans.stages import run_clean_stage
from meterworks.reports.revenue import payment_mix_by_hour
from meterworks.sinks.files import replace_csv
from meterworks.sources.stage_csv import read_stage_csv
from meterworks.sources.tables import read_table, read_valid_trips

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of every file or JDBC write, keyed by DataFrameWriter method."""
    plans = {"save": [], "jdbc": []}

    def spy_on(method):
        original_write = getattr(DataFrameWriter, method)

        def capture_plan_and_write(writer, *args, **kwargs):
            plans[method].append(writer._df._jdf.queryExecution().executedPlan())
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, method, capture_plan_and_write)

    for method in plans:
        spy_on(method)
    return plans


@pytest.fixture
def verbose(spark):
    """Return a session that does not truncate paths or filters in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "9999")
    return session


def find_unfiltered_shuffled_scans(plan, is_shuffled=False):
    """Yield scans whose rows reach a shuffle without first being filtered by a semi join."""
    name = plan.nodeName()
    if name.startswith("Scan") and is_shuffled:
        yield plan.toString()
    is_shuffled = (
        name == "Exchange" or is_shuffled and "LeftSemi" not in plan.simpleString(9)
    )
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    for child in [plan.executedPlan()] if name == "AdaptiveSparkPlan" else children:
        yield from find_unfiltered_shuffled_scans(child, is_shuffled)


def test_trip_store_merge_and_read_do_not_shuffle_full_snapshot(
    verbose, small_data, tmp_path, written
):
    verbose.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    verbose.conf.set("spark.meterworks.smallTableBytes", "0")
    store = TripStore(verbose, str(tmp_path))
    corrections_df = read_table(verbose, small_data, "trip_corrections")
    store.create(read_table(verbose, small_data, "trips_raw"))
    verbose.conf.set("spark.sql.shuffle.partitions", "7")
    for remainder in range(2):
        store.merge(corrections_df.where(f"change_id % 2 = {remainder}"))
    plans = [*written["save"], store.trips()._jdf.queryExecution().executedPlan()]
    assert sum("/snapshots/" in plan.toString() for plan in plans) == 3
    shuffled_scans = "".join(
        scan for plan in plans for scan in find_unfiltered_shuffled_scans(plan)
    )
    assert "/changes/" in shuffled_scans and "/snapshots/" not in shuffled_scans


def test_clean_stage_pushes_down_filters_to_parquet_scan(
    verbose, small_data, tmp_path, written
):
    raw_df = read_table(verbose, small_data, "trips_raw")
    counts = run_clean_stage(raw_df, str(tmp_path))
    (plan,) = written["save"]
    assert "LessThanOrEqual(fare_amount,500.0)" in plan.toString()
    assert counts.rows_left + counts.rows_removed == raw_df.count()


def test_ingest_applies_row_limit_before_shuffle(spark, small_data, written):
    ingest_first_rows(spark, small_data)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*1001, Partial", written["save"][0].toString()
    )


def test_report_prunes_columns_and_pushes_down_filters(spark, small_data, explain):
    plan = explain(payment_mix_by_hour(spark, small_data))
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert (
        "LessThanOrEqual(fare_amount,500.0)" in pushed_filters
        and "LessThanOrEqual(pulocationid,265)" in pushed_filters
    )
    assert not re.search(r"ReadSchema: .*(remark|tip_amount|row_id)", plan)


def test_clean_and_transform_parse_timestamps_once_without_shuffle_or_python_udfs(
    spark, small_data, explain
):
    for trips_df in (
        read_valid_trips(spark, small_data),
        transform(clean(read_table(spark, small_data, "trips_raw"))),
    ):
        plan = explain(trips_df)
        assert plan.count("as timestamp_ntz") == 2
        assert "Exchange" not in plan and "Python" not in plan


def test_fact_table_joins_dimensions_without_shuffle(spark, small_data, explain):
    plan = explain(build_star(read_valid_trips(spark, small_data)).fact_trips, "simple")
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search(r"\bExchange", plan)


def test_codegen_methods_stay_below_jit_size_limit(
    spark, small_data, tmp_path, explain
):
    cleaned_df = clean(read_table(spark, small_data, "trips_raw"))
    replace_csv(cleaned_df, str(tmp_path))
    csv_df = read_stage_csv(spark, str(tmp_path))
    for trips_df in (
        read_valid_trips(spark, small_data),
        transform(cleaned_df),
        transform(csv_df),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain(trips_df, "codegen")
        )
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
