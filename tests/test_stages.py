"""Boundary-value tests for the clean, transform and load stages. The invalid records are synthetic."""

import pytest

from meterworks.errors import MissingInputError
from meterworks.operators.star import build_star, build_partial_star
from meterworks.operators.trips import clean, valid_trips
from meterworks.plans.stages import run_clean_stage
from meterworks.rules import TripRules
from meterworks.schema import FARE, MEASURES, PASSENGERS, PAYMENT, PICKUP
from meterworks.sources.stage_csv import read_stage_csv
from meterworks.sources.tables import read_table
from tests.builders import record, records, collect_sorted_rows, trips
from tests.comparison import assert_same_rows

BOUNDARY_CSV = """\
tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,PULocationID,DOLocationID,\
payment_type,fare_amount,what.it.shows
01/05/2018 08:00:00 AM,01/05/2018 08:15:00 AM,1,3,100,200,2,12,"plain, ""usual"" trip"
01/06/2018 11:50:00 PM,01/07/2018 12:20:00 AM,2.0,10,1,265,1,30,crosses midnight on a Saturday
02/05/2018 08:30:00 AM,02/05/2018 09:45:00 AM,1,100,265,1,2,500,at every upper limit

02/06/2018 11:00:00 PM,02/06/2018 11:01:00 PM,,0.5,10,10,,3,one minute and no payment type
03/11/2018 02:30:00 AM,03/11/2018 03:00:00 AM,0,5,10,20,NA,20,in a daylight-saving gap
01/05/2018 09:00:00 AM,01/05/2018 09:10:00 AM,1,2,10,20,3,,no fare
01/05/2018 09:00:00 AM,01/05/2018 09:10:00 AM,1,2,10,20,3,NaN,fare is no number
01/05/2018 09:00:00 AM,01/05/2018 09:10:00 AM,1,,10,20,3,9,no distance
,01/05/2018 09:10:00 AM,1,2,10,20,3,9,no pickup
not-a-date,01/05/2018 09:10:00 AM,1,2,10,20,3,9,unreadable pickup
01/05/2018 09:00:00 AM,01/05/2018 09:10:00 AM,1,2,10,20,3,0,fare too low
01/05/2018 09:00:00 AM,01/05/2018 09:10:00 AM,1,2,10,20,3,500.01,fare too high
01/05/2018 09:00:00 AM,01/05/2018 09:10:00 AM,1,0,10,20,3,9,too short
01/05/2018 09:00:00 AM,01/05/2018 11:00:00 AM,1,100.01,10,20,3,9,too far
01/05/2018 09:00:00 AM,01/05/2018 09:10:00 AM,1,2,0,20,3,9,zone too low
01/05/2018 09:00:00 AM,01/05/2018 09:10:00 AM,1,2,10,266,3,9,zone too high
01/05/2018 09:00:00 AM,01/05/2018 09:10:00 AM,1,2,,20,3,9,no zone
01/05/2018 09:00:00 AM,01/05/2018 09:00:59 AM,1,0.2,10,20,3,9,59 seconds
01/05/2018 09:00:00 AM,01/05/2018 09:00:00 AM,1,2,10,20,3,9,no time passes
01/05/2018 09:00:00 AM,01/05/2018 08:50:00 AM,1,2,10,20,3,9,ends before it starts
01/05/2018 09:00:00 AM,01/05/2018 10:00:00 AM,1,80.01,10,20,3,9,too fast
01/05/2018 09:00:00 AM,,1,2,10,20,3,9,no dropoff
01/05/2018 08:00:00 AM,01/05/2018 08:15:00 AM,1,3,100,200,2,12,repeats the first
01/07/2018 12:00:00 AM,01/08/2018 12:00:00 AM,9,6,10,20,4,9,lasts a day
"""
LOAD_HEADER = ",".join([PICKUP, PAYMENT, *MEASURES])


def test_division_order_determines_validity_at_speed_limit(spark):
    valid_df = trips(
        spark,
        record(seconds=243, trip_distance=5.4),
        record(seconds=99, trip_distance=2.2),
    )
    assert collect_sorted_rows(valid_df, "row_id") == [(2,)]


def test_validation_thresholds_are_configurable(spark):
    raw_df = records(
        spark, record(fare_amount=600.0), record(seconds=50), record(pulocationid=300)
    )
    assert valid_trips(raw_df).isEmpty()
    assert (
        valid_trips(
            raw_df, TripRules(max_fare=600, min_minutes=0.5, last_zone=300)
        ).count()
        == 3
    )


def test_clean_is_idempotent(spark, awkward_data):
    cleaned_df = clean(read_table(spark, awkward_data, "trips_raw"))
    assert_same_rows(clean(cleaned_df).toArrow(), cleaned_df.toArrow())


def test_stages_reject_missing_inputs_and_columns_before_writing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="does not exist"):
        read_stage_csv(spark, f"{tmp_path}/nothing")
    with pytest.raises(MissingInputError, match=FARE):
        run_clean_stage(records(spark, record()).drop(FARE), f"{tmp_path}/clean")
    with pytest.raises(MissingInputError, match=PASSENGERS):
        build_star(trips(spark, record()).drop(PASSENGERS))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("absent", "fact_columns", "members"),
    [
        ([], "time_id payment_id fare_amount trip_distance passenger_count", (1, 1)),
        ([PAYMENT], "time_id fare_amount trip_distance passenger_count", (1, 0)),
        ([PICKUP, PASSENGERS], "payment_id fare_amount trip_distance", (0, 1)),
        ([PICKUP, PAYMENT], "fare_amount trip_distance passenger_count", (0, 0)),
    ],
)
def test_partial_star_tolerates_missing_columns(spark, absent, fact_columns, members):
    star = build_partial_star(trips(spark, record()).drop(*absent))
    assert star.fact_trips.columns == fact_columns.split()
    assert (star.dim_time.count(), star.dim_payment.count()) == members
    assert star.dim_time.dtypes == [
        ("hour", "int"),
        ("day", "int"),
        ("is_weekend", "boolean"),
        ("time_id", "bigint"),
    ]
    assert star.dim_payment.dtypes == [
        ("payment_type", "bigint"),
        ("payment_id", "bigint"),
    ]
