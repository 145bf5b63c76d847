"""Features derived from a trip's timestamps, distance and fare.

Division order affects floating-point rounding and is part of the definition: 5.4 miles in 243 seconds gives
slightly over 80 mph as computed here, but exactly 80 if the seconds are converted first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterworks.functions.numbers import finite_or_null
from meterworks.functions.times import seconds_between


def duration_minutes(pickup: Column, dropoff: Column) -> Column:
    return seconds_between(pickup, dropoff) / 60.0


def speed_mph(miles: Column, minutes: Column) -> Column:
    return finite_or_null(F.try_divide(miles, minutes / 60.0))


def fare_per_mile(fare: Column, miles: Column) -> Column:
    return finite_or_null(F.try_divide(fare, finite_or_null(miles)))
