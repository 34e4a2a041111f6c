"""Schemas of the flight tables and the fields each question needs."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine flight fields in wire order: destination comes before origin.
FLIGHT_FIELDS = [
    "day_of_week",
    "flight_date",
    "carrier",
    "flight_num",
    "dest",
    "origin",
    "dep_time",
    "dep_delay",
    "arr_delay",
]

# How each flight field is typed: integers, a yyyy-MM-dd date, decimals or text.
FIELD_KINDS = {
    "day_of_week": "int",
    "flight_date": "date",
    "carrier": "text",
    "flight_num": "int",
    "dest": "text",
    "origin": "text",
    "dep_time": "text",
    "dep_delay": "decimal",
    "arr_delay": "decimal",
}

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "date": T.DateType(),
    "text": T.StringType(),
    "decimal": T.DoubleType(),
}

FLIGHT_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[FIELD_KINDS[name]], True) for name in FLIGHT_FIELDS]
)

# The order in which typed fields are checked when a record is rejected.
CHECK_ORDER = ["day_of_week", "flight_date", "flight_num", "dep_delay", "arr_delay"]

# Every question and the flight fields it needs non-null, in the order a
# skipped flight reports its first missing field.
QUESTIONS = [
    ("airport_traffic", ["origin", "dest"]),
    ("carrier_delay", ["carrier", "arr_delay"]),
    ("weekday_delay", ["day_of_week", "arr_delay"]),
    ("airport_carrier", ["origin", "carrier", "dep_delay"]),
    ("airport_dest", ["origin", "dest", "dep_delay"]),
    ("route_carrier", ["origin", "dest", "carrier", "arr_delay"]),
    ("route_delay", ["origin", "dest", "arr_delay"]),
    ("trip_legs", ["origin", "dest", "flight_date", "dep_time", "carrier", "flight_num", "arr_delay"]),
]

REQUIRED = dict(QUESTIONS)

# Fields of a complete trip leg.
LEG_FIELDS = REQUIRED["trip_legs"]

# The 73 positional fields of the public on-time extract layout, in file order.
RAW_FIELDS = """
year quarter month day_of_month day_of_week flight_date carrier airline_id carrier_code tail_num
flight_num origin origin_city origin_state origin_state_fips origin_state_name origin_wac dest dest_city
dest_state dest_state_fips dest_state_name dest_wac crs_dep_time dep_time dep_delay dep_delay_minutes
dep_del15 dep_delay_group dep_time_block taxi_out wheels_off wheels_on taxi_in crs_arr_time arr_time
arr_delay arr_delay_minutes arr_del15 arr_delay_group arr_time_block cancelled cancellation_code diverted
crs_elapsed_time actual_elapsed_time air_time flights distance distance_group carrier_delay weather_delay
nas_delay security_delay late_aircraft_delay first_dep_time total_add_gtime longest_add_gtime
div_airport_landings div_reached_dest div_actual_elapsed_time div_arr_delay div_distance div1_airport
div1_wheels_on div1_total_gtime div1_longest_gtime div1_tail_num div2_airport div2_wheels_on
div2_total_gtime div2_longest_gtime div2_tail_num
""".split()

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

TRIP_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("origin", T.StringType(), True),
        T.StructField("hub", T.StringType(), True),
        T.StructField("dest", T.StringType(), True),
        T.StructField("first_date", T.DateType(), True),
        T.StructField("second_date", T.DateType(), True),
    ]
)
