"""Column names and schemas of the on-time tables.

Delays are in minutes, negative when early. Dates, clock times and timestamps are UTC. Carrier,
airport and aircraft codes are compared exactly, so ``AA``, ``aa`` and ``AA `` are three carriers.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CARRIER = "op_unique_carrier"
ROUTE = ("origin", "dest")
CARRIER_MONTH = ("month", CARRIER)

# Natural key of a flight. Not unique in any table, because flights can be reported more than once.
FLIGHT_KEY = ("fl_date", CARRIER, "op_carrier_fl_num", "origin")

CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
CAUSE_MEANS = tuple(f"{cause}_mean" for cause in CAUSES)
CAUSE_SHARES = tuple(cause.replace("_delay", "_share") for cause in CAUSES)
FLAGS = ("cancelled", "diverted")
MEASURES = ("dep_delay", "arr_delay", *FLAGS, *CAUSES)
CURATED_COLUMNS = ("month", CARRIER, *MEASURES)

# Columns of a raw monthly file, in file order. The file's header uses uppercase names.
RAW_COLUMNS = (
    "year",
    "month",
    "fl_date",
    CARRIER,
    "tail_num",
    "op_carrier_fl_num",
    "origin",
    "origin_city_name",
    "origin_state_abr",
    "dest",
    "dest_state_abr",
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "crs_arr_time",
    "arr_time",
    "arr_delay",
    "cancelled",
    "cancellation_code",
    "diverted",
    "crs_elapsed_time",
    "distance",
    *CAUSES,
)

# 0-based positions of the curated columns in a raw record: 1, 3, 13, 16, 17, 19 and 22 to 26.
CURATED_POSITIONS = {name: RAW_COLUMNS.index(name) for name in CURATED_COLUMNS}


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable fields, in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema with a string field for each name."""
    return StructType([StructField(name, StringType()) for name in names])


def _field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def _double_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, DoubleType())


CURATED_SCHEMA = build_schema(
    month=IntegerType(), op_unique_carrier=StringType(), **_double_fields(*MEASURES)
)

FLIGHTS_SCHEMA = build_schema(
    **_field_types(CURATED_SCHEMA),
    fl_date=DateType(),
    op_carrier_fl_num=LongType(),
    origin=StringType(),
    dest=StringType(),
    tail_num=StringType(),
    crs_dep_time=IntegerType(),
    crs_elapsed_time=DoubleType(),
    distance=DoubleType(),
    cancellation_code=StringType(),
)

CORRECTIONS_SCHEMA = build_schema(
    correction_id=LongType(),
    filed_at=TimestampType(),
    change_type=StringType(),
    **_field_types(FLIGHTS_SCHEMA),
    remark=StringType(),
)

MESSAGES_SCHEMA = build_schema(
    message_id=LongType(),
    sent_at=TimestampType(),
    event_time=TimestampType(),
    event_type=StringType(),
    **{name: FLIGHTS_SCHEMA[name].dataType for name in FLIGHT_KEY},
    delay_minutes=DoubleType(),
    remark=StringType(),
)

LINES_SCHEMA = build_schema(
    file_name=StringType(), line_no=LongType(), line=StringType()
)

MONTHLY_RESULT_SCHEMA = build_schema(
    month=IntegerType(),
    op_unique_carrier=StringType(),
    **_double_fields(
        "dep_delay_mean", "dep_delay_min", "dep_delay_max", "cancellation_rate"
    ),
)

RANKING_RESULT_SCHEMA = build_schema(
    op_unique_carrier=StringType(),
    n_flights=LongType(),
    **_double_fields("arr_delay_mean", *CAUSE_MEANS),
)

TABLE_SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "flight_corrections": CORRECTIONS_SCHEMA,
    "flight_messages": MESSAGES_SCHEMA,
    "ontime_lines": LINES_SCHEMA,
    "extract_lines": LINES_SCHEMA,
    "curated_strings": build_string_schema(CURATED_COLUMNS),
    "curated_lines": build_string_schema(["line"]),
    "carriers": build_string_schema([CARRIER, "carrier_name", "carrier_kind"]),
    "airports": build_string_schema(
        ["airport_code", "airport_name", "city_name", "state_abr"]
    ),
}
