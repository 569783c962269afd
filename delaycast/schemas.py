"""Table contracts: the fixed schemas and column lists every layer keeps."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def flat_schema(ddl: str) -> T.StructType:
    """A StructType from ``"name type, name type"`` text of simple types."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name]))
    return T.StructType(fields)


def conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None, keep: tuple = ()) -> DataFrame:
    """The columns of ``schema`` in its order and types, then those of ``keep``.

    An absent column is added with its value in ``defaults``, else NULL; other columns go.
    """
    defaults = defaults or {}
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
                       for f in schema.fields], *keep)


# The raw historical flight file: 32 columns in source order.
RAW_FLIGHT_DDL = (
    "FL_DATE date, AIRLINE string, AIRLINE_DOT string, AIRLINE_CODE string, DOT_CODE int, "
    "FL_NUMBER int, ORIGIN string, ORIGIN_CITY string, DEST string, DEST_CITY string, "
    "CRS_DEP_TIME int, DEP_TIME double, DEP_DELAY double, TAXI_OUT double, WHEELS_OFF double, "
    "WHEELS_ON double, TAXI_IN double, CRS_ARR_TIME int, ARR_TIME double, ARR_DELAY double, "
    "CANCELLED double, CANCELLATION_CODE string, DIVERTED double, CRS_ELAPSED_TIME double, "
    "ELAPSED_TIME double, AIR_TIME double, DISTANCE double, DELAY_DUE_CARRIER double, "
    "DELAY_DUE_WEATHER double, DELAY_DUE_NAS double, DELAY_DUE_SECURITY double, "
    "DELAY_DUE_LATE_AIRCRAFT double"
)
RAW_FLIGHT_SCHEMA = flat_schema(RAW_FLIGHT_DDL)
RAW_FLIGHT_COLUMNS = [f.name for f in RAW_FLIGHT_SCHEMA.fields]

# Silver: the cleaned, calendar-enriched flight row shared by history and live data.
SILVER_DDL = (
    "airline_name string, airline_code string, fl_number int, origin_airport_code string, "
    "destination_airport_code string, flight_date date, flight_month int, flight_year int, "
    "crs_dep_time int, crs_arr_time int, crs_elapsed_time double, dep_delay double, "
    "arrival_delay double, distance double, day_of_week int, week_of_year int, day_of_month int, "
    "quarter int, season string, is_weekend boolean, is_holiday boolean, is_near_holiday boolean, "
    "is_holiday_period boolean"
)
SILVER_SCHEMA = flat_schema(SILVER_DDL)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

LIVE_AUDIT_COLUMNS = ["lookup_timestamp", "lookup_mode", "silver_validation_passed"]

# The live flight-status feed as it lands: one row per service response.
def _fields(*pairs):
    return T.StructType([T.StructField(n, t) for n, t in pairs])


_S, _D = T.StringType(), T.DoubleType()
FEED_ELEMENT = _fields(
    ("flight_date", _S), ("flight_status", _S),
    ("airline", _fields(("name", _S), ("iata", _S))),
    ("flight", _fields(("number", _S), ("iata", _S))),
    ("departure", _fields(("iata", _S), ("timezone", _S), ("scheduled", _S), ("estimated", _S),
                          ("actual", _S), ("delay", _D))),
    ("arrival", _fields(("iata", _S), ("timezone", _S), ("scheduled", _S), ("delay", _D))),
)
FEED_SCHEMA = _fields(
    ("response_id", T.LongType()), ("fetched_at", T.TimestampType()), ("landed_at", T.TimestampType()),
    ("request_airline", _S), ("request_origin", _S), ("request_dest", _S),
    ("error", _fields(("code", _S), ("message", _S))),
    ("data", T.ArrayType(FEED_ELEMENT)),
)

# Gold: the raw model features of one phase.
GOLD_COLUMNS = [
    "phase", "airline_name", "airline_code", "origin_airport_code", "destination_airport_code",
    "season", "flight_month", "flight_year", "day_of_week", "week_of_year", "day_of_month",
    "quarter", "fl_number", "crs_elapsed_time", "distance", "dep_delay", "dep_hour", "arr_hour",
    "is_weekend", "is_holiday", "is_near_holiday", "is_holiday_period", "label",
]

PHASES = ("in_flight", "pre_departure")


@dataclass(frozen=True)
class FeatureSpec:
    """Which Gold columns feed the model, in vector order: numeric, flags, categories."""

    numeric: tuple = (
        "flight_month", "flight_year", "day_of_week", "week_of_year", "day_of_month", "quarter",
        "fl_number", "crs_elapsed_time", "distance", "dep_delay", "dep_hour", "arr_hour",
    )
    flags: tuple = ("is_weekend", "is_holiday", "is_near_holiday", "is_holiday_period")
    categorical: tuple = (
        "airline_name", "airline_code", "origin_airport_code", "destination_airport_code", "season",
    )
    label: str = "label"
    in_flight_only: tuple = field(default=("dep_delay",))

    @property
    def required(self) -> list[str]:
        """Raw features a live row must carry (the in-flight-only ones are optional)."""
        cats = list(self.categorical)
        nums = [c for c in self.numeric if c not in self.in_flight_only]
        return cats + nums + list(self.flags)


DEFAULT_SPEC = FeatureSpec()
# A smaller set: what is known of a flight without its calendar and clock.
COMPACT_SPEC = FeatureSpec(
    numeric=("flight_month", "flight_year", "crs_elapsed_time", "distance", "dep_delay"), flags=(),
    categorical=("airline_name", "airline_code", "origin_airport_code", "destination_airport_code"))

# Required raw features of a live Gold row, in reporting order.
REQUIRED_FEATURES = [
    "airline_name", "airline_code", "origin_airport_code", "destination_airport_code", "season",
    "flight_month", "flight_year", "day_of_week", "week_of_year", "day_of_month", "quarter",
    "fl_number", "crs_elapsed_time", "distance", "dep_hour", "arr_hour", "is_weekend",
    "is_holiday", "is_near_holiday", "is_holiday_period",
]

WIDE_COLUMNS = [
    "prediction_timestamp", "airline_name", "airline_code", "fl_number", "route",
    "origin_airport_code", "destination_airport_code", "flight_date", "dep_delay",
    "probability_delay_pre_pct", "delay_risk_pre_dep", "probability_delay_in_pct",
    "delay_risk_in_flight", "rf_pre_pct", "gbt_pre_pct", "rf_in_pct", "gbt_in_pct",
    "actual_delayed", "label", "batch_id", "crs_dep_time",
]

LONG_COLUMNS = [
    "fl_number", "airline_name", "airline_code", "origin_airport_code", "destination_airport_code",
    "flight_date", "dep_delay", "crs_elapsed_time", "distance", "probability", "delay_probability",
    "predicted_delay", "risk_category", "prediction_timestamp", "model_version", "flight_phase",
    "batch_id", "crs_dep_time",
]

RECOMMENDATION_COLUMNS = [
    "original_airline", "original_flight", "origin", "destination", "flight_date",
    "original_delay_prob", "original_dep_delay", "alternative_airline", "alternative_airline_code",
    "alternative_flight", "alternative_delay_prob", "alternative_risk_level",
    "alternative_dep_delay", "improvement_percentage", "recommendation_score",
    "recommendation_rank", "recommendation_timestamp",
]

# The key of one scored flight: a flight number can fly several legs a day.
FLIGHT_KEY = ["airline_code", "fl_number", "origin_airport_code", "destination_airport_code", "flight_date"]
