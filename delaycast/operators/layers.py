"""History layers: Bronze (raw + ingest time), Silver (clean + calendar), Gold (features + label)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.functions import calendar as cal
from delaycast.functions.clock import hhmm_to_hour
from delaycast.functions.risk import delay_label
from delaycast.schemas import GOLD_COLUMNS, RAW_FLIGHT_COLUMNS, SILVER_COLUMNS


def bronze_ingest(raw: DataFrame, as_of) -> DataFrame:
    """Every raw column as it is, plus ``bronze_ingestion_timestamp`` = as_of."""
    return raw.select(*RAW_FLIGHT_COLUMNS, F.lit(as_of).cast("timestamp").alias("bronze_ingestion_timestamp"))


def clean_code(c) -> F.Column:
    """Trimmed, upper-cased code."""
    return F.upper(F.trim(c))


def nan_to_null(c) -> F.Column:
    return F.when(~F.isnan(c), c)


def standardize(df: DataFrame) -> DataFrame:
    """Renamed Silver columns from the raw names, codes trimmed and upper-cased.

    Columns known only after the flight are left out, but for the two delays.
    """
    return df.select(
        F.col("AIRLINE").alias("airline_name"),
        clean_code(F.col("AIRLINE_CODE")).alias("airline_code"),
        F.col("FL_NUMBER").alias("fl_number"),
        clean_code(F.col("ORIGIN")).alias("origin_airport_code"),
        clean_code(F.col("DEST")).alias("destination_airport_code"),
        F.col("FL_DATE").alias("flight_date"),
        F.col("CRS_DEP_TIME").alias("crs_dep_time"),
        F.col("CRS_ARR_TIME").alias("crs_arr_time"),
        F.col("CRS_ELAPSED_TIME").alias("crs_elapsed_time"),
        F.col("DEP_DELAY").alias("dep_delay"),
        nan_to_null(F.col("ARR_DELAY")).alias("arrival_delay"),
        F.col("DISTANCE").alias("distance"),
    )


def exclude_years(df: DataFrame, years=(2020,), date_col: str = "FL_DATE") -> DataFrame:
    """Rows with a known date outside ``years``; NULL dates are dropped too."""
    kept = F.col(date_col).isNotNull()
    for year in years:  # ranges of dates reach the Parquet scan, year() doesn't
        kept &= (F.col(date_col) < date(year, 1, 1)) | (F.col(date_col) >= date(year + 1, 1, 1))
    return df.where(kept)


def with_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Date parts and holiday flags of ``flight_date``, in Silver column order."""
    parts = cal.date_parts(F.col("flight_date"))
    flagged = cal.add_holiday_flags(df.withColumns(parts), calendar)
    return flagged.select(*SILVER_COLUMNS, *[c for c in df.columns if c not in SILVER_COLUMNS])


def calendar_for(spark: SparkSession, df: DataFrame, date_col: str) -> DataFrame:
    """The holiday calendar over the years of ``date_col``, one year of margin each side."""
    span = cal.year_span(df, date_col) or (1970, 1970)
    return cal.holiday_calendar(spark, span[0] - 1, span[1] + 1)


def silver_core(raw: DataFrame, excluded_years=(2020,)) -> DataFrame:
    """Silver rows without calendar features: enough for route means and lookups."""
    return standardize(exclude_years(raw, excluded_years))


def build_silver(bronze: DataFrame, calendar: DataFrame | None = None, excluded_years=(2020,)) -> DataFrame:
    """Bronze to the 23-column Silver table.

    The year filter runs on the raw date first so Parquet can skip row groups;
    the calendar is a broadcast join of at most 366 rows a year.
    """
    spark = bronze.sparkSession
    kept = exclude_years(bronze, excluded_years)
    if calendar is None:
        calendar = calendar_for(spark, kept, "FL_DATE")
    return with_calendar(standardize(kept), calendar)


def fill_defaults(df: DataFrame, skip: tuple = ()) -> DataFrame:
    """NULL text to 'UNKNOWN', NULL or NaN numbers to 0, NULL flags to false."""
    text, numbers, flags = [], [], []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        kind = f.dataType.typeName()
        if kind == "string":
            text.append(f.name)
        elif kind == "boolean":
            flags.append(f.name)
        elif kind in ("integer", "long", "double", "float", "short", "decimal"):
            numbers.append(f.name)
    out = df
    if text:
        out = out.fillna("UNKNOWN", subset=text)
    if numbers:
        out = out.fillna(0, subset=numbers)
    if flags:
        out = out.fillna(False, subset=flags)
    return out


def gold_rows(silver: DataFrame, keep_unlabeled: bool = False, keep: tuple = ()) -> DataFrame:
    """Two Gold rows per Silver row, phases 'in_flight' and 'pre_departure'.

    Defaults are filled first; the pre-departure row never carries ``dep_delay``.
    History drops rows of unknown outcome; live data keeps them with a NULL label.
    """
    base = silver if keep_unlabeled else silver.where(F.col("arrival_delay").isNotNull())
    kept = [F.col(c).alias(f"_keep_{c}") for c in keep]
    labelled = base.select("*", delay_label(F.col("arrival_delay")).alias("label"), *kept)
    filled = fill_defaults(labelled, skip=("label", "arrival_delay") + tuple(f"_keep_{c}" for c in keep))
    features = filled.withColumns({
        "dep_hour": hhmm_to_hour(F.col("crs_dep_time")),
        "arr_hour": hhmm_to_hour(F.col("crs_arr_time")),
    })
    phased = features.withColumn("phase", F.explode(F.array(F.lit("in_flight"), F.lit("pre_departure"))))
    phased = phased.withColumn(
        "dep_delay", F.when(F.col("phase") == "in_flight", F.col("dep_delay")).cast("double"))
    return phased.select(*GOLD_COLUMNS, *[F.col(f"_keep_{c}").alias(c) for c in keep])


def complete_route() -> F.Column:
    """Whether a Silver row knows its distance and scheduled elapsed time."""
    return (F.col("distance").isNotNull() & ~F.isnan("distance")
            & F.col("crs_elapsed_time").isNotNull() & ~F.isnan("crs_elapsed_time"))


def route_stats(silver: DataFrame) -> DataFrame:
    """Per route: mean distance and scheduled elapsed time (1 decimal) over complete rows."""
    return (silver.where(complete_route())
            .groupBy("origin_airport_code", "destination_airport_code")
            .agg(F.round(F.avg("distance"), 1).alias("avg_distance"),
                 F.round(F.avg("crs_elapsed_time"), 1).alias("avg_elapsed_time"),
                 F.count(F.lit(1)).alias("sample_size")))


def airline_names(raw: DataFrame) -> DataFrame:
    """The smallest history name seen for each trimmed, upper-cased airline code.

    Two-letter codes bound this table to a few thousand rows.  A code has few
    names, and a set of them needs no sort of the history, unlike a minimum of texts.
    """
    return (raw.where(F.col("AIRLINE").isNotNull())
            .groupBy(clean_code(F.col("AIRLINE_CODE")).alias("airline_code"))
            .agg(F.array_min(F.collect_set("AIRLINE")).alias("history_name")))


def resolve_airline_name(df: DataFrame, names: DataFrame, code_col: str = "airline_code",
                         out_col: str = "airline_name") -> DataFrame:
    """Add the history name for the code, falling back to the code itself."""
    lookup = names.withColumnRenamed("airline_code", "_name_code")
    joined = df.join(lookup, F.col(code_col) == F.col("_name_code"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("history_name"), F.col(code_col))).drop(
        "_name_code", "history_name")
