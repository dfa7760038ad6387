"""Bronze -> silver transforms, as lazy DataFrame -> DataFrame functions.

The jobs in :mod:`terrace.plans.jobs` write these; the analyst queries
compose them directly, so Catalyst sees one plan from the raw scan to the
answer and prunes every column the answer does not need.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from terrace.functions.dates import COMPACT_LAYOUTS, compact_date, iso_date, sas_date
from terrace.functions.numbers import to_decimal, to_int
from terrace.functions.text import split_to_numbers
from terrace.operators.columns import cast_columns, drop_null_rows, rename_columns
from terrace.operators.decode import decode_labels
from terrace.operators.relational import dedup_by_key, resolve_foreign_key, surrogate_key

# Silver arrival columns, in table order, with the raw column each comes from.
IMMIGRATION_COLUMNS = (
    ("cicid", "cicid"),
    ("year", "i94yr"),
    ("month", "i94mon"),
    ("citizenship_country", "i94cit"),
    ("residency_country", "i94res"),
    ("port_code", "i94port"),
    ("arrival_date", "arrdate"),
    ("arrival_mode", "i94mode"),
    ("state", "i94addr"),
    ("departure_date", "depdate"),
    ("age_in_years", "i94bir"),
    ("visa_purpose", "i94visa"),
    ("date_added_to_files", "dtadfile"),
    ("visapost", "visapost"),
    ("occupation", "occup"),
    ("arrival_flag", "entdepa"),
    ("departure_flag", "entdepd"),
    ("update_flag", "entdepu"),
    ("match_flag", "matflag"),
    ("birth_year", "biryear"),
    ("admitted_until", "dtaddto"),
    ("gender", "gender"),
    ("insnum", "insnum"),
    ("airline", "airline"),
    ("admnum", "admnum"),
    ("flight_number", "fltno"),
    ("visa_type", "visatype"),
)
IMMIGRATION_RENAMES = {raw: out for out, raw in IMMIGRATION_COLUMNS if raw != out}
SILVER_IMMIGRATION = tuple(out for out, _ in IMMIGRATION_COLUMNS)

# Raw code columns and the lookup format that decodes each.
CODE_FORMATS = {"i94cit": "country", "i94res": "country", "i94mode": "mode", "i94visa": "visa", "i94addr": "state"}
NUMERIC_CODES = ("i94cit", "i94res", "i94mode", "i94visa")
INT_COLUMNS = {"i94yr": "int", "i94mon": "int", "i94bir": "int", "biryear": "int", "admnum": "bigint"}
ARRIVAL_DATES = {
    "arrdate": sas_date,
    "depdate": sas_date,
    "dtadfile": compact_date,
    "dtaddto": partial(compact_date, layouts=COMPACT_LAYOUTS),
}
# Raw columns that silver stores in another type.
RETYPED_ARRIVALS = ("cicid", *INT_COLUMNS, *ARRIVAL_DATES)


def file_date(arrivals: DataFrame) -> F.Column:
    """The date a raw record was added to the files (NULL when unparsable)."""
    return compact_date(arrivals["dtadfile"])


def raw_columns_for(columns: Sequence[str] | None) -> list[str]:
    """Raw arrival columns (besides ``cicid``) needed for the given silver columns."""
    raw_for = dict(IMMIGRATION_COLUMNS)
    chosen = SILVER_IMMIGRATION if columns is None else columns
    return [raw_for[c] for c in chosen if c != "cicid"]


def keyed_arrivals(arrivals: DataFrame, raw_cols: Sequence[str]) -> DataFrame:
    """Raw arrivals with ``cicid`` cast to int (the dedup key) and the file date parsed."""
    return arrivals.select(
        to_int(arrivals["cicid"], DoubleType()).alias("cicid"),
        *raw_cols,
        file_date(arrivals).alias("__filed"),
    )


def _converted_arrivals(arrivals: DataFrame) -> DataFrame:
    """Arrival columns cast and their dates converted in place; columns that ``arrivals`` lacks are skipped."""
    typed = cast_columns(arrivals, INT_COLUMNS)
    return typed.withColumns({c: convert(c) for c, convert in ARRIVAL_DATES.items() if c in arrivals.columns})


def retyped_arrivals(arrivals: DataFrame) -> DataFrame:
    """Raw arrivals with all retyped columns converted and named as in silver, one row per input row."""
    keyed = arrivals.withColumn("cicid", to_int("cicid", DoubleType()))
    return rename_columns(_converted_arrivals(keyed), IMMIGRATION_RENAMES)


def typed_arrivals(one_per_key: DataFrame, labels: DataFrame, raw_cols: Sequence[str]) -> DataFrame:
    """Cast, convert dates, decode codes and rename: raw columns -> silver columns."""
    typed = _converted_arrivals(one_per_key.drop("__filed"))
    codes = {c: f for c, f in CODE_FORMATS.items() if c in raw_cols}
    if codes:
        typed = decode_labels(typed, labels, codes, numeric=NUMERIC_CODES)
    renamed = rename_columns(typed, IMMIGRATION_RENAMES)
    return renamed.select("cicid", *[IMMIGRATION_RENAMES.get(c, c) for c in raw_cols])


def immigration(
    arrivals: DataFrame,
    labels: DataFrame,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Typed, decoded, renamed arrivals with one row per admission id (``cicid``).

    ``cicid`` is cast to int first and the key is deduplicated on that; for a
    repeated ``cicid`` the row filed last wins (a NULL file date is oldest),
    so a re-sent record replaces the earlier version, and every value comes
    from that one row.  ``columns`` limits the output (``cicid`` is always
    kept) so a query reads and deduplicates only the columns it needs.
    """
    raw_cols = raw_columns_for(columns)
    keyed = keyed_arrivals(arrivals, raw_cols)
    one = dedup_by_key(keyed, ["cicid"], latest_by=F.col("__filed"))
    return typed_arrivals(one, labels, raw_cols)


# Demographic measure columns with their silver types.
MEASURES = (
    ("median_age", "decimal(3,1)"),
    ("male_population", "int"),
    ("female_population", "int"),
    ("total_population", "int"),
    ("number_of_veterans", "int"),
    ("foreign_born", "int"),
    ("average_household_size", "decimal(3,2)"),
)
MEASURE_NAMES = tuple(m for m, _ in MEASURES)


def typed_demographics(demographics: DataFrame) -> DataFrame:
    """Demographics with numeric measures (malformed text NULL) and ``state_name``."""
    typed = cast_columns(demographics, {**dict(MEASURES), "count": "int"})
    return rename_columns(typed, {"state": "state_name"})


def demographics(bronze: DataFrame) -> dict[str, DataFrame]:
    """Normalize demographics into a city dimension, race counts and city measures.

    ``cities`` has one row per input row (the source repeats a city on each
    of its race rows) with a distinct positive ``city_id``;
    ``racial_demographics`` and ``demographics`` carry, per input row, the
    smallest ``city_id`` of the same exact ``(state_code, city)``, or 0 when
    a key part is NULL or has no dimension row.
    """
    typed = typed_demographics(bronze)
    order = ["state_code", "city", "state_name"] + [
        c for c in typed.columns if c not in ("state_code", "city", "state_name")
    ]
    cities = surrogate_key(typed.select(*order), order, "city_id", distinct=False)
    cities_out = cities.select("city_id", "city", "state_code", "state_name")
    with_id = resolve_foreign_key(typed, cities_out, ["state_code", "city"], "city_id", default=0)
    races = with_id.select("city", "race", "count", "city_id")
    measures = with_id.select(*MEASURE_NAMES, "city_id")
    return {"cities": cities_out, "racial_demographics": races, "demographics": measures}


AIRPORT_COLUMNS = (
    "ident",
    "type",
    "name",
    "elevation_ft",
    "continent",
    "iso_country",
    "iso_region",
    "municipality",
    "gps_code",
    "iata_code",
    "local_code",
    "latitude",
    "longitude",
)


def typed_airports(bronze: DataFrame, coordinate_names: Sequence[str] = ("latitude", "longitude")) -> DataFrame:
    """Airports with numeric elevation and the coordinate text split in two doubles, all other columns kept."""
    lat, lon = split_to_numbers("coordinates", ",", 2, 38, 18)
    return cast_columns(bronze, {"elevation_ft": "int"}).withColumns({coordinate_names[0]: lat, coordinate_names[1]: lon})


def airports(bronze: DataFrame, coordinate_names: Sequence[str] = ("latitude", "longitude")) -> DataFrame:
    """Airports with numeric elevation and the coordinate text split in two doubles.

    The first comma-separated item is latitude and the second longitude by
    default (``coordinate_names`` swaps them); each is read as
    decimal(38,18) (at most 18 decimals, rounding half up), then as double.
    """
    return typed_airports(bronze, coordinate_names).select(*AIRPORT_COLUMNS)


TEMPERATURE_COLUMNS = ("record_date", "average_temperature", "average_temperature_uncertainty", "country")


def bronze_temperature_names(raw: DataFrame) -> DataFrame:
    """The temperature source with its headers lower-cased, as bronze stores it."""
    return raw.toDF(*[c.lower() for c in raw.columns])


def typed_temperatures(bronze: DataFrame, precision: int = 5, uncertainty_precision: int = 4) -> DataFrame:
    """Monthly readings as dates and decimals beside the source's columns; what can't be read is NULL."""
    return bronze.withColumns({
        "record_date": iso_date("dt"),
        "average_temperature": to_decimal("averagetemperature", precision, 3),
        "average_temperature_uncertainty": to_decimal("averagetemperatureuncertainty", uncertainty_precision, 3),
    })


def temperatures(bronze: DataFrame, precision: int = 5, uncertainty_precision: int = 4) -> DataFrame:
    """Typed monthly readings; rows whose reading or uncertainty is NULL are dropped.

    Readings are decimal(5,3) and uncertainties decimal(4,3), rounding half
    up, so an uncertainty that rounds to 10 or more does not fit, becomes
    NULL and loses its row.  The decimals are stored as doubles.
    """
    typed = typed_temperatures(bronze, precision, uncertainty_precision)
    kept = drop_null_rows(typed, ["average_temperature", "average_temperature_uncertainty"])
    return kept.select(
        "record_date",
        F.col("average_temperature").cast("double").alias("average_temperature"),
        F.col("average_temperature_uncertainty").cast("double").alias("average_temperature_uncertainty"),
        "country",
    )
