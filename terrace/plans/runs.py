"""Named runs: each function takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the raw tables as ``<name>.parquet``
(arrivals, port_codes, code_labels, codebook_lines, city_demographics,
airport_codes, land_temperatures).  Queries build silver and gold lazily
from the raw tables, so one Catalyst plan runs from the scan to the answer;
jobs write their layers into fresh catalog namespaces and report what they
wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace import functions as fn
from terrace import operators as ops
from terrace.functions import dates
from terrace.operators import graph, learn, sketches
from terrace.operators.decode import label_lookup
from terrace.operators.relational import small_or_none
from terrace.plans import analyst, climate, forecast, gold, history, jobs, places, silver, value_loss
from terrace.plans import arrival_reports as reports
from terrace.session import materialize
from terrace.sources import codebook, sinks
from terrace.sources.catalog import Layers, quote
from terrace.sources.files import RAW_TABLES, raw_table
from terrace.streaming import arrivals as streams


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The raw table ``name`` of the source folder."""
    return raw_table(spark, folder, name)


def silver_arrivals(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Silver arrivals built from the raw tables (optionally only some columns)."""
    return silver.immigration(_raw(spark, folder, "arrivals"), _raw(spark, folder, "code_labels"), columns)


def gold_arrivals(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Gold arrivals built from the raw tables (optionally only some silver columns)."""
    wanted = None if columns is None else list(dict.fromkeys(["cicid", "port_code", *columns]))
    s = silver_arrivals(spark, folder, wanted)
    return gold.immigration(s, gold.port_dimension(_raw(spark, folder, "port_codes")))


def silver_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Silver temperature readings built from the raw table."""
    raw = _raw(spark, folder, "land_temperatures")
    return silver.temperatures(silver.bronze_temperature_names(raw))


def silver_demographic_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three silver demographic tables built from the raw rows."""
    return silver.demographics(_raw(spark, folder, "city_demographics"))


def gold_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Gold demographics through the normalized silver tables, as the jobs build it."""
    parts = silver_demographic_tables(spark, folder)
    return gold.demographics(parts["cities"], parts["racial_demographics"], parts["demographics"])


# ---- analyst queries -------------------------------------------------------


def top_port_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Ten port cities with the most arrivals in gold arrivals."""
    return analyst.top_port_cities(gold_arrivals(spark, folder, ["port_code"]))


def city_population_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Population profile of the five most populous demographic cities."""
    demo = gold.demographics_from_rows(silver.typed_demographics(_raw(spark, folder, "city_demographics")))
    return analyst.city_population_profile(demo, analyst.most_populous_cities(demo, 5))


def home_country_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """First 100 (arrival, home-country reading) pairs by country, newest reading first."""
    arrivals = gold_arrivals(spark, folder, ["month", "residency_country", "arrival_date"])
    return analyst.home_country_temperature(arrivals, silver_temperatures(spark, folder))


def expression_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrival paired with every reading of its residence country in its month."""
    arrivals = gold_arrivals(spark, folder, ["month", "residency_country", "arrival_date"])
    return analyst.expression_join(arrivals, silver_temperatures(spark, folder))


# ---- column operators on the raw tables -----------------------------------

DEMOGRAPHIC_MEASURE_TYPES = {
    "median_age": "double",
    "male_population": "int",
    "female_population": "int",
    "total_population": "int",
    "number_of_veterans": "int",
    "foreign_born": "int",
    "average_household_size": "double",
    "count": "int",
}


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Demographic measures retyped in place; malformed text becomes NULL."""
    return ops.cast_columns(_raw(spark, folder, "city_demographics"), DEMOGRAPHIC_MEASURE_TYPES)


# A rename map with a swap and two names that do not exist (case matters).
TEMPERATURE_RENAMES = {
    "dt": "record_date",
    "AverageTemperature": "AverageTemperatureUncertainty",
    "AverageTemperatureUncertainty": "AverageTemperature",
    "averagetemperature": "x",
    "Station": "y",
}


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature headers renamed at once, including a swap; absent names skipped."""
    return ops.rename_columns(_raw(spark, folder, "land_temperatures"), TEMPERATURE_RENAMES)


def split_table(spark: SparkSession, folder: str) -> DataFrame:
    """Demographics split into distinct cities and race rows, stacked with a ``part`` column."""
    parts = ops.split_table(
        _raw(spark, folder, "city_demographics"),
        {"cities": ["city", "state_code", "state"], "races": ["city", "state_code", "race", "count"]},
        distinct=["cities"],
    )
    cities = parts["cities"].withColumn("part", F.lit("cities"))
    races = parts["races"].withColumn("part", F.lit("races"))
    return ops.union_batches([cities, races]).select("part", "city", "state_code", "state", "race", "count")


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals without ``count`` and ``occup``; a name that does not exist is ignored."""
    return ops.drop_columns(_raw(spark, folder, "arrivals"), ["count", "occup", "nonexistent"])


def add_default_column(spark: SparkSession, folder: str) -> DataFrame:
    """Port lookup with an int ``city_id`` of 0 and a NULL text ``port_note`` appended."""
    ports = ops.add_default_column(_raw(spark, folder, "port_codes"), "city_id", "int", 0)
    return ops.add_default_column(ports, "port_note", "string", None)


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature rows with both a reading and an uncertainty."""
    return ops.drop_null_rows(
        _raw(spark, folder, "land_temperatures"), ["AverageTemperature", "AverageTemperatureUncertainty"]
    )


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival state and port codes with empty strings turned into NULL."""
    arrivals = _raw(spark, folder, "arrivals").select("cicid", "i94addr", "i94port")
    return ops.blank_to_null_columns(arrivals, ["i94addr", "i94port"])


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival country, mode, state and visa codes replaced by their labels."""
    arrivals = _raw(spark, folder, "arrivals").select("cicid", "i94cit", "i94res", "i94mode", "i94addr", "i94visa")
    decoded = ops.decode_labels(
        arrivals, _raw(spark, folder, "code_labels"), silver.CODE_FORMATS, numeric=silver.NUMERIC_CODES
    )
    return decoded.select(
        "cicid",
        F.col("i94cit").alias("citizenship_country"),
        F.col("i94res").alias("residency_country"),
        F.col("i94mode").alias("arrival_mode"),
        F.col("i94addr").alias("state"),
        F.col("i94visa").alias("visa_purpose"),
    )


def _most_populous_raw(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    demo = _raw(spark, folder, "city_demographics").withColumn(
        "total_population", fn.to_int("total_population")
    )
    return analyst.most_populous_cities(demo, n)


def filter_in_ignore_case(spark: SparkSession, folder: str) -> DataFrame:
    """Demographic rows of the five most populous cities, matched on upper-cased names."""
    names = [r["name"] for r in _most_populous_raw(spark, folder).collect()]
    kept = ops.filter_in_ignore_case(_raw(spark, folder, "city_demographics"), "city", names)
    return kept.select("city", "state", "state_code", "race", "count")


TEMPERATURE_TARGET = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("averagetemperature", T.DoubleType()),
        T.StructField("averagetemperatureuncertainty", T.DoubleType()),
        T.StructField("station", T.StringType()),
    ]
)


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures shaped to a target schema: names matched ignoring case, cast, gaps NULL."""
    return ops.conform_to_schema(_raw(spark, folder, "land_temperatures"), TEMPERATURE_TARGET)


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every raw table, repeats included."""
    counts = [
        _raw(spark, folder, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in RAW_TABLES
    ]
    return ops.union_batches(counts)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts and shares for every column of every raw table."""
    return ops.union_batches([ops.column_null_profile(_raw(spark, folder, t), t) for t in RAW_TABLES])


# ---- joins, grouping, keys and ordering ------------------------------------


def enrich_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Port city and state copied onto every arrival by exact port code."""
    arrivals = _raw(spark, folder, "arrivals").select("cicid", "i94port")
    ports = gold.port_dimension(_raw(spark, folder, "port_codes"))
    out = ops.enrich_lookup(
        arrivals, ports, "i94port", "i94_port_code", {"city": "port_city", "state": "port_state_or_country"}
    )
    return out.select("cicid", "i94port", "port_city", "port_state_or_country")


def _city_dimension(demo: DataFrame) -> DataFrame:
    """Distinct non-NULL (state_code, city) numbered by byte order, with the smallest state."""
    ids = ops.surrogate_key(demo, ["state_code", "city"], "city_id")
    names = demo.groupBy("state_code", "city").agg(F.min("state").alias("state_name"))
    return ids.join(names, ["state_code", "city"], "left").select("city_id", "state_code", "city", "state_name")


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Dense city ids over the distinct (state_code, city) pairs of demographics."""
    return _city_dimension(_raw(spark, folder, "city_demographics"))


def resolve_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Race rows with their city's id in place of the natural key; 0 when a key part is NULL."""
    demo = _raw(spark, folder, "city_demographics")
    dim = _city_dimension(demo)
    out = ops.resolve_foreign_key(demo, dim, ["state_code", "city"], "city_id", default=0)
    return out.select("city", "race", "count", "city_id")


def denormalize_join(spark: SparkSession, folder: str) -> DataFrame:
    """Race rows joined with every distinct measure tuple of their (state_code, city)."""
    demo = _raw(spark, folder, "city_demographics").filter(
        F.col("state_code").isNotNull() & F.col("city").isNotNull()
    )
    measure_cols = list(silver.MEASURE_NAMES)
    measures = demo.select("state_code", "city", *measure_cols).distinct()
    races = demo.select("city", "state_code", F.col("state").alias("state_name"), "race", "count")
    joined = races.join(measures, ["state_code", "city"], "inner")
    return joined.select("city", "state_code", "state_name", *measure_cols, "race", "count")


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL state codes counted per group; the NULL group counts 0."""
    return ops.group_count(_raw(spark, folder, "arrivals"), ["i94addr"], "i94addr", "n")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (city, state, state_code) of demographics."""
    return ops.distinct_rows(_raw(spark, folder, "city_demographics"), ["city", "state", "state_code"])


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One whole raw arrival row per distinct ``cicid``."""
    return ops.dedup_by_key(_raw(spark, folder, "arrivals"), ["cicid"])


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest airports, ties by ident."""
    airports = _raw(spark, folder, "airport_codes").select(
        "ident", "name", fn.to_int("elevation_ft").alias("elevation_ft")
    )
    return ops.top_k(airports, "elevation_ft", 10, ["ident"])


TEMPERATURE_SORT = (
    ("country", "asc"),
    ("record_date", "desc"),
    ("average_temperature", "asc"),
    ("average_temperature_uncertainty", "asc"),
)


def sort_limit(spark: SparkSession, folder: str) -> DataFrame:
    """First 100 silver readings by country, newest first, then reading and uncertainty."""
    temps = silver_temperatures(spark, folder).select(
        "country", "record_date", "average_temperature", "average_temperature_uncertainty"
    )
    return ops.sort_limit(temps, TEMPERATURE_SORT, 100)


# ---- scalar functions --------------------------------------------------------


def sas_date(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival and departure day counts as dates."""
    a = _raw(spark, folder, "arrivals")
    return a.select(
        "cicid",
        "arrdate",
        "depdate",
        dates.to_date_of_kind("arrdate", "SAS").alias("arrival_date"),
        dates.to_date_of_kind("depdate", "SAS").alias("departure_date"),
    )


def compact_date(spark: SparkSession, folder: str) -> DataFrame:
    """File and admitted-until dates parsed from their digit-only text."""
    a = _raw(spark, folder, "arrivals")
    return a.select(
        "cicid",
        "dtadfile",
        "dtaddto",
        fn.compact_date("dtadfile").alias("date_added_to_files"),
        fn.compact_date("dtaddto", dates.COMPACT_LAYOUTS).alias("admitted_until"),
    )


def split_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Airport coordinate text split into latitude and longitude."""
    lat, lon = fn.split_to_numbers("coordinates")
    return _raw(spark, folder, "airport_codes").select("ident", lat.alias("latitude"), lon.alias("longitude"))


def to_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature texts as decimal(5,3) and decimal(4,3), rounding half up."""
    t = _raw(spark, folder, "land_temperatures")
    return t.select(
        "dt",
        "Country",
        fn.to_decimal("AverageTemperature", 5, 3).alias("average_temperature"),
        fn.to_decimal("AverageTemperatureUncertainty", 4, 3).alias("average_temperature_uncertainty"),
    )


def code_to_key(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric arrival codes as the integer text lookups use."""
    a = _raw(spark, folder, "arrivals")
    return a.select(
        "cicid",
        fn.code_to_key("i94cit").alias("cit_key"),
        fn.code_to_key("i94res").alias("res_key"),
        fn.code_to_key("i94mode").alias("mode_key"),
        fn.code_to_key("i94visa").alias("visa_key"),
    )


def upper_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct country name with its upper-case match key."""
    countries = _raw(spark, folder, "land_temperatures").select("Country").filter(F.col("Country").isNotNull())
    return countries.distinct().select("Country", fn.upper_key("Country").alias("country_key"))


def month_of(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar month of each temperature reading's date."""
    t = _raw(spark, folder, "land_temperatures")
    return t.select("dt", "Country", fn.month_of("dt").alias("month"))


def codebook_to_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """(format, code, label) rows from the codebook's value blocks."""
    return codebook.lookup_from_lines(_raw(spark, folder, "codebook_lines"))


def split_place_label(spark: SparkSession, folder: str) -> DataFrame:
    """Codebook port labels split at the last comma into city and state or country."""
    return codebook.split_port_labels(codebook_to_lookup(spark, folder))


def port_lookup_from_codebook(spark: SparkSession, folder: str) -> DataFrame:
    """The port dimension derived from the codebook's port block."""
    return codebook.port_lookup_from_codebook(codebook_to_lookup(spark, folder))


# ---- checks -------------------------------------------------------------------

REQUIRED_ARRIVAL_COLUMNS = ("cicid", "i94port", "arrdate", "i94visa", "admnum", "depdate")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated and NULL ``cicid`` values of raw arrivals."""
    return ops.primary_key_violations(_raw(spark, folder, "arrivals"), ["cicid"])


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the arrival columns that must be filled."""
    return ops.null_counts(_raw(spark, folder, "arrivals"), list(REQUIRED_ARRIVAL_COLUMNS))


# ---- dataset jobs ---------------------------------------------------------------

JOB_SOURCES = (
    "arrivals",
    "port_codes",
    "code_labels",
    "city_demographics",
    "airport_codes",
    "land_temperatures",
)


def raw_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The raw tables the jobs read, by name."""
    return {name: _raw(spark, folder, name) for name in JOB_SOURCES}


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the four raw sources in fresh bronze tables; one count row per table."""
    return jobs.bronze_ingest(spark, raw_sources(spark, folder), Layers.isolated("bronze_ingest"))


def port_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The port lookup landed in bronze with blank states as NULL."""
    return jobs.port_dimension(spark, _raw(spark, folder, "port_codes"), Layers.isolated("ports"))


def _built(spark: SparkSession, folder: str, prefix: str, *tables: str) -> Layers:
    """Fresh layers with ``tables`` of bronze loaded; with arrivals come their ports."""
    layers = Layers.isolated(prefix)
    sources = raw_sources(spark, folder)
    jobs.bronze_ingest(spark, sources, layers, tables)
    if "arrivals" in tables:
        jobs.port_dimension(spark, sources["port_codes"], layers)
    return layers


def silver_immigration(spark: SparkSession, folder: str) -> DataFrame:
    """Silver arrivals written (key- and count-checked) from freshly landed bronze."""
    layers = _built(spark, folder, "silver_imm", "arrivals")
    return jobs.silver_immigration(spark, _raw(spark, folder, "code_labels"), layers)


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """The silver city dimension (race counts and measures are written beside it)."""
    layers = _built(spark, folder, "silver_demo", "demographics")
    return jobs.silver_demographics(spark, layers)


def silver_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Silver airports with split coordinates, key-checked on ident."""
    return jobs.silver_airports(spark, _built(spark, folder, "silver_air", "airport_codes"))


def silver_temperatures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver temperatures written from bronze; incomplete readings dropped."""
    table, _dropped = jobs.silver_temperatures(spark, _built(spark, folder, "silver_temp", "global_temperatures"))
    return table


def gold_immigration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold arrivals published from written silver."""
    layers = _built(spark, folder, "gold_imm", "arrivals")
    jobs.silver_immigration(spark, _raw(spark, folder, "code_labels"), layers)
    return jobs.gold_immigration(spark, layers)


def gold_demographics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold demographics published from written silver."""
    layers = _built(spark, folder, "gold_demo", "demographics")
    jobs.silver_demographics(spark, layers)
    return jobs.gold_demographics(spark, layers)


def gold_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Gold cities, airports and temperatures published; one count row per table."""
    layers = _built(spark, folder, "gold_snap", "demographics", "airport_codes", "global_temperatures")
    for job in (jobs.silver_demographics, jobs.silver_airports, jobs.silver_temperatures):
        job(spark, layers)
    return jobs.gold_snapshots(spark, layers, refresh=True)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All three layers dropped and rebuilt; one count row per table."""
    return jobs.full_refresh(spark, raw_sources(spark, folder), Layers.isolated("refresh"))


# Port activity per state: arrivals per port from bronze, then summed per
# state of the port lookup, in two chained SQL steps.
PORT_ACTIVITY_STEPS = (
    "SELECT i94port, count(*) AS arrivals FROM {bronze}.arrivals GROUP BY i94port",
    "SELECT p.state, count(DISTINCT p.i94_port_code) AS ports, sum(a.arrivals) AS arrivals "
    "FROM {previous} a JOIN (SELECT i94_port_code, min_by(state, struct(city, state)) AS state "
    "FROM {bronze}.i94_port_codes GROUP BY i94_port_code) p ON a.i94port = p.i94_port_code GROUP BY p.state",
)


def sql_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per port state computed by chained SQL steps over bronze and written to gold."""
    layers = _built(spark, folder, "sql_steps", "arrivals")
    return jobs.sql_steps(spark, PORT_ACTIVITY_STEPS, layers, layers.table("gold", "port_activity"))


# ---- arrival reports ----------------------------------------------------------


def monthly_arrivals_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions per port and month from gold arrivals."""
    return reports.monthly_arrivals_by_port(gold_arrivals(spark, folder, ["year", "month"]))


def arrivals_by_visa_and_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions and share per visa purpose and travel mode."""
    return reports.arrivals_by_visa_and_mode(silver_arrivals(spark, folder, ["visa_purpose", "arrival_mode"]))


def stay_length_by_visa(spark: SparkSession, folder: str) -> DataFrame:
    """Stay length statistics per visa purpose."""
    cols = ["visa_purpose", "arrival_date", "departure_date"]
    return reports.stay_length_by_visa(silver_arrivals(spark, folder, cols))


def overstay_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions past their admitted-until date as of 2017-06-30."""
    cols = ["port_code", "residency_country", "visa_type", "admitted_until", "departure_date"]
    return reports.overstay_candidates(silver_arrivals(spark, folder, cols))


def residency_country_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Top five residence countries per month."""
    return reports.residency_country_ranking(silver_arrivals(spark, folder, ["month", "residency_country"]))


def age_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions per ten-year age band and gender."""
    return reports.age_band_profile(silver_arrivals(spark, folder, ["age_in_years", "gender"]))


def airline_share_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """Airline shares of each port's admissions."""
    return reports.airline_share_by_port(silver_arrivals(spark, folder, ["port_code", "airline"]))


def daily_arrivals_rolling_week(spark: SparkSession, folder: str) -> DataFrame:
    """Daily admissions per port with a trailing seven-day total."""
    return reports.daily_arrivals_rolling_week(silver_arrivals(spark, folder, ["port_code", "arrival_date"]))


def port_state_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions by port state and city with subtotals and a grand total."""
    return reports.port_state_rollup(gold_arrivals(spark, folder, []))


def late_filed_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Share of admissions filed more than 30 days after arrival, per month."""
    cols = ["month", "arrival_date", "date_added_to_files"]
    return reports.late_filed_arrivals(silver_arrivals(spark, folder, cols))


def unknown_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival codes that no lookup knows, with their frequency."""
    return reports.unknown_code_report(
        _raw(spark, folder, "arrivals"), _raw(spark, folder, "code_labels"), _raw(spark, folder, "port_codes")
    )


def quarantine_invalid_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival rows that break a validity rule, one row per rule broken.

    Writes the clean rows and the quarantine rows to fresh bronze tables and
    checks that clean plus quarantined rows make up the input.
    """
    layers = Layers.isolated("quarantine")
    layers.create(spark)
    quarantine = reports.split_invalid(
        _raw(spark, folder, "arrivals"),
        layers.table("bronze", "arrivals_clean"),
        layers.table("bronze", "arrivals_quarantine"),
    )
    return quarantine


def daily_arrival_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Port days with admissions three or more deviations off the port's mean."""
    return reports.daily_arrival_anomalies(silver_arrivals(spark, folder, ["port_code", "arrival_date"]))


# ---- climate -------------------------------------------------------------------------


def country_monthly_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature statistics per country and calendar month."""
    return climate.country_monthly_climatology(silver_temperatures(spark, folder))


def country_decade_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per country and decade with the change from the decade before."""
    return climate.country_decade_trend(silver_temperatures(spark, folder))


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Readings against their country's 1951-1980 monthly mean."""
    return climate.temperature_anomalies(silver_temperatures(spark, folder))


def arrivals_home_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Long-run mean temperature of each admission's residence country in its arrival month."""
    arrivals = silver_arrivals(spark, folder, ["residency_country", "month"])
    return climate.arrivals_home_climate(arrivals, silver_temperatures(spark, folder))


def temperature_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line warming trend per country."""
    return climate.temperature_trend_fit(silver_temperatures(spark, folder))


# ---- places ------------------------------------------------------------------------


def airports_by_country_type(spark: SparkSession, folder: str) -> DataFrame:
    """Airport counts per country and type, and how many are located."""
    return places.airports_by_country_type(silver.airports(_raw(spark, folder, "airport_codes")))


def port_airport_match(spark: SparkSession, folder: str) -> DataFrame:
    """Airports serving each port's city."""
    ports = gold.port_dimension(_raw(spark, folder, "port_codes"))
    return places.port_airport_match(ports, _raw(spark, folder, "airport_codes"))


def city_foreign_born_share(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-born share per city, ranked within its state."""
    return places.city_foreign_born_share(_raw(spark, folder, "city_demographics"))


# ---- sketches, graphs and models ----------------------------------------------------


def distinct_admissions_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct admission numbers per port."""
    arrivals = _raw(spark, folder, "arrivals").filter(F.col("i94port").isNotNull())
    return sketches.approx_distinct(arrivals, ["i94port"], "admnum", "approx_admissions")


def age_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate age quartiles and 95th percentile per visa purpose."""
    s = silver_arrivals(spark, folder, ["visa_purpose", "age_in_years"]).filter(
        F.col("age_in_years").isNotNull()
    )
    return sketches.approx_quantiles(s, ["visa_purpose"], "age_in_years", [0.25, 0.5, 0.75, 0.95])


def heavy_hitter_ports_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Ports holding at least one percent of all arrival rows."""
    return sketches.heavy_hitters(_raw(spark, folder, "arrivals"), "i94port", 0.01)


def stratified_sample_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable one-percent sample of every port's admissions."""
    return sketches.sample_file_rows(_raw(spark, folder, "arrivals"), 0.01, seed=20160401)


def repeat_visitor_links(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions clustered by shared admission or INS numbers."""
    s = silver_arrivals(spark, folder, ["admnum", "insnum"])
    out = graph.connected_components(s, "cicid", ["admnum", "insnum"])
    return out.select("cicid", F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size"))


def visa_purpose_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Visa purpose predicted for the admissions whose cicid ends in 7, learned from the rest."""
    labels = _raw(spark, folder, "code_labels")
    known = label_lookup(labels).filter(F.col("format") == "visa").select(F.col("label").alias("visa_purpose"))
    cols = ["visa_purpose", "age_in_years", "gender", "residency_country", "port_code", "arrival_mode",
            "airline", "arrival_date", "departure_date", "admitted_until"]
    small = small_or_none(known)
    s = silver_arrivals(spark, folder, cols).join(small if small is not None else known, "visa_purpose", "left_semi")
    # Read several times while the model is fitted, so all cores get a share, however few files the rows come from.
    features = materialize(learn.visa_features(s).repartition("cicid"))
    holdout = F.col("cicid") % 10 == 7
    return learn.train_and_predict(features.filter(~holdout), features.filter(holdout))


# ---- streams ---------------------------------------------------------------------------


def _arrival_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.read_arrival_files(spark, f"{folder}/arrivals.parquet*")  # one file or a folder of part files


def arrivals_stream_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver arrivals kept current by a stream over the raw arrival files."""
    layers = Layers.isolated("stream_silver")
    layers.create(spark)
    table = layers.table("silver", "immigration")
    result = streams.silver_stream(_arrival_stream(spark, folder), _raw(spark, folder, "code_labels"))
    streams.append_to_table(result, table, streams.stream_checkpoint(spark, "silver")).awaitTermination()
    return spark.table(quote(table))


def arrivals_stream_port_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running distinct admissions per port and month from the arrival stream."""
    layers = Layers.isolated("stream_ports")
    layers.create(spark)
    table = layers.table("gold", "port_month_counts")
    result = streams.port_month_counts(_arrival_stream(spark, folder))
    streams.replace_table_each_batch(result, table, streams.stream_checkpoint(spark, "ports")).awaitTermination()
    return spark.table(quote(table))


def arrivals_stream_daily_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct admissions per arrival day and port from the stream; late rows count."""
    layers = Layers.isolated("stream_daily")
    layers.create(spark)
    table = layers.table("gold", "daily_port_counts")
    result = streams.daily_port_counts(_arrival_stream(spark, folder))
    streams.replace_table_each_batch(result, table, streams.stream_checkpoint(spark, "daily")).awaitTermination()
    return spark.table(quote(table))


# ---- checks and snapshots over whole tables --------------------------------------


def check_count_expected(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """The number of arrivals compared with ``n``; without it, with the number counted just before."""
    arrivals = _raw(spark, folder, "arrivals")
    return ops.check_count_expected(arrivals, arrivals.count() if n is None else n)


def materialize_view(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of countries starting with B stored as a snapshot; a later
    different query under the same name leaves it unchanged."""
    layers = Layers.isolated("snapshot")
    layers.create(spark)
    temps = _raw(spark, folder, "land_temperatures")
    name = layers.table("gold", "b_countries")
    sinks.materialize_view(temps.filter(F.col("Country").startswith("B")), name)
    return sinks.materialize_view(temps.filter(F.col("Country").startswith("C")), name)


# ---- further arrival reports -----------------------------------------------------


def arrivals_by_address_state(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions per destination state and month, with each state's monthly share."""
    return reports.arrivals_by_address_state(silver_arrivals(spark, folder, ["state", "month"]))


def port_season_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each port's admissions, active months and peak month."""
    return reports.port_season_profile(silver_arrivals(spark, folder, ["port_code", "month"]))


def repeat_visitor_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each residence country's admissions made by repeat visitors."""
    s = silver_arrivals(spark, folder, ["residency_country", "admnum", "insnum"])
    clusters = graph.connected_components(s.select("cicid", "admnum", "insnum"), "cicid", ["admnum", "insnum"])
    return reports.repeat_visitor_share(s, clusters.withColumnRenamed("component_size", "cluster_size"))


def visitors_present_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors present in each state at the end of every day on which that changed."""
    return reports.visitors_present_daily(silver_arrivals(spark, folder, ["state", "arrival_date", "departure_date"]))


def port_arrivals_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each port's daily arrivals forecast for the last four weeks of the data from the days before them."""
    return forecast.port_arrivals_forecast(gold_arrivals(spark, folder, ["arrival_date"]))


# ---- record history and checks of what silver loses -------------------------------


def admission_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every raw admission record with the period in which it was valid."""
    return history.admission_versions(_raw(spark, folder, "arrivals"))


def silver_value_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Source values per silver column that silver cannot read."""
    tables = ("arrivals", "city_demographics", "airport_codes", "land_temperatures")
    return value_loss.silver_value_loss(*(_raw(spark, folder, t) for t in tables))


def country_name_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Country codes matched to temperature series by name, with what stays unmatched on either side."""
    return climate.country_name_crosswalk(_raw(spark, folder, "code_labels"), _raw(spark, folder, "land_temperatures"))


# ---- arrivals beside reference data --------------------------------------------------


def home_climate_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How much warmer the travellers' home countries are than the port's state, per port and month."""
    states = _raw(spark, folder, "state_temperatures").withColumnRenamed("StateCode", "Country")
    return climate.home_climate_gap(
        gold_arrivals(spark, folder, ["month", "residency_country"]), silver_temperatures(spark, folder),
        silver.temperatures(silver.bronze_temperature_names(states)))


def visitors_per_resident(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per thousand residents of every port city."""
    return places.visitors_per_resident(gold_arrivals(spark, folder, []), _raw(spark, folder, "port_city_demographics"))


def lookup_codebook_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and labels on which the lookup tables and the codebook differ."""
    return codebook.lookup_differences(codebook_to_lookup(spark, folder), _raw(spark, folder, "code_labels"), _raw(spark, folder, "port_codes"))


def delivery_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """New values and shifts in the mix of every monthly delivery of arrivals."""
    return reports.delivery_drift(_raw(spark, folder, "arrivals"))
