"""Silver -> gold transforms: denormalized tables for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.text import blank_to_null
from terrace.operators.relational import enrich_lookup
from terrace.plans.silver import MEASURE_NAMES, SILVER_IMMIGRATION

GOLD_IMMIGRATION = SILVER_IMMIGRATION + ("port_city", "port_state_or_country")
GOLD_DEMOGRAPHICS = MEASURE_NAMES + ("city", "state_code", "state_name", "race", "count")


def port_dimension(port_codes: DataFrame) -> DataFrame:
    """The port lookup as bronze stores it: rows unchanged except ``''`` states become NULL."""
    return port_codes.select("i94_port_code", "city", blank_to_null("state").alias("state"))


def immigration(silver: DataFrame, ports: DataFrame) -> DataFrame:
    """Silver arrivals with the port's city and state or country appended.

    Ports match ``port_code`` exactly.  The lookup is made unique first, so the
    row count never changes; no match leaves both new columns NULL.
    """
    enriched = enrich_lookup(
        silver,
        ports,
        fact_key="port_code",
        lookup_key="i94_port_code",
        columns={"city": "port_city", "state": "port_state_or_country"},
    )
    keep = [c for c in silver.columns] + ["port_city", "port_state_or_country"]
    return enriched.select(*keep)


def demographics(cities: DataFrame, races: DataFrame, measures: DataFrame) -> DataFrame:
    """City measures beside race counts, one table.

    Measures join their city on ``city_id`` (id 0 matches nothing and
    vanishes); race rows then join that city by name only, exactly as the
    published table has always been defined, so same-named cities in
    different states share race rows.
    """
    city = cities.select(
        F.col("city_id").alias("__cid"), F.col("city").alias("__city"), "state_code", "state_name"
    )
    m = measures.join(city, measures["city_id"] == F.col("__cid"), "inner")
    r = races.select(F.col("city").alias("__race_city"), "race", "count")
    joined = m.join(r, F.col("__city") == F.col("__race_city"), "inner")
    return joined.select(
        *MEASURE_NAMES, F.col("__city").alias("city"), "state_code", "state_name", "race", "count"
    )


def demographics_from_rows(typed: DataFrame) -> DataFrame:
    """The gold demographics rows computed straight from typed input rows.

    Equivalent to normalizing and joining back (:func:`demographics`): a row
    with a full (state_code, city) key keeps its measures, takes the state
    name of its key's first dimension row (the smallest, NULL last), and
    meets every race row of a same-named city.  Needing no ids, it skips the
    numbering pass; analyst queries use it.
    """
    keyed = typed.filter(F.col("state_code").isNotNull() & F.col("city").isNotNull())
    names = keyed.groupBy("state_code", "city").agg(F.min("state_name").alias("__state_name"))
    m = keyed.join(names, ["state_code", "city"]).select(
        *MEASURE_NAMES, "city", "state_code", F.col("__state_name").alias("state_name")
    )
    r = typed.select(F.col("city").alias("__race_city"), "race", "count")
    joined = m.join(r, F.col("city") == F.col("__race_city"))
    return joined.select(*GOLD_DEMOGRAPHICS)
