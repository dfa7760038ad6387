"""Airports, ports and cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.numbers import to_int
from terrace.operators.relational import small_or_none


def airports_by_country_type(silver_airports: DataFrame) -> DataFrame:
    """Airports per (iso_country, type) and how many have both coordinates."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return silver_airports.groupBy("iso_country", "type").agg(
        F.count(F.lit(1)).alias("airports"), F.count_if(located).alias("located")
    )


def port_airport_match(ports: DataFrame, airports: DataFrame) -> DataFrame:
    """Per distinct port row: airports serving its city, large ones, and the smallest ident.

    An airport serves a port when the upper-cased, trimmed municipality and
    city match and ``iso_region`` ends in ``-<state>``.  The join is an
    equi-join on the city key; the few port rows are broadcast when proven
    small, so airports are not shuffled.
    """
    port_rows = ports.select("i94_port_code", "city", "state").distinct()
    p = port_rows.filter(F.col("state").isNotNull()).withColumn("__key", F.upper(F.trim("city")))
    a = airports.select(
        F.upper(F.trim("municipality")).alias("__key"), "iso_region", "type", "ident"
    ).filter(F.col("__key").isNotNull())
    small = small_or_none(p)
    matched = a.join(small if small is not None else p, "__key").filter(
        F.col("iso_region").endswith(F.concat(F.lit("-"), F.col("state")))
    )
    served = matched.groupBy("i94_port_code", "city", "state").agg(
        F.count(F.lit(1)).alias("airports"),
        F.count_if(F.col("type") == "large_airport").alias("large_airports"),
        F.min("ident").alias("first_ident"),
    )
    keys = ["i94_port_code", "city", "state"]
    renamed = served.select(*[F.col(k).alias(f"__s_{k}") for k in keys], "airports", "large_airports", "first_ident")
    cond = [F.col(k).eqNullSafe(F.col(f"__s_{k}")) for k in keys]
    joined = port_rows.join(renamed, cond, "left")
    return joined.select(
        *keys,
        F.coalesce(F.col("airports"), F.lit(0)).alias("airports"),
        F.coalesce(F.col("large_airports"), F.lit(0)).alias("large_airports"),
        "first_ident",
    )


def city_foreign_born_share(demographics: DataFrame) -> DataFrame:
    """Foreign-born share of each city's population, ranked within its state code."""
    cities = (
        demographics.filter(F.col("state_code").isNotNull() & F.col("city").isNotNull())
        .groupBy("state_code", "city")
        .agg(
            F.max(to_int("total_population")).alias("total_population"),
            F.max(to_int("foreign_born")).alias("foreign_born"),
        )
    )
    share = F.when(F.col("total_population") != 0, F.col("foreign_born") / F.col("total_population"))
    ranked = cities.withColumn("share", share).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("state_code").orderBy(F.col("share").desc_nulls_last(), F.col("city"))
        ),
    )
    return ranked.select("state_code", "city", "total_population", "foreign_born", "share", "rank")


def visitors_per_resident(gold_arrivals: DataFrame, demographics: DataFrame) -> DataFrame:
    """Arrivals of each city beside its population, ranked by arrivals.

    Cities match by trimmed, upper-cased name and exact state.  A city that the demographics don't have keeps its row.
    """
    def city(name: str, state: str) -> list[Column]:
        return [F.upper(F.trim(name)).alias("city"), F.col(state).alias("state_code")]

    visits = gold_arrivals.groupBy(*city("port_city", "port_state_or_country")).agg(F.count("*").alias("arrivals"))
    people = demographics.groupBy(*city("city", "state_code")).agg(
        F.max(to_int("total_population")).alias("total_population"), F.max(to_int("foreign_born")).alias("foreign_born"))
    # One row per city: few enough to be ranked in one place.
    ranked = visits.dropna(subset=["city", "state_code"]).withColumn("visit_rank", F.rank().over(Window.orderBy(F.desc("arrivals"))))
    return ranked.join(people, ["city", "state_code"], "left").select(
        "city", "state_code", "arrivals", "total_population", "foreign_born",
        F.try_divide(1000 * F.col("arrivals"), F.col("total_population")).alias("arrivals_per_1000"), "visit_rank")
