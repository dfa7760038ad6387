"""Temperature statistics per country, alone and beside arrivals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.operators.relational import small_or_none

BASELINE_START = _dt.date(1951, 1, 1)
BASELINE_END = _dt.date(1980, 12, 31)


def _dated(temperatures: DataFrame) -> DataFrame:
    return temperatures.filter(F.col("record_date").isNotNull())


def country_monthly_climatology(temperatures: DataFrame) -> DataFrame:
    """Readings, mean, min and max temperature per (country, calendar month)."""
    t = _dated(temperatures).withColumn("month", F.month("record_date").cast("int"))
    return t.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("average_temperature").alias("mean_temperature"),
        F.min("average_temperature").alias("min_temperature"),
        F.max("average_temperature").alias("max_temperature"),
    )


def country_decade_trend(temperatures: DataFrame) -> DataFrame:
    """Mean temperature per (country, decade) and its change from the previous decade present."""
    t = _dated(temperatures).withColumn("decade", (F.floor(F.year("record_date") / 10) * 10).cast("int"))
    per = t.groupBy("country", "decade").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("average_temperature").alias("mean_temperature")
    )
    prev = F.lag("mean_temperature").over(Window.partitionBy("country").orderBy("decade"))
    return per.withColumn("change", F.col("mean_temperature") - prev).select(
        "country", "decade", "readings", "mean_temperature", "change"
    )


def temperature_anomalies(temperatures: DataFrame) -> DataFrame:
    """Each reading minus its country's 1951-1980 mean for the same calendar month."""
    t = _dated(temperatures).withColumn("__m", F.month("record_date"))
    base = (
        t.filter(F.col("record_date").between(F.lit(BASELINE_START), F.lit(BASELINE_END)))
        .groupBy("country", "__m")
        .agg(F.avg("average_temperature").alias("__baseline"))
    )
    # Readings are reference data and the baseline one row per (country,
    # month); the adaptive planner broadcasts the baseline from its size.
    joined = t.join(base, ["country", "__m"], "left")
    return joined.select(
        "country",
        "record_date",
        "average_temperature",
        (F.col("average_temperature") - F.col("__baseline")).alias("anomaly"),
    )


def arrivals_home_climate(silver_arrivals: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Per admission, the mean of all readings of its residence country in its arrival month.

    Readings are first reduced to (upper country, month) sums and counts, so
    the join to arrivals is one small lookup row per key instead of one row
    per historical reading.
    """
    clim = (
        _dated(temperatures)
        .groupBy(F.upper("country").alias("__c"), F.month("record_date").cast("int").alias("__m"))
        .agg(F.count(F.lit(1)).alias("__n"), F.sum("average_temperature").alias("__sum"))
    )
    small = small_or_none(clim)
    arr = silver_arrivals.select("cicid", "residency_country", "month").withColumns(
        {"__c": F.upper("residency_country"), "__m": F.col("month")}
    )
    joined = arr.join(small if small is not None else clim, ["__c", "__m"], "left")
    return joined.select(
        "cicid",
        "residency_country",
        "month",
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("home_readings"),
        (F.col("__sum") / F.col("__n")).alias("home_mean_temperature"),
    )


def temperature_trend_fit(temperatures: DataFrame) -> DataFrame:
    """Least-squares warming trend per country: slope per century, intercept and r2.

    ``t`` is year + (month - 1) / 12.  The fit uses Spark's regression
    aggregates, one grouped pass with partial aggregation; countries with
    fewer than two distinct times are left out.
    """
    t = _dated(temperatures).withColumn(
        "__t", F.year("record_date") + (F.month("record_date") - 1) / F.lit(12.0)
    )
    fit = t.groupBy("country").agg(
        F.count(F.lit(1)).alias("readings"),
        F.var_pop("__t").alias("__var_t"),
        F.regr_slope("average_temperature", "__t").alias("__slope"),
        F.regr_intercept("average_temperature", "__t").alias("intercept"),
        F.regr_r2("average_temperature", "__t").alias("r2"),
    )
    return fit.filter(F.col("__var_t") > 0).select(
        "country", "readings", (F.col("__slope") * 100).alias("slope_per_century"), "intercept", "r2"
    )


def _name_key(name: str) -> Column:
    """A country name without case, ``INVALID`` prefix, text in brackets and needless blanks."""
    bare = F.regexp_replace(F.trim(F.upper(name)), "^INVALID[:,]", "")
    return F.trim(F.regexp_replace(F.regexp_replace(bare, r"\([^)]*\)", ""), " +", " "))


def country_name_crosswalk(labels: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Country codes beside the temperature series of the same country, with the names as stored on both sides.

    ``labels`` has ``format, code, label``; ``temperatures`` a column ``Country``.  Names match when their keys are equal and not
    empty.  What matches nothing gets a row of its own with the other side NULL.
    """
    codes = labels.filter("format = 'country'").select(F.trim("code").alias("code"), "label").distinct()
    series = temperatures.select(F.col("Country").alias("temperature_country")).distinct()
    codes = codes.withColumn("code_key", _name_key("label"))
    series = series.withColumn("series_key", _name_key("temperature_country"))
    matched = F.nullif("code_key", F.lit("")) == F.col("series_key")
    return codes.join(series, matched, "full").select(
        "code", "label", "temperature_country", F.coalesce("code_key", "series_key").alias("match_key"))


def _monthly_means(temperatures: DataFrame, place: Column, name: str) -> DataFrame:
    """``__place, month`` and the mean of all readings of that place in that calendar month, of any year."""
    known = _dated(temperatures).select(place.alias(f"__{name}"), F.month("record_date").alias("month"), "average_temperature")
    return known.groupBy(f"__{name}", "month").agg(F.avg("average_temperature").alias(name))


def home_climate_gap(gold_arrivals: DataFrame, country_temperatures: DataFrame, state_temperatures: DataFrame) -> DataFrame:
    """Per port and month, how much warmer the travellers' home countries are than the port's state.

    ``state_temperatures`` has the state's code as ``country``.  ``compared`` counts the arrivals for which both sides have
    readings.  Arrivals are counted per port, month and country first, and only those counts meet the temperatures.
    """
    counts = gold_arrivals.groupBy(
        "port_code", "month", F.upper("residency_country").alias("__home"), F.col("port_state_or_country").alias("__port")).agg(F.count("*").alias("n"))
    home = _monthly_means(country_temperatures, F.upper("country"), "home")
    port = _monthly_means(state_temperatures, F.col("country"), "port")
    gap = F.col("home") - F.col("port")
    compared = F.sum(F.when(gap.isNotNull(), F.col("n")).otherwise(0))
    return counts.join(home, ["__home", "month"], "left").join(port, ["__port", "month"], "left").groupBy("port_code", "month").agg(
        F.sum("n").alias("arrivals"), compared.alias("compared"), F.try_divide(F.sum(gap * F.col("n")), compared).alias("mean_gap"))
