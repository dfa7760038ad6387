"""Source values that silver cannot read and turns into NULL; row counts don't show them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.relational import union_batches
from terrace.plans import silver

ORIGINAL = "__source"
# Silver columns that are retyped, with the source column of each.
ARRIVAL_COLUMNS = {out: raw for out, raw in silver.IMMIGRATION_COLUMNS if raw in silver.RETYPED_ARRIVALS}
AIRPORT_COLUMNS = {"elevation_ft": "elevation_ft", "latitude": "coordinates", "longitude": "coordinates"}
TEMPERATURE_COLUMNS = {
    "record_date": "dt", "average_temperature": "averagetemperature", "average_temperature_uncertainty": "averagetemperatureuncertainty"}


def lost_values(converted: DataFrame, columns: Mapping[str, str], table_name: str) -> DataFrame:
    """``table_name, column_name, filled, lost, lost_share`` of each silver column in ``columns``, in one scan.

    ``converted`` has the silver columns, and the row it was made from in the struct ``__source``.
    """
    aggs = []
    for i, (out, raw) in enumerate(columns.items()):
        was = F.col(ORIGINAL).getField(raw).isNotNull()
        aggs += [F.count_if(was).alias(f"filled_{i}"), F.count_if(was & F.col(out).isNull()).alias(f"lost_{i}")]
    rows = F.array(*(
        F.struct(F.lit(out).alias("column_name"), F.col(f"filled_{i}").alias("filled"), F.col(f"lost_{i}").alias("lost"))
        for i, out in enumerate(columns)))
    return converted.agg(*aggs).select(F.explode(rows).alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.*", F.try_divide("c.lost", "c.filled").alias("lost_share"))


def _with_source(df: DataFrame) -> DataFrame:
    return df.withColumn(ORIGINAL, F.struct("*"))


def silver_value_loss(arrivals: DataFrame, demographics: DataFrame, airports: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Losses of every retyped silver column, over all source rows, repeats included.

    The conversions are those of the silver jobs themselves.
    """
    people = silver.typed_demographics(_with_source(demographics))
    counts = {"count": "count"}
    return union_batches([
        lost_values(silver.retyped_arrivals(_with_source(arrivals)), ARRIVAL_COLUMNS, "immigration"),
        lost_values(people, {m: m for m in silver.MEASURE_NAMES}, "demographics"),
        lost_values(people, counts, "racial_demographics"),
        lost_values(silver.typed_airports(_with_source(airports)), AIRPORT_COLUMNS, "airport_codes"),
        lost_values(silver.typed_temperatures(_with_source(silver.bronze_temperature_names(temperatures))), TEMPERATURE_COLUMNS, "global_temperatures"),
    ])
