"""Forecast daily arrivals per port.

One model for all ports: a port's level, in which recent days weigh more, times the share that each
day of the week has over all ports.  How fast old days fade, and whether the day of the week counts, is
chosen by a trial on the last days that may be learned from, with the plain mean of those days as one of the choices.
Everything is worked out on counts per port and day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.session import materialize

# Days in which a past day loses half its weight.
HALF_LIVES = (7, 14, 28, 56, 112)


def _levels(counts: DataFrame, until: date, first: date, horizon: int) -> DataFrame:
    """``port_code, level, baseline`` from the days before ``until``: one level per half-life, the mean of the last ``horizon`` days first."""
    age = F.date_diff(F.lit(until), F.col("arrival_date"))
    days = (until - first).days
    recent = F.sum(F.when(age <= horizon, F.col("n")).otherwise(0)) / horizon
    faded = [
        F.sum(F.col("n") * F.pow(F.lit(0.5), age / half)) / sum(0.5 ** (a / half) for a in range(1, days + 1))
        for half in HALF_LIVES
    ]
    past = counts.filter(F.col("arrival_date") < F.lit(until))
    return past.groupBy("port_code").agg(F.array(recent, *faded).alias("level"), recent.alias("baseline"))


def _weekdays(counts: DataFrame, until: date, horizon: int) -> list[float]:
    """How busy each day of the week is over all ports, 1 being the mean, in the last two horizons before ``until``."""
    start = until - timedelta(days=2 * horizon)
    recent = counts.filter((F.col("arrival_date") >= F.lit(start)) & (F.col("arrival_date") < F.lit(until)))
    found = {r["day"]: r["n"] for r in recent.groupBy(F.weekday("arrival_date").alias("day")).agg(F.sum("n").alias("n")).collect()}
    total = sum(found.values())
    return [7 * found.get(day, 0) / total if total else 1.0 for day in range(7)]


def _days(counts: DataFrame, until: date, first: date, horizon: int) -> DataFrame:
    """A row for every port and each of the ``horizon`` days from ``until`` on, with the actual number and all ``choices`` of a forecast."""
    ports = _levels(counts, until, first, horizon)
    weekdays = F.array(*map(F.lit, _weekdays(counts, until, horizon)))
    last = until + timedelta(days=horizon - 1)
    days = ports.withColumn("arrival_date", F.explode(F.sequence(F.lit(until), F.lit(last))))
    factor = F.get(weekdays, F.weekday("arrival_date"))
    choices = F.concat("level", F.transform("level", lambda x: x * factor))
    return days.withColumn("choices", choices).join(counts, ["port_code", "arrival_date"], "left").withColumn("actual", F.coalesce("n", F.lit(0)))


def _error(choice: Column) -> Column:
    return F.sum(F.pow(choice - F.col("actual"), F.lit(2)))


def port_arrivals_forecast(arrivals: DataFrame, horizon: int = 28) -> DataFrame:
    """``port_code, arrival_date, actual, predicted, baseline`` for the last ``horizon`` days and every port known before them.

    Only earlier days are learned from.  ``baseline`` is the port's mean over the ``horizon`` days before the test.
    Rows without a port or a date don't count; without an earlier day there is no forecast and no row.
    """
    known = arrivals.filter("port_code is not null and arrival_date is not null")
    counts = materialize(known.groupBy("port_code", "arrival_date").agg(F.count("*").alias("n")))
    first, last = counts.agg(F.min("arrival_date"), F.max("arrival_date")).first()
    start = (last or date(1970, 1, 1)) - timedelta(days=horizon - 1)
    first = min(first or start, start)
    best, trial = 0, start - timedelta(days=horizon)
    if (trial - first).days >= horizon:
        n_choices = 2 * (len(HALF_LIVES) + 1)
        errors = _days(counts, trial, first, horizon).agg(*(_error(F.get("choices", F.lit(i))) for i in range(n_choices))).first()
        best = min(range(n_choices), key=lambda i: (errors[i], i)) if errors[0] is not None else 0
    return _days(counts, start, first, horizon).select(
        "port_code", "arrival_date", "actual", F.round(F.get("choices", F.lit(best)), 6).alias("predicted"), "baseline")
