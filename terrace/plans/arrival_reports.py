"""Reports over silver and gold arrivals.

All of them aggregate first (with Spark's map-side partial aggregation) and
apply any window only to the aggregated rows, so a port or country that
holds a large share of the arrivals never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from terrace.functions.dates import compact_date
from terrace.functions.numbers import code_to_key
from terrace.operators.decode import label_lookup
from terrace.operators.quality import CheckFailed
from terrace.sources.catalog import quote, write_table


def _rows():
    return F.count(F.lit(1))


def monthly_arrivals_by_port(gold_arrivals: DataFrame) -> DataFrame:
    """Admissions per (port_code, year, month), with the port's city."""
    return gold_arrivals.groupBy("port_code", "year", "month").agg(
        F.min("port_city").alias("port_city"), _rows().alias("arrivals")
    ).select("port_code", "year", "month", "port_city", "arrivals")


def _with_share(counts: DataFrame, partition: list[str]) -> DataFrame:
    """``share`` = arrivals / total arrivals of the partition (all rows when empty)."""
    w = Window.partitionBy(*partition)
    return counts.withColumn("share", F.col("arrivals") / F.sum("arrivals").over(w))


def arrivals_by_visa_and_mode(silver_arrivals: DataFrame) -> DataFrame:
    """Admissions per (visa_purpose, arrival_mode) and their share of all admissions.

    The share's window runs over the few aggregated combinations only.
    """
    counts = silver_arrivals.groupBy("visa_purpose", "arrival_mode").agg(_rows().alias("arrivals"))
    return _with_share(counts, [])


def stay_length_by_visa(silver_arrivals: DataFrame) -> DataFrame:
    """Trips, mean, median and longest stay in days per visa purpose.

    The median is exact; Spark's percentile keeps one counter per distinct
    stay length, which is bounded by the span of dates, not by the rows.
    """
    stays = silver_arrivals.select(
        "visa_purpose", F.datediff("departure_date", "arrival_date").alias("stay")
    ).filter(F.col("stay").isNotNull() & (F.col("stay") >= 0))
    return stays.groupBy("visa_purpose").agg(
        _rows().alias("trips"),
        F.avg("stay").alias("mean_stay"),
        F.percentile(F.col("stay"), F.lit(0.5)).alias("median_stay"),
        F.max("stay").alias("max_stay"),
    )


DEFAULT_AS_OF = _dt.date(2017, 6, 30)


def overstay_candidates(silver_arrivals: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Admissions that left after their admitted-until date or had not left by ``as_of``."""
    until = F.col("admitted_until")
    dep = F.col("departure_date")
    left_late = dep.isNotNull() & (dep > until)
    still_here = dep.isNull() & (F.lit(as_of) > until)
    over = F.datediff(F.coalesce(dep, F.lit(as_of)), until)
    return silver_arrivals.filter(until.isNotNull() & (left_late | still_here)).select(
        "cicid", "port_code", "residency_country", "visa_type", "admitted_until", "departure_date",
        over.alias("days_over"),
    )


def residency_country_ranking(silver_arrivals: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` residence countries per month by admissions (ties by name)."""
    counts = (
        silver_arrivals.filter(F.col("month").isNotNull() & F.col("residency_country").isNotNull())
        .groupBy("month", "residency_country")
        .agg(_rows().alias("arrivals"))
    )
    w = Window.partitionBy("month").orderBy(F.col("arrivals").desc(), F.col("residency_country"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("month", "rank", "residency_country", "arrivals")


def age_band_profile(silver_arrivals: DataFrame) -> DataFrame:
    """Admissions per ten-year age band (0-119, else NULL) and gender."""
    age = F.col("age_in_years")
    band = F.when(age.between(0, 119), (F.floor(age / 10) * 10).cast("int"))
    return silver_arrivals.groupBy(band.alias("age_band"), F.col("gender")).agg(_rows().alias("arrivals"))


def airline_share_by_port(silver_arrivals: DataFrame) -> DataFrame:
    """Each airline's share of a port's admissions (rows with both known)."""
    counts = (
        silver_arrivals.filter(F.col("port_code").isNotNull() & F.col("airline").isNotNull())
        .groupBy("port_code", "airline")
        .agg(_rows().alias("arrivals"))
    )
    return _with_share(counts, ["port_code"])


def daily_counts(silver_arrivals: DataFrame) -> DataFrame:
    """Admissions per (port_code, arrival_date), both known."""
    return (
        silver_arrivals.filter(F.col("port_code").isNotNull() & F.col("arrival_date").isNotNull())
        .groupBy("port_code", "arrival_date")
        .agg(_rows().alias("arrivals"))
    )


def daily_arrivals_rolling_week(silver_arrivals: DataFrame) -> DataFrame:
    """Daily admissions per port and the total over that day and the six before it."""
    daily = daily_counts(silver_arrivals).withColumn("__day", F.unix_date("arrival_date"))
    week = Window.partitionBy("port_code").orderBy("__day").rangeBetween(-6, 0)
    return daily.select("port_code", "arrival_date", "arrivals", F.sum("arrivals").over(week).alias("week_arrivals"))


def port_state_rollup(gold_arrivals: DataFrame) -> DataFrame:
    """Admissions per (state or country, city), per state, and in total.

    One ROLLUP aggregation; the grouping id tells a subtotal's NULL apart
    from a NULL value: level 0 rows are (state, city) groups, level 1 the
    state subtotals, level 2 the grand total.
    """
    rolled = gold_arrivals.rollup("port_state_or_country", "port_city").agg(
        _rows().alias("arrivals"), F.grouping_id().alias("__gid")
    )
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).otherwise(2)
    return rolled.select(level.alias("level"), "port_state_or_country", "port_city", "arrivals")


def late_filed_arrivals(silver_arrivals: DataFrame, days: int = 30) -> DataFrame:
    """Per arrival month: rows, rows filed more than ``days`` after arrival, and their share."""
    late = F.coalesce(F.datediff("date_added_to_files", "arrival_date") > days, F.lit(False))
    counts = (
        silver_arrivals.filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(_rows().alias("total"), F.count_if(late).alias("late"))
    )
    return counts.withColumn("late_share", F.col("late") / F.col("total"))


# Raw arrival code columns, the lookup format each is checked against, and
# whether it is a numeric code (compared as integer text).
CODE_COLUMNS = (
    ("i94cit", "country", True),
    ("i94res", "country", True),
    ("i94mode", "mode", True),
    ("i94visa", "visa", True),
    ("i94addr", "state", False),
)


def unknown_code_report(arrivals: DataFrame, labels: DataFrame, ports: DataFrame) -> DataFrame:
    """Codes in raw arrivals that no lookup knows, with their row counts.

    The six code columns are unpivoted into (column_name, code) and counted
    in one pass over arrivals with map-side combining; only the few
    distinct codes are then anti-joined against the lookups.  NULLs are
    skipped.
    """
    entries = []
    for column, _fmt, numeric in CODE_COLUMNS:
        code = code_to_key(column) if numeric else F.col(column)
        entries.append(F.struct(F.lit(column).alias("column_name"), code.alias("code")))
    entries.append(F.struct(F.lit("i94port").alias("column_name"), F.col("i94port").alias("code")))
    stacked = arrivals.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*")
    counts = stacked.filter(F.col("code").isNotNull()).groupBy("column_name", "code").agg(_rows().alias("rows"))
    lookup = label_lookup(labels)
    known = [
        lookup.filter(F.col("format") == fmt).select(F.lit(column).alias("column_name"), "code")
        for column, fmt, _ in CODE_COLUMNS
    ]
    known.append(ports.select(F.lit("i94port").alias("column_name"), F.col("i94_port_code").alias("code")))
    known_codes = known[0]
    for k in known[1:]:
        known_codes = known_codes.unionByName(k)
    # Both sides are a few distinct codes, so no fact rows cross the network here.
    return counts.join(known_codes.distinct(), ["column_name", "code"], "left_anti")


def arrival_rules():
    """Validity rules of raw arrivals: (name, broken-when, offending value as text)."""
    bir = F.col("i94bir")
    return (
        ("null_port", F.col("i94port").isNull(), F.col("i94port")),
        ("bad_departure", F.col("depdate") < F.col("arrdate"), F.col("depdate").cast("string")),
        ("bad_age", bir.isNull() | (bir < 0) | (bir > 120), bir.cast("string")),
        ("bad_file_date", compact_date("dtadfile").isNull(), F.col("dtadfile")),
    )


def flag_invalid(arrivals: DataFrame) -> DataFrame:
    """Raw arrivals with ``__broken``: an array of (rule, value) for every rule the row breaks."""
    checks = [
        F.when(F.coalesce(broken, F.lit(False)), F.struct(F.lit(name).alias("rule"), value.alias("value")))
        for name, broken, value in arrival_rules()
    ]
    return arrivals.withColumn("__broken", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """One row per (arrival row, broken rule): cicid, rule, offending value."""
    return flagged.select("cicid", F.explode("__broken").alias("__b")).select("cicid", "__b.rule", "__b.value")


def clean_rows(flagged: DataFrame) -> DataFrame:
    """Arrival rows that break no rule, with their original columns."""
    return flagged.filter(F.size("__broken") == 0).drop("__broken")


def split_invalid(arrivals: DataFrame, clean_table: str, quarantine_table: str) -> DataFrame:
    """Write clean arrivals onward and broken ones to quarantine; check they add up.

    The quarantine write observes how many rows it takes and how many rules they break.
    Both written tables are then counted: the quarantine has to hold every broken
    rule, and clean rows and quarantined rows together have to be as many as ``arrivals`` has.
    Returns the quarantine table (one row per row and broken rule).
    """
    spark = arrivals.sparkSession
    seen = Observation("quarantine_split")
    broken = flag_invalid(arrivals).filter(F.size("__broken") > 0).observe(
        seen, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.size("__broken")), F.lit(0)).alias("rules")
    )
    write_table(clean_rows(flag_invalid(arrivals)), clean_table)
    write_table(quarantine_rows(broken), quarantine_table)
    quarantined = seen.get
    clean, rules, rows = (df.count() for df in (spark.table(quote(clean_table)), spark.table(quote(quarantine_table)), arrivals))
    if rules != quarantined["rules"]:
        raise CheckFailed(f"the quarantine holds {rules} of {quarantined['rules']} broken rules")
    if clean + quarantined["rows"] != rows:
        raise CheckFailed(f"clean {clean} + quarantined {quarantined['rows']} rows != {rows} input rows")
    return spark.table(quote(quarantine_table))


def daily_arrival_anomalies(silver_arrivals: DataFrame, threshold: int = 3, min_days: int = 30) -> DataFrame:
    """Days whose admissions are ``threshold`` or more standard deviations off the port's mean.

    Per-port statistics come from a grouped aggregation over the daily
    counts and are joined back, so no window spans a whole port; both join
    sides are aggregates (ports x days and ports).  The threshold test is
    exact: with n days, S the sum and Q the sum of squares of the counts,
    |c - mean| >= t * sd  <=>  (n*c - S)^2 >= t^2 * (n*Q - S^2), evaluated
    on integers, so a day exactly at the threshold is never lost to rounding.
    """
    exact = "decimal(38,0)"
    daily = daily_counts(silver_arrivals)
    stats = daily.groupBy("port_code").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("arrivals").alias("__s"),
        F.sum(F.col("arrivals").cast(exact) * F.col("arrivals").cast(exact)).alias("__q"),
        F.avg("arrivals").alias("__mean"),
        F.stddev_pop("arrivals").alias("__sd"),
    )
    n, total, squares = (F.col("__n").cast(exact), F.col("__s").cast(exact), F.col("__q").cast(exact))
    spread_n2 = n * squares - total * total
    stats = stats.filter((F.col("__n") >= min_days) & (spread_n2 > 0))
    joined = daily.join(stats, "port_code")
    gap = n * F.col("arrivals").cast(exact) - total
    far = gap * gap >= F.lit(threshold * threshold).cast(exact) * spread_n2
    z = (F.col("arrivals") - F.col("__mean")) / F.col("__sd")
    return joined.filter(far).select("port_code", "arrival_date", "arrivals", z.alias("z"))


def arrivals_by_address_state(silver_arrivals: DataFrame) -> DataFrame:
    """Admissions per state of address (decoded) and month, with the state's share of its month.

    Shows where travellers head within the country over the year; rows with
    no month are left out, a missing state is a group of its own.
    """
    counts = (
        silver_arrivals.filter(F.col("month").isNotNull())
        .groupBy("state", "month")
        .agg(_rows().alias("arrivals"))
    )
    return _with_share(counts, ["month"]).select("state", "month", "arrivals", "share")


def port_season_profile(silver_arrivals: DataFrame) -> DataFrame:
    """Per port: admissions, months with any arrival, and the peak month with its share.

    The peak is the month with most admissions (ties to the earlier month).
    Months are counted per port first, so the ranking window sees at most
    twelve rows per port however busy it is.
    """
    monthly = (
        silver_arrivals.filter(F.col("port_code").isNotNull() & F.col("month").isNotNull())
        .groupBy("port_code", "month")
        .agg(_rows().alias("arrivals"))
    )
    per_port = Window.partitionBy("port_code")
    ranked = monthly.select(
        "port_code",
        "month",
        "arrivals",
        F.sum("arrivals").over(per_port).alias("total"),
        F.count(F.lit(1)).over(per_port).alias("months_active"),
        F.row_number().over(per_port.orderBy(F.col("arrivals").desc(), F.col("month"))).alias("__rank"),
    )
    return ranked.filter(F.col("__rank") == 1).select(
        "port_code",
        F.col("total").alias("arrivals"),
        "months_active",
        F.col("month").alias("peak_month"),
        F.col("arrivals").alias("peak_arrivals"),
        (F.col("arrivals") / F.col("total")).alias("peak_share"),
    )


def repeat_visitor_share(silver_arrivals: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per residence country: admissions, admissions of repeat visitors, and their share.

    ``clusters`` gives each cicid its visitor cluster size (admissions linked
    by a shared admission or INS number); an admission counts as a repeat
    visit when its cluster holds more than one admission.  Both inputs have
    one row per cicid, so the join does not multiply rows.
    """
    joined = silver_arrivals.select("cicid", "residency_country").join(
        clusters.select("cicid", "cluster_size"), "cicid", "left"
    )
    repeat = F.coalesce(F.col("cluster_size"), F.lit(1)) > 1
    counts = joined.groupBy("residency_country").agg(
        _rows().alias("arrivals"), F.count_if(repeat).alias("repeat_arrivals")
    )
    return counts.withColumn("repeat_share", F.col("repeat_arrivals") / F.col("arrivals"))


def visitors_present_daily(arrivals: DataFrame) -> DataFrame:
    """Visitors who arrived in, left and stayed in each state, per day on which that changed.

    A stay without a departure date has not ended.  Stays without an arrival date, or that end before they
    begin, are left out.  The running total goes over daily counts, of which a state has one a day.
    """
    stays = arrivals.filter("arrival_date is not null and (departure_date is null or departure_date >= arrival_date)")
    ends = F.array(
        F.struct(F.col("arrival_date").alias("day"), F.lit(1).alias("came"), F.lit(0).alias("went")),
        F.struct(F.col("departure_date").alias("day"), F.lit(0).alias("came"), F.lit(1).alias("went")))
    daily = (
        stays.select(F.upper("state").alias("state"), F.explode(ends).alias("e")).filter("e.day is not null")
        .groupBy("state", F.col("e.day").alias("day")).agg(F.sum("e.came").alias("arrived"), F.sum("e.went").alias("departed"))
    )
    so_far = Window.partitionBy("state").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("present", F.sum(F.col("arrived") - F.col("departed")).over(so_far))


DRIFT_COLUMNS = ("i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa", "gender", "airline", "visatype")


def delivery_drift(arrivals: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """How far the values of each monthly delivery differ from those of all deliveries before it.

    ``unseen_rows`` have a value that no earlier row has.  ``drift`` is half the sum of the differences between the shares
    that values have in the delivery and before: 0 for the same mix, 1 for no common value.
    Rows are counted per delivery, column and value first; everything else works on those counts.
    """
    delivery = ["i94yr", "i94mon"]
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns))
    counts = arrivals.select(*delivery, F.explode(values).alias("v")).groupBy(*delivery, "v.column_name", "v.value").agg(F.count("*").alias("n"))
    before = Window.orderBy(*delivery).rowsBetween(Window.unboundedPreceding, -1)
    value_before = Window.partitionBy("column_name", "value").orderBy(*delivery).rowsBetween(Window.unboundedPreceding, -1)
    sizes = arrivals.groupBy(*delivery).agg(F.count("*").alias("delivery_rows"))
    sizes = sizes.withColumn("earlier_rows", F.sum("delivery_rows").over(before)).filter("earlier_rows is not null")
    seen = F.coalesce("seen", F.lit(0))
    was = seen / F.col("earlier_rows")
    # Values that the delivery lacks add the share they had before, which is all but the share of those it has.
    drift = (F.sum(F.abs(F.col("n") / F.col("delivery_rows") - was)) + 1 - F.sum(was)) / 2
    return counts.withColumn("seen", F.sum("n").over(value_before)).join(sizes, delivery).groupBy(*delivery, "column_name").agg(
        F.max("delivery_rows").alias("delivery_rows"), F.sum(F.when(seen == 0, F.col("n")).otherwise(0)).alias("unseen_rows"), drift.alias("drift"))
