"""DuckDB statements that state what the queries return.

They run over the raw tables registered as views under their own names
(arrivals, port_codes, code_labels, city_demographics, airport_codes,
land_temperatures, codebook_lines) and are written independently of the
Spark plans, so the tests can compare the two.  Integer casts truncate
explicitly (DuckDB rounds); text dates are guarded to eight digits.
"""

from __future__ import annotations


def _int(expr: str, kind: str = "INTEGER") -> str:
    return f"TRY_CAST(trunc({expr}) AS {kind})"


def _text_int(expr: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST(trim({expr}) AS DECIMAL(38,10))) AS INTEGER)"


def _sas(expr: str) -> str:
    days = _int(expr)
    return f"(CASE WHEN {days} BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + {days} END)"


def _compact(expr: str, *layouts: str) -> str:
    parsed = ", ".join(f"TRY_CAST(try_strptime({expr}, '{fmt}') AS DATE)" for fmt in layouts)
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN coalesce({parsed}) END)"


def _key(expr: str) -> str:
    return f"CAST({_int(expr, 'BIGINT')} AS VARCHAR)"


RAW_ARRIVAL_COLUMNS = (
    "i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir, i94visa, dtadfile, "
    "visapost, occup, entdepa, entdepd, entdepu, matflag, biryear, dtaddto, gender, insnum, airline, admnum, "
    "fltno, visatype"
)
# Silver column -> raw column, in silver order.
SILVER_FROM_RAW = {
    "year": "i94yr",
    "month": "i94mon",
    "citizenship_country": "i94cit",
    "residency_country": "i94res",
    "port_code": "i94port",
    "arrival_date": "arrdate",
    "arrival_mode": "i94mode",
    "state": "i94addr",
    "departure_date": "depdate",
    "age_in_years": "i94bir",
    "visa_purpose": "i94visa",
    "date_added_to_files": "dtadfile",
    "visapost": "visapost",
    "occupation": "occup",
    "arrival_flag": "entdepa",
    "departure_flag": "entdepd",
    "update_flag": "entdepu",
    "match_flag": "matflag",
    "birth_year": "biryear",
    "admitted_until": "dtaddto",
    "gender": "gender",
    "insnum": "insnum",
    "airline": "airline",
    "admnum": "admnum",
    "flight_number": "fltno",
    "visa_type": "visatype",
}


def silver_arrivals_cte(columns=None) -> str:
    """Silver arrivals: per integer cicid the latest filed row, typed and decoded.

    Rows tied on the file date are told apart by the raw columns behind the
    selected silver ``columns``, in that order, largest first (NULL
    smallest); a query that selects fewer columns may keep another of the
    tied rows, which the definition allows.
    """
    chosen = [c for c in (SILVER_FROM_RAW if columns is None else columns) if c != "cicid"]
    order = ", ".join(["filed DESC NULLS LAST"] + [f"{SILVER_FROM_RAW[c]} DESC NULLS LAST" for c in chosen])
    return f"""
lk AS (SELECT format, trim(code) AS code, min(label) AS label FROM code_labels GROUP BY 1, 2),
keyed AS (
  SELECT {_int('cicid')} AS cicid_i, {RAW_ARRIVAL_COLUMNS}, {_compact('dtadfile', '%Y%m%d')} AS filed
  FROM arrivals),
one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cicid_i ORDER BY {order}) AS rn
    FROM keyed) WHERE rn = 1),
silver AS (
  SELECT o.cicid_i AS cicid, {_int('o.i94yr')} AS year, {_int('o.i94mon')} AS month,
    coalesce(c1.label, {_key('o.i94cit')}) AS citizenship_country,
    coalesce(c2.label, {_key('o.i94res')}) AS residency_country,
    o.i94port AS port_code, {_sas('o.arrdate')} AS arrival_date,
    coalesce(m.label, {_key('o.i94mode')}) AS arrival_mode,
    coalesce(s.label, o.i94addr) AS state, {_sas('o.depdate')} AS departure_date,
    {_int('o.i94bir')} AS age_in_years, coalesce(v.label, {_key('o.i94visa')}) AS visa_purpose,
    {_compact('o.dtadfile', '%Y%m%d')} AS date_added_to_files, o.visapost, o.occup AS occupation,
    o.entdepa AS arrival_flag, o.entdepd AS departure_flag, o.entdepu AS update_flag, o.matflag AS match_flag,
    {_int('o.biryear')} AS birth_year, {_compact('o.dtaddto', '%Y%m%d', '%m%d%Y')} AS admitted_until,
    o.gender, o.insnum, o.airline, {_int('o.admnum', 'BIGINT')} AS admnum, o.fltno AS flight_number,
    o.visatype AS visa_type
  FROM one o
  LEFT JOIN lk c1 ON c1.format = 'country' AND c1.code = {_key('o.i94cit')}
  LEFT JOIN lk c2 ON c2.format = 'country' AND c2.code = {_key('o.i94res')}
  LEFT JOIN lk m ON m.format = 'mode' AND m.code = {_key('o.i94mode')}
  LEFT JOIN lk v ON v.format = 'visa' AND v.code = {_key('o.i94visa')}
  LEFT JOIN lk s ON s.format = 'state' AND s.code = o.i94addr)"""


# The port lookup made unique: per code the row with the smallest city, then state (NULL first).
PORTS_CTE = """
ports AS (
  SELECT i94_port_code, city, state FROM (
    SELECT i94_port_code, city, nullif(state, '') AS state,
      row_number() OVER (PARTITION BY i94_port_code ORDER BY city NULLS FIRST, nullif(state, '') NULLS FIRST) AS rn
    FROM port_codes) WHERE rn = 1)"""


def gold_arrivals_cte(columns=None) -> str:
    """Gold arrivals: silver (built for ``port_code`` and ``columns``) plus its port's city and state."""
    chosen = None if columns is None else list(dict.fromkeys(["port_code", *columns]))
    return (
        silver_arrivals_cte(chosen)
        + ","
        + PORTS_CTE
        + """,
gold AS (
  SELECT silver.*, p.city AS port_city, p.state AS port_state_or_country
  FROM silver LEFT JOIN ports p ON p.i94_port_code = silver.port_code)"""
    )


SILVER_ARRIVALS_CTE = silver_arrivals_cte()
GOLD_ARRIVALS_CTE = gold_arrivals_cte()

# Silver temperatures: typed readings with both values present.
SILVER_TEMPERATURES_CTE = """
temps AS (
  SELECT * FROM (
    SELECT TRY_CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS record_date,
      CAST(TRY_CAST(trim(AverageTemperature) AS DECIMAL(5,3)) AS DOUBLE) AS average_temperature,
      CAST(TRY_CAST(trim(AverageTemperatureUncertainty) AS DECIMAL(4,3)) AS DOUBLE)
        AS average_temperature_uncertainty,
      Country AS country
    FROM land_temperatures)
  WHERE average_temperature IS NOT NULL AND average_temperature_uncertainty IS NOT NULL)"""

_HOME = ["month", "residency_country", "arrival_date"]

TOP_PORT_CITIES_SQL = f"""WITH {gold_arrivals_cte([])}
SELECT port_city, count(port_city) AS city_count FROM gold GROUP BY port_city
ORDER BY city_count DESC, port_city ASC NULLS LAST LIMIT 10"""

HOME_COUNTRY_TEMPERATURE_SQL = f"""WITH {gold_arrivals_cte(_HOME)}, {SILVER_TEMPERATURES_CTE}
SELECT g.port_city, g.arrival_date, t.record_date, t.average_temperature, t.country
FROM temps t JOIN gold g ON g.month = month(t.record_date) AND upper(t.country) = upper(g.residency_country)
ORDER BY t.country ASC NULLS LAST, t.record_date DESC NULLS FIRST, t.average_temperature ASC NULLS LAST,
         g.port_city ASC NULLS LAST, g.arrival_date ASC NULLS LAST
LIMIT 100"""

EXPRESSION_JOIN_SQL = f"""WITH {gold_arrivals_cte(_HOME)}, {SILVER_TEMPERATURES_CTE}
SELECT g.cicid, g.port_city, g.arrival_date, t.record_date, t.average_temperature, t.country
FROM temps t JOIN gold g ON g.month = month(t.record_date) AND upper(t.country) = upper(g.residency_country)"""

SILVER_IMMIGRATION_SQL = f"WITH {SILVER_ARRIVALS_CTE} SELECT * FROM silver"
GOLD_IMMIGRATION_SQL = f"WITH {GOLD_ARRIVALS_CTE} SELECT * FROM gold"

MONTHLY_ARRIVALS_BY_PORT_SQL = f"""WITH {gold_arrivals_cte(["year", "month"])}
SELECT port_code, year, month, min(port_city) AS port_city, count(*) AS arrivals
FROM gold GROUP BY port_code, year, month"""

ARRIVALS_BY_VISA_AND_MODE_SQL = f"""WITH {silver_arrivals_cte(["visa_purpose", "arrival_mode"])}
SELECT visa_purpose, arrival_mode, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER () AS share
FROM silver GROUP BY visa_purpose, arrival_mode"""

STAY_LENGTH_BY_VISA_SQL = f"""WITH {silver_arrivals_cte(["visa_purpose", "arrival_date", "departure_date"])},
stays AS (SELECT visa_purpose, departure_date - arrival_date AS stay FROM silver)
SELECT visa_purpose, count(*) AS trips, avg(stay) AS mean_stay,
       quantile_cont(stay, 0.5) AS median_stay, CAST(max(stay) AS INTEGER) AS max_stay
FROM stays WHERE stay IS NOT NULL AND stay >= 0 GROUP BY visa_purpose"""

OVERSTAY_CANDIDATES_SQL = f"""WITH {silver_arrivals_cte(["port_code", "residency_country", "visa_type", "admitted_until", "departure_date"])}
SELECT cicid, port_code, residency_country, visa_type, admitted_until, departure_date,
       CAST(coalesce(departure_date, DATE '2017-06-30') - admitted_until AS INTEGER) AS days_over
FROM silver
WHERE admitted_until IS NOT NULL AND (
  (departure_date IS NOT NULL AND departure_date > admitted_until)
  OR (departure_date IS NULL AND DATE '2017-06-30' > admitted_until))"""

RESIDENCY_COUNTRY_RANKING_SQL = f"""WITH {silver_arrivals_cte(["month", "residency_country"])},
c AS (SELECT month, residency_country, count(*) AS arrivals FROM silver
      WHERE month IS NOT NULL AND residency_country IS NOT NULL GROUP BY 1, 2),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY arrivals DESC, residency_country)
             AS INTEGER) AS rank, residency_country, arrivals FROM c)
SELECT * FROM r WHERE rank <= 5"""

AGE_BAND_PROFILE_SQL = f"""WITH {silver_arrivals_cte(["age_in_years", "gender"])}
SELECT CASE WHEN age_in_years BETWEEN 0 AND 119 THEN CAST(floor(age_in_years / 10) * 10 AS INTEGER) END
         AS age_band, gender, count(*) AS arrivals
FROM silver GROUP BY 1, 2"""

AIRLINE_SHARE_BY_PORT_SQL = f"""WITH {silver_arrivals_cte(["port_code", "airline"])}
SELECT port_code, airline, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY port_code) AS share
FROM silver WHERE port_code IS NOT NULL AND airline IS NOT NULL GROUP BY 1, 2"""

DAILY_ARRIVALS_ROLLING_WEEK_SQL = f"""WITH {silver_arrivals_cte(["port_code", "arrival_date"])},
d AS (SELECT port_code, arrival_date, count(*) AS arrivals FROM silver
      WHERE port_code IS NOT NULL AND arrival_date IS NOT NULL GROUP BY 1, 2)
SELECT a.port_code, a.arrival_date, a.arrivals, CAST(sum(b.arrivals) AS BIGINT) AS week_arrivals
FROM d a JOIN d b ON a.port_code = b.port_code
 AND b.arrival_date BETWEEN a.arrival_date - 6 AND a.arrival_date
GROUP BY 1, 2, 3"""

PORT_STATE_ROLLUP_SQL = f"""WITH {gold_arrivals_cte([])}
SELECT 0 AS level, port_state_or_country, port_city, count(*) AS arrivals FROM gold GROUP BY 2, 3
UNION ALL
SELECT 1, port_state_or_country, NULL, count(*) FROM gold GROUP BY 2
UNION ALL
SELECT 2, NULL, NULL, count(*) FROM gold"""

LATE_FILED_ARRIVALS_SQL = f"""WITH {silver_arrivals_cte(["month", "arrival_date", "date_added_to_files"])}
SELECT month, count(*) AS total,
  count(*) FILTER (WHERE date_added_to_files - arrival_date > 30) AS late,
  count(*) FILTER (WHERE date_added_to_files - arrival_date > 30) / count(*) AS late_share
FROM silver WHERE month IS NOT NULL GROUP BY month"""

DAILY_ARRIVAL_ANOMALIES_SQL = f"""WITH {silver_arrivals_cte(["port_code", "arrival_date"])},
d AS (SELECT port_code, arrival_date, count(*) AS arrivals FROM silver
      WHERE port_code IS NOT NULL AND arrival_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT port_code, CAST(count(*) AS HUGEINT) AS n, CAST(sum(arrivals) AS HUGEINT) AS s,
             CAST(sum(arrivals * arrivals) AS HUGEINT) AS q, avg(arrivals) AS mean, stddev_pop(arrivals) AS sd
      FROM d GROUP BY 1)
SELECT d.port_code, d.arrival_date, d.arrivals, (d.arrivals - s.mean) / s.sd AS z
FROM d JOIN s USING (port_code)
WHERE s.n >= 30 AND s.n * s.q - s.s * s.s > 0
  AND (s.n * d.arrivals - s.s) * (s.n * d.arrivals - s.s) >= 9 * (s.n * s.q - s.s * s.s)"""

COUNTRY_MONTHLY_CLIMATOLOGY_SQL = f"""WITH {SILVER_TEMPERATURES_CTE}
SELECT country, CAST(month(record_date) AS INTEGER) AS month, count(*) AS readings,
  avg(average_temperature) AS mean_temperature, min(average_temperature) AS min_temperature,
  max(average_temperature) AS max_temperature
FROM temps WHERE record_date IS NOT NULL GROUP BY 1, 2"""

COUNTRY_DECADE_TREND_SQL = f"""WITH {SILVER_TEMPERATURES_CTE},
d AS (SELECT country, CAST(floor(year(record_date) / 10) * 10 AS INTEGER) AS decade, count(*) AS readings,
             avg(average_temperature) AS mean_temperature
      FROM temps WHERE record_date IS NOT NULL GROUP BY 1, 2)
SELECT country, decade, readings, mean_temperature,
  mean_temperature - lag(mean_temperature) OVER (PARTITION BY country ORDER BY decade) AS change
FROM d"""

TEMPERATURE_ANOMALIES_SQL = f"""WITH {SILVER_TEMPERATURES_CTE},
b AS (SELECT country, month(record_date) AS m, avg(average_temperature) AS base FROM temps
      WHERE record_date BETWEEN DATE '1951-01-01' AND DATE '1980-12-31' GROUP BY 1, 2)
SELECT t.country, t.record_date, t.average_temperature, t.average_temperature - b.base AS anomaly
FROM temps t LEFT JOIN b ON b.country = t.country AND b.m = month(t.record_date)
WHERE t.record_date IS NOT NULL"""

ARRIVALS_HOME_CLIMATE_SQL = f"""WITH {silver_arrivals_cte(["residency_country", "month"])}, {SILVER_TEMPERATURES_CTE},
c AS (SELECT upper(country) AS c, month(record_date) AS m, count(*) AS n, sum(average_temperature) AS s
      FROM temps WHERE record_date IS NOT NULL GROUP BY 1, 2)
SELECT a.cicid, a.residency_country, a.month, coalesce(c.n, 0) AS home_readings, c.s / c.n AS home_mean_temperature
FROM silver a LEFT JOIN c ON c.c = upper(a.residency_country) AND c.m = a.month"""

TEMPERATURE_TREND_FIT_SQL = f"""WITH {SILVER_TEMPERATURES_CTE},
t AS (SELECT country, average_temperature AS y, year(record_date) + (month(record_date) - 1) / 12.0 AS x
      FROM temps WHERE record_date IS NOT NULL)
SELECT country, count(*) AS readings, regr_slope(y, x) * 100 AS slope_per_century,
       regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
FROM t GROUP BY country HAVING var_pop(x) > 0"""

# Silver airports with the coordinate text split in two.
SILVER_AIRPORTS_CTE = f"""
airports AS (
  SELECT ident, type, name, {_text_int('elevation_ft')} AS elevation_ft, continent, iso_country, iso_region,
    municipality, gps_code, iata_code, local_code,
    CAST(TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DECIMAL(38,18)) AS DOUBLE) AS latitude,
    CAST(TRY_CAST(trim(CASE WHEN len(string_split(coordinates, ',')) >= 2
                            THEN split_part(coordinates, ',', 2) END) AS DECIMAL(38,18)) AS DOUBLE) AS longitude
  FROM airport_codes)"""

SILVER_AIRPORTS_SQL = f"WITH {SILVER_AIRPORTS_CTE} SELECT * FROM airports"

AIRPORTS_BY_COUNTRY_TYPE_SQL = f"""WITH {SILVER_AIRPORTS_CTE}
SELECT iso_country, type, count(*) AS airports,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located
FROM airports GROUP BY 1, 2"""

PORT_AIRPORT_MATCH_SQL = """
WITH p AS (SELECT DISTINCT i94_port_code, city, nullif(state, '') AS state FROM port_codes),
m AS (SELECT p.i94_port_code, p.city, p.state, count(*) AS airports,
             count(*) FILTER (WHERE a.type = 'large_airport') AS large_airports, min(a.ident) AS first_ident
      FROM p JOIN airport_codes a ON upper(trim(a.municipality)) = upper(trim(p.city))
        AND a.iso_region LIKE '%-' || p.state
        AND right(a.iso_region, length(p.state) + 1) = '-' || p.state
      WHERE p.state IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.i94_port_code, p.city, p.state, coalesce(m.airports, 0) AS airports,
       coalesce(m.large_airports, 0) AS large_airports, m.first_ident
FROM p LEFT JOIN m ON p.i94_port_code IS NOT DISTINCT FROM m.i94_port_code
  AND p.city IS NOT DISTINCT FROM m.city AND p.state IS NOT DISTINCT FROM m.state"""

CITY_FOREIGN_BORN_SHARE_SQL = f"""
WITH c AS (SELECT state_code, city, max({_text_int('total_population')}) AS total_population,
                  max({_text_int('foreign_born')}) AS foreign_born
           FROM city_demographics WHERE state_code IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN total_population <> 0 THEN foreign_born / total_population END AS share FROM c)
SELECT state_code, city, total_population, foreign_born, share,
  CAST(row_number() OVER (PARTITION BY state_code ORDER BY share DESC NULLS LAST, city) AS INTEGER) AS rank
FROM s"""

# Numeric arrival codes as keys; unknown when no lookup row of the format has them.
UNKNOWN_CODE_REPORT_SQL = f"""
WITH lk AS (SELECT DISTINCT format, trim(code) AS code FROM code_labels),
codes AS (
  SELECT 'i94cit' AS column_name, {_key('i94cit')} AS code, 'country' AS format FROM arrivals
  UNION ALL SELECT 'i94res', {_key('i94res')}, 'country' FROM arrivals
  UNION ALL SELECT 'i94mode', {_key('i94mode')}, 'mode' FROM arrivals
  UNION ALL SELECT 'i94visa', {_key('i94visa')}, 'visa' FROM arrivals
  UNION ALL SELECT 'i94addr', i94addr, 'state' FROM arrivals)
SELECT column_name, code, count(*) AS rows FROM codes c
WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lk WHERE lk.format = c.format AND lk.code = c.code)
GROUP BY 1, 2
UNION ALL
SELECT 'i94port', i94port, count(*) FROM arrivals a
WHERE i94port IS NOT NULL AND NOT EXISTS (SELECT 1 FROM port_codes p WHERE p.i94_port_code = a.i94port)
GROUP BY 1, 2"""

QUARANTINE_INVALID_ARRIVALS_SQL = f"""
SELECT cicid, 'null_port' AS rule, i94port AS value FROM arrivals WHERE i94port IS NULL
UNION ALL SELECT cicid, 'bad_departure', CAST(depdate AS VARCHAR) FROM arrivals WHERE depdate < arrdate
UNION ALL SELECT cicid, 'bad_age', CAST(i94bir AS VARCHAR) FROM arrivals
  WHERE i94bir IS NULL OR i94bir < 0 OR i94bir > 120
UNION ALL SELECT cicid, 'bad_file_date', dtadfile FROM arrivals WHERE {_compact('dtadfile', '%Y%m%d')} IS NULL"""

CAST_COLUMNS_SQL = f"""
SELECT city, state, TRY_CAST(trim(median_age) AS DOUBLE) AS median_age,
  {_text_int('male_population')} AS male_population, {_text_int('female_population')} AS female_population,
  {_text_int('total_population')} AS total_population, {_text_int('number_of_veterans')} AS number_of_veterans,
  {_text_int('foreign_born')} AS foreign_born,
  TRY_CAST(trim(average_household_size) AS DOUBLE) AS average_household_size, state_code, race,
  {_text_int('count')} AS count
FROM city_demographics"""

RENAME_COLUMNS_SQL = """
SELECT dt AS record_date, AverageTemperature AS AverageTemperatureUncertainty,
       AverageTemperatureUncertainty AS AverageTemperature, Country
FROM land_temperatures"""

SPLIT_TABLE_SQL = """
SELECT DISTINCT 'cities' AS part, city, state_code, state, CAST(NULL AS VARCHAR) AS race,
       CAST(NULL AS VARCHAR) AS count FROM city_demographics
UNION ALL
SELECT 'races', city, state_code, NULL, race, count FROM city_demographics"""

DROP_COLUMNS_SQL = """
SELECT cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir, i94visa,
  dtadfile, visapost, entdepa, entdepd, entdepu, matflag, biryear, dtaddto, gender, insnum, airline, admnum,
  fltno, visatype FROM arrivals"""

ADD_DEFAULT_COLUMN_SQL = """
SELECT i94_port_code, city, state, CAST(0 AS INTEGER) AS city_id, CAST(NULL AS VARCHAR) AS port_note
FROM port_codes"""

DROP_NULL_ROWS_SQL = """
SELECT * FROM land_temperatures
WHERE AverageTemperature IS NOT NULL AND AverageTemperatureUncertainty IS NOT NULL"""

BLANK_TO_NULL_SQL = "SELECT cicid, nullif(i94addr, '') AS i94addr, nullif(i94port, '') AS i94port FROM arrivals"

DECODE_LABELS_SQL = f"""
WITH lk AS (SELECT format, trim(code) AS code, min(label) AS label FROM code_labels GROUP BY 1, 2)
SELECT a.cicid, coalesce(c1.label, {_key('a.i94cit')}) AS citizenship_country,
  coalesce(c2.label, {_key('a.i94res')}) AS residency_country,
  coalesce(m.label, {_key('a.i94mode')}) AS arrival_mode, coalesce(s.label, a.i94addr) AS state,
  coalesce(v.label, {_key('a.i94visa')}) AS visa_purpose
FROM arrivals a
LEFT JOIN lk c1 ON c1.format = 'country' AND c1.code = {_key('a.i94cit')}
LEFT JOIN lk c2 ON c2.format = 'country' AND c2.code = {_key('a.i94res')}
LEFT JOIN lk m ON m.format = 'mode' AND m.code = {_key('a.i94mode')}
LEFT JOIN lk v ON v.format = 'visa' AND v.code = {_key('a.i94visa')}
LEFT JOIN lk s ON s.format = 'state' AND s.code = a.i94addr"""

# The five largest cities by total population (upper-cased names).
_POPULOUS = f"""
populous AS (
  SELECT upper(city) AS name FROM city_demographics GROUP BY 1
  ORDER BY max({_text_int('total_population')}) DESC NULLS LAST, 1 LIMIT 5)"""

FILTER_IN_IGNORE_CASE_SQL = f"""WITH {_POPULOUS}
SELECT city, state, state_code, race, count FROM city_demographics WHERE upper(city) IN (SELECT name FROM populous)"""

CONFORM_TO_SCHEMA_SQL = """
SELECT Country AS country, TRY_CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS dt,
  TRY_CAST(trim(AverageTemperature) AS DOUBLE) AS averagetemperature,
  TRY_CAST(trim(AverageTemperatureUncertainty) AS DOUBLE) AS averagetemperatureuncertainty,
  CAST(NULL AS VARCHAR) AS station
FROM land_temperatures"""

COUNT_ROWS_SQL = """
SELECT 'arrivals' AS table_name, count(*) AS row_count FROM arrivals
UNION ALL SELECT 'port_codes', count(*) FROM port_codes
UNION ALL SELECT 'code_labels', count(*) FROM code_labels
UNION ALL SELECT 'codebook_lines', count(*) FROM codebook_lines
UNION ALL SELECT 'city_demographics', count(*) FROM city_demographics
UNION ALL SELECT 'airport_codes', count(*) FROM airport_codes
UNION ALL SELECT 'land_temperatures', count(*) FROM land_temperatures"""

ENRICH_LOOKUP_SQL = f"""
WITH {PORTS_CTE}
SELECT a.cicid, a.i94port, p.city AS port_city, p.state AS port_state_or_country
FROM arrivals a LEFT JOIN ports p ON p.i94_port_code = a.i94port"""

_CITY_DIMENSION = """
dim AS (
  SELECT CAST(row_number() OVER (ORDER BY state_code, city) AS INTEGER) AS city_id, state_code, city, state_name
  FROM (SELECT state_code, city, min(state) AS state_name FROM city_demographics
        WHERE state_code IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2))"""

SURROGATE_KEY_SQL = f"WITH {_CITY_DIMENSION} SELECT city_id, state_code, city, state_name FROM dim"

RESOLVE_FOREIGN_KEY_SQL = f"""WITH {_CITY_DIMENSION}
SELECT d.city, d.race, d.count, coalesce(dim.city_id, 0) AS city_id
FROM city_demographics d LEFT JOIN dim ON dim.state_code = d.state_code AND dim.city = d.city"""

DENORMALIZE_JOIN_SQL = """
WITH d AS (SELECT * FROM city_demographics WHERE state_code IS NOT NULL AND city IS NOT NULL),
m AS (SELECT DISTINCT state_code, city, median_age, male_population, female_population, total_population,
             number_of_veterans, foreign_born, average_household_size FROM d)
SELECT r.city, r.state_code, r.state AS state_name, m.median_age, m.male_population, m.female_population,
  m.total_population, m.number_of_veterans, m.foreign_born, m.average_household_size, r.race, r.count
FROM d r JOIN m ON m.state_code = r.state_code AND m.city = r.city"""

GROUP_COUNT_SQL = "SELECT i94addr, count(i94addr) AS n FROM arrivals GROUP BY i94addr"

DISTINCT_ROWS_SQL = "SELECT DISTINCT city, state, state_code FROM city_demographics"

TOP_K_SQL = f"""
SELECT ident, name, {_text_int('elevation_ft')} AS elevation_ft FROM airport_codes
WHERE {_text_int('elevation_ft')} IS NOT NULL ORDER BY elevation_ft DESC, ident LIMIT 10"""

SORT_LIMIT_SQL = f"""WITH {SILVER_TEMPERATURES_CTE}
SELECT country, record_date, average_temperature, average_temperature_uncertainty FROM temps
ORDER BY country ASC NULLS LAST, record_date DESC NULLS FIRST, average_temperature ASC NULLS LAST,
         average_temperature_uncertainty ASC NULLS LAST
LIMIT 100"""

SAS_DATE_SQL = f"""
SELECT cicid, arrdate, depdate, {_sas('arrdate')} AS arrival_date, {_sas('depdate')} AS departure_date
FROM arrivals"""

COMPACT_DATE_SQL = f"""
SELECT cicid, dtadfile, dtaddto, {_compact('dtadfile', '%Y%m%d')} AS date_added_to_files,
  {_compact('dtaddto', '%Y%m%d', '%m%d%Y')} AS admitted_until
FROM arrivals"""

SPLIT_COORDINATES_SQL = f"WITH {SILVER_AIRPORTS_CTE} SELECT ident, latitude, longitude FROM airports"

TO_DECIMAL_SQL = """
SELECT dt, Country, TRY_CAST(trim(AverageTemperature) AS DECIMAL(5,3)) AS average_temperature,
  TRY_CAST(trim(AverageTemperatureUncertainty) AS DECIMAL(4,3)) AS average_temperature_uncertainty
FROM land_temperatures"""

CODE_TO_KEY_SQL = f"""
SELECT cicid, {_key('i94cit')} AS cit_key, {_key('i94res')} AS res_key, {_key('i94mode')} AS mode_key,
  {_key('i94visa')} AS visa_key
FROM arrivals"""

UPPER_KEY_SQL = "SELECT DISTINCT Country, upper(Country) AS country_key FROM land_temperatures WHERE Country IS NOT NULL"

MONTH_OF_SQL = """
SELECT dt, Country, CAST(month(TRY_CAST(try_strptime(dt, '%Y-%m-%d') AS DATE)) AS INTEGER) AS month
FROM land_temperatures"""

CHECK_PRIMARY_KEY_SQL = """
SELECT cicid, CASE WHEN cicid IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS occurrences
FROM arrivals GROUP BY cicid HAVING cicid IS NULL OR count(*) > 1"""

CHECK_NOT_NULL_SQL = """
SELECT column_name, null_count, null_count = 0 AS passed FROM (
  SELECT 'cicid' AS column_name, count(*) FILTER (WHERE cicid IS NULL) AS null_count FROM arrivals
  UNION ALL SELECT 'i94port', count(*) FILTER (WHERE i94port IS NULL) FROM arrivals
  UNION ALL SELECT 'arrdate', count(*) FILTER (WHERE arrdate IS NULL) FROM arrivals
  UNION ALL SELECT 'i94visa', count(*) FILTER (WHERE i94visa IS NULL) FROM arrivals
  UNION ALL SELECT 'admnum', count(*) FILTER (WHERE admnum IS NULL) FROM arrivals
  UNION ALL SELECT 'depdate', count(*) FILTER (WHERE depdate IS NULL) FROM arrivals)"""

SILVER_TEMPERATURES_SQL = f"WITH {SILVER_TEMPERATURES_CTE} SELECT * FROM temps"

# Gold demographics: each keyed input row's measures beside every race row of a same-named city.
GOLD_DEMOGRAPHICS_CTE = f"""
typed AS (
  SELECT city, state_code, state AS state_name,
    TRY_CAST(trim(median_age) AS DECIMAL(3,1)) AS median_age,
    {_text_int('male_population')} AS male_population, {_text_int('female_population')} AS female_population,
    {_text_int('total_population')} AS total_population, {_text_int('number_of_veterans')} AS number_of_veterans,
    {_text_int('foreign_born')} AS foreign_born,
    TRY_CAST(trim(average_household_size) AS DECIMAL(3,2)) AS average_household_size, race,
    {_text_int('count')} AS count
  FROM city_demographics),
names AS (SELECT state_code, city, min(state_name) AS state_name FROM typed
          WHERE state_code IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2),
gold_demo AS (
  SELECT m.median_age, m.male_population, m.female_population, m.total_population, m.number_of_veterans,
    m.foreign_born, m.average_household_size, m.city, m.state_code, n.state_name, r.race, r.count
  FROM typed m JOIN names n ON n.state_code = m.state_code AND n.city = m.city
  JOIN typed r ON r.city = m.city)"""

GOLD_DEMOGRAPHICS_SQL = f"WITH {GOLD_DEMOGRAPHICS_CTE} SELECT * FROM gold_demo"

CITY_POPULATION_PROFILE_SQL = f"""WITH {GOLD_DEMOGRAPHICS_CTE},
populous AS (SELECT upper(city) AS name FROM gold_demo GROUP BY 1
             ORDER BY max(total_population) DESC NULLS LAST, 1 LIMIT 5)
SELECT DISTINCT city, state_name, total_population, foreign_born FROM gold_demo
WHERE upper(city) IN (SELECT name FROM populous)"""

ARRIVALS_BY_ADDRESS_STATE_SQL = f"""WITH {silver_arrivals_cte(["state", "month"])}
SELECT state, month, count(*) AS arrivals, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM silver WHERE month IS NOT NULL GROUP BY state, month"""

PORT_SEASON_PROFILE_SQL = f"""WITH {silver_arrivals_cte(["port_code", "month"])},
m AS (SELECT port_code, month, count(*) AS arrivals FROM silver
      WHERE port_code IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2),
t AS (SELECT port_code, sum(arrivals) AS total, count(*) AS months_active FROM m GROUP BY 1),
p AS (SELECT port_code, arg_min(month, (-arrivals, month)) AS peak_month, max(arrivals) AS peak_arrivals
      FROM m GROUP BY 1)
SELECT t.port_code, CAST(t.total AS BIGINT) AS arrivals, t.months_active, p.peak_month, p.peak_arrivals,
       p.peak_arrivals / t.total AS peak_share
FROM t JOIN p USING (port_code)"""

ADMISSION_VERSION_HISTORY_SQL = f"""
WITH versions AS (SELECT DISTINCT * FROM arrivals),
dated AS (SELECT *, {_compact('dtadfile', '%Y%m%d')} AS valid_from FROM versions)
SELECT *, valid_to IS NULL AS is_current FROM (
  SELECT d.*, (
    SELECT min(o.valid_from) FROM dated o
    WHERE o.cicid = d.cicid AND o.valid_from > coalesce(d.valid_from, DATE '0001-01-01')) AS valid_to
  FROM dated d)"""

VISITORS_PRESENT_DAILY_SQL = f"""
WITH {silver_arrivals_cte(['state', 'arrival_date', 'departure_date'])},
stays AS (
  SELECT upper(state) AS state, arrival_date AS b, departure_date AS e FROM silver
  WHERE arrival_date IS NOT NULL AND (departure_date IS NULL OR departure_date >= arrival_date)),
days AS (SELECT state, b AS day FROM stays UNION SELECT state, e FROM stays WHERE e IS NOT NULL),
came AS (SELECT state, b AS day, count(*) AS n FROM stays GROUP BY 1, 2),
went AS (SELECT state, e AS day, count(*) AS n FROM stays WHERE e IS NOT NULL GROUP BY 1, 2),
daily AS (
  SELECT d.state, d.day, coalesce(c.n, 0) AS arrived, coalesce(w.n, 0) AS departed
  FROM days d
  LEFT JOIN came c ON c.state IS NOT DISTINCT FROM d.state AND c.day = d.day
  LEFT JOIN went w ON w.state IS NOT DISTINCT FROM d.state AND w.day = d.day)
SELECT state, day, arrived, departed, CAST(sum(arrived - departed) OVER (PARTITION BY state ORDER BY day) AS BIGINT) AS present
FROM daily"""

_NAME_KEY = (
    "trim(regexp_replace(regexp_replace(regexp_replace(trim(upper({0})), '^INVALID[:,]', ''), "
    "'\\([^)]*\\)', '', 'g'), ' +', ' ', 'g'))"
)
COUNTRY_NAME_CROSSWALK_SQL = f"""
WITH codes AS (
  SELECT DISTINCT trim(code) AS code, label, {_NAME_KEY.format('label')} AS k FROM code_labels WHERE format = 'country'),
series AS (SELECT DISTINCT Country AS name, {_NAME_KEY.format('Country')} AS k FROM land_temperatures)
SELECT code, label, name AS temperature_country, coalesce(c.k, s.k) AS match_key
FROM codes c FULL JOIN series s ON c.k = s.k AND c.k <> ''"""


def _loss(table: str, column: str, source: str, raw: str, converted: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({raw}) AS filled, "
        f"count(*) FILTER ({raw} IS NOT NULL AND {converted} IS NULL) AS lost, lost / nullif(filled, 0) AS lost_share FROM {source}"
    )


def _coordinate(item: int) -> str:
    return f"TRY_CAST(trim(split_part(coordinates, ',', {item})) AS DECIMAL(38,18))"


_ARRIVAL_CONVERSIONS = {
    "cicid": ("cicid", _int("cicid")), "year": ("i94yr", _int("i94yr")), "month": ("i94mon", _int("i94mon")),
    "arrival_date": ("arrdate", _sas("arrdate")), "departure_date": ("depdate", _sas("depdate")), "age_in_years": ("i94bir", _int("i94bir")),
    "date_added_to_files": ("dtadfile", _compact("dtadfile", "%Y%m%d")), "birth_year": ("biryear", _int("biryear")),
    "admitted_until": ("dtaddto", _compact("dtaddto", "%Y%m%d", "%m%d%Y")), "admnum": ("admnum", _int("admnum", "BIGINT")),
}
_WHOLE_MEASURES = ("male_population", "female_population", "total_population", "number_of_veterans", "foreign_born")
SILVER_VALUE_LOSS_SQL = " UNION ALL ".join([
    *(_loss("immigration", column, "arrivals", raw, converted) for column, (raw, converted) in _ARRIVAL_CONVERSIONS.items()),
    *(_loss("demographics", m, "city_demographics", m, _text_int(m)) for m in _WHOLE_MEASURES),
    _loss("demographics", "median_age", "city_demographics", "median_age", "TRY_CAST(trim(median_age) AS DECIMAL(3,1))"),
    _loss("demographics", "average_household_size", "city_demographics", "average_household_size", "TRY_CAST(trim(average_household_size) AS DECIMAL(3,2))"),
    _loss("racial_demographics", "count", "city_demographics", '"count"', _text_int('"count"')),
    _loss("airport_codes", "elevation_ft", "airport_codes", "elevation_ft", _text_int("elevation_ft")),
    _loss("airport_codes", "latitude", "airport_codes", "coordinates", _coordinate(1)),
    _loss("airport_codes", "longitude", "airport_codes", "coordinates", _coordinate(2)),
    _loss("global_temperatures", "record_date", "land_temperatures", "dt", "TRY_CAST(try_strptime(dt, '%Y-%m-%d') AS DATE)"),
    _loss("global_temperatures", "average_temperature", "land_temperatures", "AverageTemperature", "TRY_CAST(trim(AverageTemperature) AS DECIMAL(5,3))"),
    _loss("global_temperatures", "average_temperature_uncertainty", "land_temperatures", "AverageTemperatureUncertainty",
          "TRY_CAST(trim(AverageTemperatureUncertainty) AS DECIMAL(4,3))"),
])


_READINGS = (
    "SELECT {0} AS place, month(TRY_CAST(try_strptime(dt, '%Y-%m-%d') AS DATE)) AS m, TRY_CAST(trim(AverageTemperature) AS DECIMAL(5,3)) AS t "
    "FROM {1} WHERE t IS NOT NULL AND TRY_CAST(trim(AverageTemperatureUncertainty) AS DECIMAL(4,3)) IS NOT NULL"
)
HOME_CLIMATE_GAP_SQL = f"""
WITH {gold_arrivals_cte(['month', 'residency_country'])},
home AS (SELECT place, m, avg(CAST(t AS DOUBLE)) AS t FROM ({_READINGS.format('upper(Country)', 'land_temperatures')}) GROUP BY 1, 2),
there AS (SELECT place, m, avg(CAST(t AS DOUBLE)) AS t FROM ({_READINGS.format('StateCode', 'state_temperatures')}) GROUP BY 1, 2)
SELECT port_code, month, count(*) AS arrivals, count(h.t - x.t) AS compared, avg(h.t - x.t) AS mean_gap
FROM gold a LEFT JOIN home h ON h.place = upper(a.residency_country) AND h.m = a.month
LEFT JOIN there x ON x.place = a.port_state_or_country AND x.m = a.month
GROUP BY 1, 2"""

DELIVERY_DRIFT_REPORT_SQL = """
WITH long AS (
  UNPIVOT (SELECT i94yr, i94mon, coalesce(i94cit::VARCHAR, '~') AS i94cit, coalesce(i94res::VARCHAR, '~') AS i94res, coalesce(i94port, '~') AS i94port,
    coalesce(i94mode::VARCHAR, '~') AS i94mode, coalesce(i94addr, '~') AS i94addr, coalesce(i94visa::VARCHAR, '~') AS i94visa,
    coalesce(gender, '~') AS gender, coalesce(airline, '~') AS airline, coalesce(visatype, '~') AS visatype FROM arrivals)
  ON i94cit, i94res, i94port, i94mode, i94addr, i94visa, gender, airline, visatype INTO NAME column_name VALUE v),
deliveries AS (SELECT DISTINCT i94yr AS y, i94mon AS m FROM arrivals),
both_sides AS (
  SELECT d.y, d.m, l.column_name, l.v,
    count(*) FILTER (l.i94yr = d.y AND l.i94mon = d.m) AS n, count(*) FILTER ((l.i94yr, l.i94mon) < (d.y, d.m)) AS e
  FROM deliveries d JOIN long l ON (l.i94yr, l.i94mon) <= (d.y, d.m) GROUP BY ALL),
totals AS (SELECT y, m, column_name, sum(n) AS tn, sum(e) AS te FROM both_sides GROUP BY ALL)
SELECT y, m, column_name, CAST(any_value(tn) AS BIGINT), CAST(coalesce(sum(n) FILTER (e = 0), 0) AS BIGINT), sum(abs(n / tn - e / te)) / 2
FROM both_sides JOIN totals USING (y, m, column_name) WHERE te > 0 GROUP BY 1, 2, 3"""


ORACLE_SQL = {
    "arrivals_by_address_state": ARRIVALS_BY_ADDRESS_STATE_SQL,
    "port_season_profile": PORT_SEASON_PROFILE_SQL,
    "top_port_cities": TOP_PORT_CITIES_SQL,
    "home_country_temperature": HOME_COUNTRY_TEMPERATURE_SQL,
    "expression_join": EXPRESSION_JOIN_SQL,
    "city_population_profile": CITY_POPULATION_PROFILE_SQL,
    "silver_immigration": SILVER_IMMIGRATION_SQL,
    "gold_immigration": GOLD_IMMIGRATION_SQL,
    "gold_demographics": GOLD_DEMOGRAPHICS_SQL,
    "silver_airports": SILVER_AIRPORTS_SQL,
    "silver_temperatures": SILVER_TEMPERATURES_SQL,
    "monthly_arrivals_by_port": MONTHLY_ARRIVALS_BY_PORT_SQL,
    "arrivals_by_visa_and_mode": ARRIVALS_BY_VISA_AND_MODE_SQL,
    "stay_length_by_visa": STAY_LENGTH_BY_VISA_SQL,
    "overstay_candidates": OVERSTAY_CANDIDATES_SQL,
    "residency_country_ranking": RESIDENCY_COUNTRY_RANKING_SQL,
    "age_band_profile": AGE_BAND_PROFILE_SQL,
    "airline_share_by_port": AIRLINE_SHARE_BY_PORT_SQL,
    "daily_arrivals_rolling_week": DAILY_ARRIVALS_ROLLING_WEEK_SQL,
    "port_state_rollup": PORT_STATE_ROLLUP_SQL,
    "late_filed_arrivals": LATE_FILED_ARRIVALS_SQL,
    "daily_arrival_anomalies": DAILY_ARRIVAL_ANOMALIES_SQL,
    "country_monthly_climatology": COUNTRY_MONTHLY_CLIMATOLOGY_SQL,
    "country_decade_trend": COUNTRY_DECADE_TREND_SQL,
    "temperature_anomalies": TEMPERATURE_ANOMALIES_SQL,
    "arrivals_home_climate": ARRIVALS_HOME_CLIMATE_SQL,
    "temperature_trend_fit": TEMPERATURE_TREND_FIT_SQL,
    "airports_by_country_type": AIRPORTS_BY_COUNTRY_TYPE_SQL,
    "port_airport_match": PORT_AIRPORT_MATCH_SQL,
    "city_foreign_born_share": CITY_FOREIGN_BORN_SHARE_SQL,
    "unknown_code_report": UNKNOWN_CODE_REPORT_SQL,
    "quarantine_invalid_arrivals": QUARANTINE_INVALID_ARRIVALS_SQL,
    "cast_columns": CAST_COLUMNS_SQL,
    "rename_columns": RENAME_COLUMNS_SQL,
    "split_table": SPLIT_TABLE_SQL,
    "drop_columns": DROP_COLUMNS_SQL,
    "add_default_column": ADD_DEFAULT_COLUMN_SQL,
    "drop_null_rows": DROP_NULL_ROWS_SQL,
    "blank_to_null": BLANK_TO_NULL_SQL,
    "decode_labels": DECODE_LABELS_SQL,
    "filter_in_ignore_case": FILTER_IN_IGNORE_CASE_SQL,
    "conform_to_schema": CONFORM_TO_SCHEMA_SQL,
    "count_rows": COUNT_ROWS_SQL,
    "enrich_lookup": ENRICH_LOOKUP_SQL,
    "surrogate_key": SURROGATE_KEY_SQL,
    "resolve_foreign_key": RESOLVE_FOREIGN_KEY_SQL,
    "denormalize_join": DENORMALIZE_JOIN_SQL,
    "group_count": GROUP_COUNT_SQL,
    "distinct_rows": DISTINCT_ROWS_SQL,
    "top_k": TOP_K_SQL,
    "sort_limit": SORT_LIMIT_SQL,
    "sas_date": SAS_DATE_SQL,
    "compact_date": COMPACT_DATE_SQL,
    "split_coordinates": SPLIT_COORDINATES_SQL,
    "to_decimal": TO_DECIMAL_SQL,
    "code_to_key": CODE_TO_KEY_SQL,
    "upper_key": UPPER_KEY_SQL,
    "month_of": MONTH_OF_SQL,
    "check_primary_key": CHECK_PRIMARY_KEY_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "admission_version_history": ADMISSION_VERSION_HISTORY_SQL,
    "visitors_present_daily": VISITORS_PRESENT_DAILY_SQL,
    "country_name_crosswalk": COUNTRY_NAME_CROSSWALK_SQL,
    "silver_value_loss": SILVER_VALUE_LOSS_SQL,
    "delivery_drift_report": DELIVERY_DRIFT_REPORT_SQL,
}
