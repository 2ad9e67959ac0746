"""The analytical queries restated as DuckDB SQL over the raw tables, as an independent check.

Each constant is one complete statement over views named after the raw tables
(``station_registry``, ``loss_reports``, ``found_reports``,
``county_temperatures``). The shared prefix rebuilds the stations dimension, the
repaired temperatures and both facts in SQL, with the same rules as the Spark
code but written separately: strict time texts, Paris calendar days, the default
member, the inner station join and the left temperature join.
"""

from __future__ import annotations

# Shape of a valid report time: date, 'T', time, then a +HH:MM or -HH:MM offset.
_TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}"


def _instant(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '{_TIME_PATTERN}') "
        f"THEN try_strptime({column}, '%Y-%m-%dT%H:%M:%S%z') END"
    )


FACTS = f"""
WITH stations AS (
    SELECT coalesce(fields.uic_code, 'NOT_A_STATION') AS station_id,
           coalesce(fields.alias_libelle_noncontraint, 'NOT_A_STATION') AS station_name,
           fields.departement_numero AS station_county_code,
           fields.departement_libellemin AS station_county_name,
           fields.segmentdrg_libelle AS station_category
    FROM station_registry
    UNION ALL
    SELECT 'NOT_A_STATION', 'NOT_A_STATION', 'NOT_A_STATION', 'NOT_A_STATION', 'NOT_A_STATION'
),
temps AS (
    SELECT date AS t_date, code_insee_departement AS county_code,
           tmin_c AS min_temperature,
           CASE WHEN tmax_c < tmin_c THEN tmin_c ELSE tmax_c END AS max_temperature,
           tmoy_c AS avg_temperature
    FROM county_temperatures
),
loss_typed AS (
    SELECT {_instant('date')} AS date_and_time,
           coalesce(code_uic, 'NOT_A_STATION') AS station_id,
           nature_objets AS property_nature, type_objets AS property_type
    FROM loss_reports
),
found_typed AS (
    SELECT {_instant('date')} AS date_and_time,
           {_instant('date_restitution')} AS raw_recovery,
           coalesce(code_uic, 'NOT_A_STATION') AS station_id,
           nature_objets AS property_nature, type_objets AS property_type
    FROM found_reports
),
loss_fact AS (
    SELECT l.*, t.min_temperature, t.max_temperature, t.avg_temperature,
           timezone('Europe/Paris', l.date_and_time) AS local_time
    FROM loss_typed l
    JOIN stations s USING (station_id)
    LEFT JOIN temps t
      ON t.county_code = s.station_county_code
     AND t.t_date = CAST(timezone('Europe/Paris', l.date_and_time) AS DATE)
),
found_fact AS (
    SELECT f.date_and_time, f.station_id, f.property_nature, f.property_type,
           CASE WHEN f.raw_recovery < f.date_and_time THEN f.date_and_time ELSE f.raw_recovery END AS recovery_date,
           t.min_temperature, t.max_temperature, t.avg_temperature,
           timezone('Europe/Paris', f.date_and_time) AS local_time
    FROM found_typed f
    JOIN stations s USING (station_id)
    LEFT JOIN temps t
      ON t.county_code = s.station_county_code
     AND t.t_date = CAST(timezone('Europe/Paris', f.date_and_time) AS DATE)
),
found_delays AS (
    SELECT *, (epoch(recovery_date) - epoch(date_and_time)) / 3600.0::DOUBLE AS delay_before_recovery
    FROM found_fact
)
"""

TOP_STATIONS_BY_LOSSES = FACTS + """
SELECT s.station_name, count(*) AS count
FROM loss_fact f LEFT JOIN stations s USING (station_id)
WHERE f.station_id <> 'NOT_A_STATION'
GROUP BY s.station_name
ORDER BY count DESC, s.station_name ASC
LIMIT 10
"""

TOP_YEARS_BY_LOSSES = FACTS + """
SELECT CAST(year(local_time) AS INTEGER) AS year, count(*) AS count
FROM loss_fact GROUP BY 1 ORDER BY count DESC, year ASC NULLS LAST LIMIT 10
"""

TOP_STATIONS_BY_FOUND_ITEMS = FACTS + """
SELECT s.station_name, count(*) AS found_items
FROM found_fact f LEFT JOIN stations s USING (station_id)
WHERE f.station_id <> 'NOT_A_STATION'
GROUP BY s.station_name
ORDER BY found_items DESC, s.station_name ASC
LIMIT 10
"""

TOP_PROPERTY_NATURES_BY_LOSSES = FACTS + """
SELECT property_nature, count(*) AS losses
FROM loss_fact GROUP BY 1 ORDER BY losses DESC, property_nature ASC LIMIT 10
"""

RECOVERY_RATE_BY_STATION = FACTS + """
SELECT s.station_name,
       100.0::DOUBLE * count(f.recovery_date) / count(*) AS recovery_rate_pct
FROM found_fact f LEFT JOIN stations s USING (station_id)
WHERE f.station_id <> 'NOT_A_STATION'
GROUP BY s.station_name
HAVING count(f.recovery_date) > 0
ORDER BY recovery_rate_pct DESC, s.station_name ASC
"""

RECOVERY_RATE_BY_PROPERTY_TYPE = FACTS + """
SELECT property_type, count(*) AS found_items, count(recovery_date) AS recovered,
       100.0::DOUBLE * count(recovery_date) / count(*) AS recovery_rate_pct
FROM found_fact GROUP BY 1
"""

RECOVERY_RATE_BY_YEAR = FACTS + """
SELECT CAST(year(local_time) AS INTEGER) AS year, count(*) AS found_items, count(recovery_date) AS recovered,
       100.0::DOUBLE * count(recovery_date) / count(*) AS recovery_rate_pct
FROM found_fact GROUP BY 1
"""

RECOVERY_RATE_BY_STATION_CATEGORY = FACTS + """
SELECT s.station_category, count(*) AS found_items, count(f.recovery_date) AS recovered,
       100.0::DOUBLE * count(f.recovery_date) / count(*) AS recovery_rate_pct
FROM found_fact f LEFT JOIN stations s USING (station_id)
GROUP BY 1
"""

MONTHLY_FOUND_AND_RECOVERED = FACTS + """
SELECT CAST(year(local_time) AS INTEGER) AS year, CAST(month(local_time) AS INTEGER) AS month,
       count(*) AS found_items, count(recovery_date) AS recovered
FROM found_fact GROUP BY 1, 2
"""

RECOVERY_DELAY_BY_PROPERTY_TYPE = FACTS + """
SELECT property_type, count(*) AS recovered,
       min(delay_before_recovery) AS min_delay_hours, max(delay_before_recovery) AS max_delay_hours
FROM found_delays WHERE delay_before_recovery IS NOT NULL GROUP BY 1
"""

LOSSES_BY_PROPERTY_TYPE = FACTS + """
SELECT property_type, count(*) AS losses,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share_pct
FROM loss_fact GROUP BY 1
"""

LOSSES_BY_YEAR_MONTH = FACTS + """
SELECT CAST(year(local_time) AS INTEGER) AS year, CAST(month(local_time) AS INTEGER) AS month, count(*) AS losses
FROM loss_fact GROUP BY 1, 2
"""

LOSSES_BY_WEEKDAY_AND_HOUR = FACTS + """
SELECT strftime(local_time, '%a') AS weekday, CAST(hour(local_time) AS INTEGER) AS hour, count(*) AS losses
FROM loss_fact GROUP BY 1, 2
"""

LOSSES_BY_STATION_CATEGORY = FACTS + """
SELECT s.station_category, count(*) AS losses, count(DISTINCT f.station_id) AS stations
FROM loss_fact f LEFT JOIN stations s USING (station_id) GROUP BY 1
"""

LOSSES_BY_COUNTY = FACTS + """
SELECT s.station_county_code, s.station_county_name, count(*) AS losses
FROM loss_fact f LEFT JOIN stations s USING (station_id) GROUP BY 1, 2
"""

LOSSES_WITH_TEMPERATURE_BY_YEAR = FACTS + """
SELECT CAST(year(local_time) AS INTEGER) AS year, count(*) AS losses,
       count(*) FILTER (WHERE min_temperature IS NOT NULL OR max_temperature IS NOT NULL
                        OR avg_temperature IS NOT NULL) AS with_temperature
FROM loss_fact GROUP BY 1
"""

LOSSES_BY_TEMPERATURE_BAND = FACTS + """
SELECT CAST(floor(avg_temperature) AS INTEGER) AS band, count(*) AS losses FROM loss_fact GROUP BY 1
"""

LOSSES_BY_STATION_AND_YEAR = FACTS + """
SELECT station_id, CAST(year(local_time) AS INTEGER) AS year, count(*) AS losses
FROM loss_fact WHERE station_id <> 'NOT_A_STATION' GROUP BY 1, 2
"""

MISSING_STATION_SHARE_BY_YEAR = FACTS + """
SELECT CAST(year(local_time) AS INTEGER) AS year, count(*) AS losses,
       count(*) FILTER (WHERE station_id = 'NOT_A_STATION') AS without_station,
       100.0::DOUBLE * count(*) FILTER (WHERE station_id = 'NOT_A_STATION') / count(*) AS without_station_pct
FROM loss_fact GROUP BY 1
"""

DAILY_LOSS_AND_FOUND_COUNTS = FACTS + """
, l AS (SELECT CAST(local_time AS DATE) AS day, count(*) AS losses FROM loss_fact
        WHERE local_time IS NOT NULL GROUP BY 1),
  f AS (SELECT CAST(local_time AS DATE) AS day, count(*) AS found FROM found_fact
        WHERE local_time IS NOT NULL GROUP BY 1)
SELECT coalesce(l.day, f.day) AS day, coalesce(l.losses, 0) AS losses, coalesce(f.found, 0) AS found
FROM l FULL OUTER JOIN f ON l.day = f.day
"""

LOSSES_AND_FOUND_BY_STATION = FACTS + """
, l AS (SELECT station_id, count(*) AS losses FROM loss_fact GROUP BY 1),
  f AS (SELECT station_id, count(*) AS found FROM found_fact GROUP BY 1)
SELECT coalesce(l.station_id, f.station_id) AS station_id,
       coalesce(l.losses, 0) AS losses, coalesce(f.found, 0) AS found
FROM l FULL OUTER JOIN f ON l.station_id = f.station_id
"""

ORPHAN_STATION_CODES = """
SELECT source, code_uic, count(*) AS rows FROM (
    SELECT 'loss_reports' AS source, code_uic FROM loss_reports
    UNION ALL
    SELECT 'found_reports', code_uic FROM found_reports
) r
WHERE code_uic IS NOT NULL
  AND code_uic NOT IN (SELECT fields.uic_code FROM station_registry WHERE fields.uic_code IS NOT NULL)
GROUP BY 1, 2
"""

TEMPERATURE_REPAIRS_BY_COUNTY = """
SELECT code_insee_departement AS county_code, count(*) AS days,
       count(*) FILTER (WHERE tmax_c < tmin_c) AS repaired
FROM county_temperatures GROUP BY 1
"""

TEMPERATURE_KEY_DUPLICATES = """
SELECT date, code_insee_departement AS county_code, count(*) AS rows
FROM county_temperatures GROUP BY 1, 2 HAVING count(*) > 1
"""

PROFILE_ROW_COUNTS = """
SELECT 'station_registry' AS source, count(*) AS row_count FROM station_registry
UNION ALL SELECT 'loss_reports', count(*) FROM loss_reports
UNION ALL SELECT 'found_reports', count(*) FROM found_reports
UNION ALL SELECT 'county_temperatures', count(*) FROM county_temperatures
"""

PROFILE_DUPLICATE_KEYS = """
SELECT 'station_registry' AS source, 'fields.uic_code' AS key_columns,
       count(*) - count(DISTINCT {'k': fields.uic_code}) AS surplus_rows FROM station_registry
UNION ALL
SELECT 'loss_reports', 'date,code_uic,nature_objets',
       count(*) - count(DISTINCT {'a': date, 'b': code_uic, 'c': nature_objets}) FROM loss_reports
UNION ALL
SELECT 'found_reports', 'date,code_uic,nature_objets,type_objets',
       count(*) - count(DISTINCT {'a': date, 'b': code_uic, 'c': nature_objets, 'd': type_objets}) FROM found_reports
UNION ALL
SELECT 'county_temperatures', 'date,code_insee_departement',
       count(*) - count(DISTINCT {'a': date, 'b': code_insee_departement}) FROM county_temperatures
"""

# Query name to the statement that computes the same rows.
BY_QUERY = {
    "top_stations_by_losses": TOP_STATIONS_BY_LOSSES,
    "top_years_by_losses": TOP_YEARS_BY_LOSSES,
    "top_stations_by_found_items": TOP_STATIONS_BY_FOUND_ITEMS,
    "top_property_natures_by_losses": TOP_PROPERTY_NATURES_BY_LOSSES,
    "recovery_rate_by_station": RECOVERY_RATE_BY_STATION,
    "recovery_rate_by_property_type": RECOVERY_RATE_BY_PROPERTY_TYPE,
    "recovery_rate_by_year": RECOVERY_RATE_BY_YEAR,
    "recovery_rate_by_station_category": RECOVERY_RATE_BY_STATION_CATEGORY,
    "monthly_found_and_recovered": MONTHLY_FOUND_AND_RECOVERED,
    "recovery_delay_by_property_type": RECOVERY_DELAY_BY_PROPERTY_TYPE,
    "losses_by_property_type": LOSSES_BY_PROPERTY_TYPE,
    "losses_by_year_month": LOSSES_BY_YEAR_MONTH,
    "losses_by_weekday_and_hour": LOSSES_BY_WEEKDAY_AND_HOUR,
    "losses_by_station_category": LOSSES_BY_STATION_CATEGORY,
    "losses_by_county": LOSSES_BY_COUNTY,
    "losses_with_temperature_by_year": LOSSES_WITH_TEMPERATURE_BY_YEAR,
    "losses_by_temperature_band": LOSSES_BY_TEMPERATURE_BAND,
    "losses_by_station_and_year": LOSSES_BY_STATION_AND_YEAR,
    "missing_station_share_by_year": MISSING_STATION_SHARE_BY_YEAR,
    "daily_loss_and_found_counts": DAILY_LOSS_AND_FOUND_COUNTS,
    "losses_and_found_by_station": LOSSES_AND_FOUND_BY_STATION,
    "orphan_station_codes": ORPHAN_STATION_CODES,
    "temperature_repairs_by_county": TEMPERATURE_REPAIRS_BY_COUNTY,
    "temperature_key_duplicates": TEMPERATURE_KEY_DUPLICATES,
    "profile_row_counts": PROFILE_ROW_COUNTS,
    "profile_duplicate_keys": PROFILE_DUPLICATE_KEYS,
}


# Columns of each raw source as stored, for the profile statements.
_LOSS_COLUMNS = ["date", "gare", "code_uic", "nature_objets", "type_objets", "type_enregistrement"]
_FOUND_COLUMNS = ["date", "date_restitution", "gare", "code_uic", "nature_objets", "type_objets", "type_enregistrement"]
_TEMPERATURE_COLUMNS = ["date", "code_insee_departement", "departement", "tmin_c", "tmax_c", "tmoy_c"]
_REGISTRY_TOP = ["recordid", "datasetid", "record_timestamp"]
_REGISTRY_FIELDS = [
    "adresse_cp", "alias_libelle_noncontraint", "code", "commune_code", "commune_libellemin",
    "departement_libellemin", "departement_numero", "gare", "gare_nbpltf",
    "latitude_entreeprincipale_wgs84", "longitude_entreeprincipale_wgs84", "segmentdrg_libelle",
    "tvs", "tvss", "uic_code", "wgs_84",
]
_FLOAT_COLUMNS = {"tmin_c", "tmax_c", "tmoy_c"}


def _null_count(source: str, name: str, expr: str) -> str:
    missing = f"{expr} IS NULL" + (f" OR isnan({expr})" if name in _FLOAT_COLUMNS else "")
    return f"SELECT '{source}' AS source, '{name}' AS column_name, count(*) FILTER (WHERE {missing}) AS null_count FROM {source}"


PROFILE_NULL_COUNTS = "\nUNION ALL\n".join(
    [_null_count("station_registry", c, c) for c in _REGISTRY_TOP]
    + [_null_count("station_registry", f"fields.{m}", f"fields.{m}") for m in _REGISTRY_FIELDS]
    + [_null_count("station_registry", "geometry", "geometry")]
    + [_null_count("loss_reports", c, c) for c in _LOSS_COLUMNS]
    + [_null_count("found_reports", c, c) for c in _FOUND_COLUMNS]
    + [_null_count("county_temperatures", c, c) for c in _TEMPERATURE_COLUMNS]
)

PROFILE_DUPLICATE_ROWS = """
SELECT 'station_registry' AS source, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM station_registry)) AS surplus_rows
FROM station_registry
UNION ALL
SELECT 'loss_reports', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loss_reports)) FROM loss_reports
UNION ALL
SELECT 'found_reports', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM found_reports)) FROM found_reports
UNION ALL
SELECT 'county_temperatures', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM county_temperatures))
FROM county_temperatures
"""

PROFILE_DATE_RANGE = f"""
SELECT 'loss_reports' AS source, 'date' AS column_name,
       min(CASE WHEN {_instant('date')} IS NOT NULL THEN CAST(substr(date, 1, 10) AS DATE) END),
       max(CASE WHEN {_instant('date')} IS NOT NULL THEN CAST(substr(date, 1, 10) AS DATE) END)
FROM loss_reports
UNION ALL
SELECT 'found_reports', 'date',
       min(CASE WHEN {_instant('date')} IS NOT NULL THEN CAST(substr(date, 1, 10) AS DATE) END),
       max(CASE WHEN {_instant('date')} IS NOT NULL THEN CAST(substr(date, 1, 10) AS DATE) END)
FROM found_reports
UNION ALL
SELECT 'found_reports', 'date_restitution',
       min(CASE WHEN {_instant('date_restitution')} IS NOT NULL THEN CAST(substr(date_restitution, 1, 10) AS DATE) END),
       max(CASE WHEN {_instant('date_restitution')} IS NOT NULL THEN CAST(substr(date_restitution, 1, 10) AS DATE) END)
FROM found_reports
UNION ALL
SELECT 'county_temperatures', 'date', min(date), max(date) FROM county_temperatures
"""


def _validation(source: str, column: str, required: bool, timestamp: bool) -> str:
    invalid = f"count(*) FILTER (WHERE {column} IS NOT NULL AND {_instant(column)} IS NULL)" if timestamp else "0"
    return (
        f"SELECT '{source}' AS source, '{column}' AS column_name, {str(required).lower()} AS required, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS null_count, {invalid} AS invalid_count FROM {source}"
    )


SOURCE_VALIDATION_REPORT = "\nUNION ALL\n".join(
    [_validation("loss_reports", c, c in ("date", "nature_objets", "type_objets", "type_enregistrement"), c == "date")
     for c in _LOSS_COLUMNS]
    + [_validation("found_reports", c, c in ("date", "nature_objets", "type_objets", "type_enregistrement"),
                   c in ("date", "date_restitution")) for c in _FOUND_COLUMNS]
    + [_validation("county_temperatures", c, False, False) for c in _TEMPERATURE_COLUMNS]
)

STATION_NAME_COLLISIONS = """
WITH s AS (
    SELECT coalesce(fields.uic_code, 'NOT_A_STATION') AS station_id,
           coalesce(fields.alias_libelle_noncontraint, 'NOT_A_STATION') AS station_name
    FROM station_registry
)
SELECT station_name, count(DISTINCT station_id) AS station_count, list_sort(list(DISTINCT station_id)) AS station_ids
FROM s WHERE station_id <> 'NOT_A_STATION'
GROUP BY station_name HAVING count(DISTINCT station_id) >= 2
"""

BY_QUERY.update(
    {
        "profile_null_counts": PROFILE_NULL_COUNTS,
        "profile_duplicate_rows": PROFILE_DUPLICATE_ROWS,
        "profile_date_range": PROFILE_DATE_RANGE,
        "source_validation_report": SOURCE_VALIDATION_REPORT,
        "station_name_collisions": STATION_NAME_COLLISIONS,
    }
)


TEMPERATURE_RANGE_REPAIR = """
SELECT date, code_insee_departement AS county_code, departement AS county_name,
       tmin_c AS min_temperature,
       CASE WHEN tmax_c < tmin_c THEN tmin_c ELSE tmax_c END AS max_temperature,
       tmoy_c AS avg_temperature
FROM county_temperatures
"""


def _float_text(member: str) -> str:
    v = f"TRY_CAST(fields.{member} AS FLOAT)"
    return f"CASE WHEN isnan({v}) OR isinf({v}) THEN NULL ELSE {v} END"


STATION_REGISTRY_FLATTEN = f"""
SELECT coalesce(fields.uic_code, 'NOT_A_STATION') AS station_id,
       coalesce(fields.alias_libelle_noncontraint, 'NOT_A_STATION') AS station_name,
       {_float_text('latitude_entreeprincipale_wgs84')} AS station_latitude,
       {_float_text('longitude_entreeprincipale_wgs84')} AS station_longitude,
       fields.commune_code AS station_city_code,
       fields.commune_libellemin AS station_city_name,
       fields.departement_numero AS station_county_code,
       fields.departement_libellemin AS station_county_name,
       fields.adresse_cp AS station_postal_code,
       TRY_CAST(fields.gare_nbpltf AS INTEGER) AS station_number_of_platforms,
       fields.segmentdrg_libelle AS station_category
FROM station_registry
"""

STATIONS_DIMENSION = STATION_REGISTRY_FLATTEN + """
UNION ALL
SELECT 'NOT_A_STATION', 'NOT_A_STATION', CAST(-999 AS FLOAT), CAST(-999 AS FLOAT), 'NOT_A_STATION', 'NOT_A_STATION',
       'NOT_A_STATION', 'NOT_A_STATION', 'NOT_A_STATION', -999, 'NOT_A_STATION'
"""

BY_QUERY.update(
    {
        "temperature_range_repair": TEMPERATURE_RANGE_REPAIR,
        "station_registry_flatten": STATION_REGISTRY_FLATTEN,
        "stations_dimension": STATIONS_DIMENSION,
    }
)
