"""Shared DuckDB SQL building blocks used to state what the jobs return.

Each job module keeps a SQL constant beside its job; these common table
expressions define the shared terms (valid page, record, current entity,
observation, current observation, panel) over the source tables registered as
views under their own names.
"""

RECORD_FIELDS_SQL = """
    rec->>'id' AS id, rec->>'iso2Code' AS iso2Code, rec->>'name' AS name,
    rec->>'capitalCity' AS capitalCity, rec->>'longitude' AS longitude, rec->>'latitude' AS latitude,
    rec->'region'->>'id' AS regionid, rec->'region'->>'iso2code' AS regioniso2code,
    rec->'region'->>'value' AS regionvalue,
    rec->'adminregion'->>'id' AS adminregionid, rec->'adminregion'->>'iso2code' AS adminregioniso2code,
    rec->'adminregion'->>'value' AS adminregionvalue,
    rec->'incomeLevel'->>'id' AS incomeLevelid, rec->'incomeLevel'->>'iso2code' AS incomeLeveliso2code,
    rec->'incomeLevel'->>'value' AS incomeLevelvalue,
    rec->'lendingType'->>'id' AS lendingTypeid, rec->'lendingType'->>'iso2code' AS lendingTypeiso2code,
    rec->'lendingType'->>'value' AS lendingTypevalue"""

RECORD_COLUMN_LIST_SQL = """id, iso2Code, name, capitalCity, longitude, latitude,
    regionid, regioniso2code, regionvalue, adminregionid, adminregioniso2code, adminregionvalue,
    incomeLevelid, incomeLeveliso2code, incomeLevelvalue, lendingTypeid, lendingTypeiso2code, lendingTypevalue"""

# Page status, records of valid pages and current entities.
FEED_CTES_SQL = f"""
checked_pages AS (
    SELECT *,
        CASE WHEN body IS NOT NULL AND json_valid(body) THEN
            coalesce(json_type(body) = 'ARRAY' AND json_array_length(body) = 2
                     AND json_type(body, '$[0]') = 'OBJECT'
                     AND json_type(body, '$[1]') IN ('ARRAY', 'NULL'), false)
        ELSE false END AS is_valid
    FROM entity_pages
),
record_lists AS (
    SELECT page_id, run_id, page, fetched_at,
           CAST(json_extract(body, '$[1]') AS JSON[]) AS recs
    FROM checked_pages WHERE is_valid
),
raw_records AS (
    SELECT page_id, run_id, page, fetched_at,
           unnest(recs) AS rec, unnest(generate_series(0, len(recs) - 1)) AS position
    FROM record_lists WHERE recs IS NOT NULL AND len(recs) > 0
),
records AS (
    SELECT page_id, run_id, page, fetched_at, CAST(position AS INTEGER) AS position, {RECORD_FIELDS_SQL}
    FROM raw_records
),
current_entities AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
)"""

# Observations of the sheets, current observations and the output panel.
SHEET_CTES_SQL = """
sheet_cells AS (
    UNPIVOT (SELECT * FROM indicator_sheets
             WHERE indicator_code IS NOT NULL AND indicator_code <> 'Indicator Code')
    ON COLUMNS('^y[0-9]{4}$') INTO NAME year_col VALUE raw
),
observations AS (
    SELECT country_name AS CountryName, country_code AS CountryCode,
           indicator_name AS IndicatorName, indicator_code AS IndicatorCode,
           CAST(substr(year_col, 2) AS INTEGER) AS Year,
           CAST(trim(raw) AS DECIMAL(38,4)) AS Value,
           load_date, source_file, line_no
    FROM sheet_cells
    WHERE regexp_full_match(trim(raw), '-?[0-9]+(\\.[0-9]+)?')
),
current_observations AS (
    SELECT CountryCode, IndicatorCode, Year, Value, load_date, CountryName FROM observations
    QUALIFY row_number() OVER (PARTITION BY CountryCode, IndicatorCode, Year
                               ORDER BY load_date DESC, Value DESC, CountryName ASC NULLS LAST) = 1
),
panel AS (
    SELECT * FROM current_observations WHERE IndicatorCode = 'EC.OUT.TOTL.CD'
)"""


def with_ctes(*ctes: str, query: str) -> str:
    """Join CTE blocks and a final query into one statement."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + query
