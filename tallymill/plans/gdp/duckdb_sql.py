"""DuckDB SQL equivalents of the GDP queries, except those that parse web pages."""

from tallymill.plans.runlog.duckdb_sql import FRESHNESS

_FINITE_GDP = "CASE WHEN isfinite(gdp_usd_billion) THEN gdp_usd_billion END"

STAGED_ROWS = """
WITH extracts AS MATERIALIZED (
    SELECT file_id, body FROM gdp_source_files
    WHERE file_kind = 'staged_json' AND json_valid(body)
),
cells AS (
    SELECT file_id, c.key AS column_key, r.key AS row_key, r.value ->> '$' AS cell
    FROM extracts, json_each(body) c, json_each(c.value) r
    WHERE regexp_full_match(r.key, '0|[1-9][0-9]{0,8}')
),
countries AS (
    SELECT file_id, row_key, cell AS country, unnest(['IMF', 'WB', 'UN']) AS source_name
    FROM cells WHERE column_key = $$('Country', '')$$
)
SELECT c.file_id, c.row_key::INT AS row_idx, source_name, country, f.cell AS forecast,
       y.cell AS year_text
FROM countries c
LEFT JOIN cells f ON f.file_id = c.file_id AND f.row_key = c.row_key
                 AND f.column_key = format($$('{}', 'Forecast')$$, source_name)
LEFT JOIN cells y ON y.file_id = c.file_id AND y.row_key = c.row_key
                 AND y.column_key = format($$('{}', 'Year')$$, source_name)"""

NESTED_STAGED_ROWS = f"""
SELECT file_id, row_idx, country,
       first(estimate) FILTER (source_name = 'IMF') AS IMF,
       first(estimate) FILTER (source_name = 'WB') AS WB,
       first(estimate) FILTER (source_name = 'UN') AS UN
FROM (SELECT *, struct_pack(forecast, year_text) AS estimate FROM ({STAGED_ROWS}))
GROUP BY 1, 2, 3"""

CLEAN_STAGED_ROWS = rf"""
WITH texts AS (
    SELECT file_id, row_idx, regexp_replace(country, '\[.*?\]', '', 'g') AS name,
           trim(regexp_replace(forecast, '\[.*?\]', '', 'g'), ' ') AS figure,
           replace(figure, ',', '') AS digits,
           CASE WHEN name IS NULL THEN 'no_country'
                WHEN figure IS NULL THEN 'no_value'
                WHEN figure <> '—' AND NOT regexp_full_match(digits, '[+-]?[0-9]{{1,15}}')
                THEN 'bad_number' END AS reject_reason
    FROM ({STAGED_ROWS}) WHERE source_name = 'IMF' AND row_idx > 0
)
SELECT file_id, row_idx, name AS country,
       CASE WHEN reject_reason IS NULL
            THEN round_even(try_cast(digits AS DOUBLE) / 1000 * 100, 0) / 100 END
           AS gdp_usd_billion,
       reject_reason
FROM texts"""

CURRENT_WITH_LATEST_EXTRACTS = f"""
WITH newest AS (
    SELECT dataset_id, file_id FROM gdp_source_files
    WHERE file_kind = 'staged_json' AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY saved_at DESC, file_id DESC) = 1
),
loaded AS (
    SELECT dataset_id, row_idx, country, gdp_usd_billion, file_id
    FROM ({CLEAN_STAGED_ROWS}) JOIN newest USING (file_id) WHERE reject_reason IS NULL
)
FROM loaded
UNION ALL
SELECT *, NULL FROM gdp_current ANTI JOIN loaded USING (dataset_id)"""

_COUNTRY_SERIES_CTES = """
newest AS MATERIALIZED (
    SELECT dataset_id, file_kind, CASE WHEN json_valid(body) THEN body END AS body
    FROM gdp_source_files
    WHERE file_kind IN ('api_values', 'api_countries') AND http_status = 200 AND body IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, file_kind ORDER BY saved_at DESC, file_id DESC) = 1
),
series AS (
    SELECT *
    FROM (SELECT dataset_id, e.key AS code, e.value AS by_year
          FROM newest, json_each(body, '$.values.NGDPD') e WHERE file_kind = 'api_values')
    JOIN (SELECT dataset_id, e.key AS code, e.value ->> 'label' AS country
          FROM newest, json_each(body, '$.countries') e WHERE file_kind = 'api_countries')
    USING (dataset_id, code)
    WHERE country IS NOT NULL
)"""

API_VALUES = f"""
WITH {_COUNTRY_SERIES_CTES}
SELECT dataset_id, code, try_cast(e.key AS INT) AS gdp_year, country,
       CASE WHEN json_type(e.value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN e.value::DOUBLE END
           AS gdp_usd_billion
FROM series, json_each(by_year) e WHERE regexp_full_match(e.key, '[0-9]{{4}}')"""

API_YEAR_REPORT = f"""
WITH {_COUNTRY_SERIES_CTES}
SELECT dataset_id, code, series.country, coalesce(v.gdp_usd_billion, -1) AS gdp_usd_billion,
       coalesce(v.gdp_usd_billion >= 100, false) AS over_100
FROM series
LEFT JOIN (SELECT * FROM ({API_VALUES}) WHERE gdp_year = 2025) v USING (dataset_id, code)"""

LARGE_ECONOMIES = f"""
SELECT dataset_id,
       row_number() OVER (
           PARTITION BY dataset_id ORDER BY gdp_usd_billion DESC, country, row_idx)::INT AS rank_no,
       country, gdp_usd_billion, gdp_usd_billion > 100 AS strictly_over
FROM gdp_current WHERE {_FINITE_GDP} >= 100"""

REGION_TOP_ECONOMIES = f"""
SELECT dataset_id, region_name,
       row_number() OVER (PARTITION BY dataset_id, region_name
                          ORDER BY {_FINITE_GDP} DESC NULLS LAST, country)::INT AS rank_no,
       country, {_FINITE_GDP} AS gdp_usd_billion
FROM region_members JOIN gdp_current USING (dataset_id, country)
QUALIFY rank_no <= 5"""

# Convert values to integer millionths so that rounding uses integer arithmetic.
REGION_AVERAGES = f"""
WITH sums AS (
    SELECT dataset_id, region_name, count(*) AS n_used, count(gdp_usd_billion) AS n_known,
           (sum(gdp_usd_billion::DECIMAL(24, 6)) * 1000000)::HUGEINT AS total
    FROM ({REGION_TOP_ECONOMIES}) GROUP BY 1, 2
)
SELECT dataset_id, region_name, n_used,
       sign(total) * ((abs(total) + 5000 * n_known) // (10000 * n_known)) / 100 AS avg_gdp,
       coalesce(sign(total) * ((abs(total) + 5000 * n_used) // (10000 * n_used)) / 100, 0)
           AS avg_gdp_null_as_zero
FROM sums"""

REGION_MEMBER_LISTS = """
SELECT dataset_id, region_name, count(*) AS n_members,
       list(struct_pack(country, whole_billions) ORDER BY country, whole_billions NULLS FIRST)
           AS members
FROM region_members
JOIN (SELECT *, try_cast(trunc(gdp_usd_billion) AS BIGINT) AS whole_billions FROM gdp_current)
USING (dataset_id, country)
GROUP BY 1, 2"""

UNMATCHED_NAMES = """
SELECT dataset_id, country, 'region_members' AS missing_from, count(*) AS n_rows
FROM gdp_current ANTI JOIN region_members USING (dataset_id, country) GROUP BY 1, 2
UNION ALL
SELECT dataset_id, country, 'gdp_current', count(*)
FROM region_members ANTI JOIN gdp_current USING (dataset_id, country) GROUP BY 1, 2"""

_DEDUPLICATED_CURRENT_ROWS = """
SELECT * FROM gdp_current
QUALIFY row_idx = max(row_idx) OVER (PARTITION BY dataset_id, country)"""

ARCHIVED_HISTORY = f"""
WITH archived AS (
    SELECT dataset_id, country, release_period AS period_key, gdp_usd_billion
    FROM ({_DEDUPLICATED_CURRENT_ROWS}) JOIN ({FRESHNESS}) USING (dataset_id)
    WHERE loaded_at < TIMESTAMP '2024-08-01'
)
SELECT *, 'kept' AS outcome
FROM gdp_past ANTI JOIN archived USING (dataset_id, country, period_key)
UNION ALL
SELECT *, 'updated' FROM archived SEMI JOIN gdp_past USING (dataset_id, country, period_key)
UNION ALL
SELECT *, 'inserted' FROM archived ANTI JOIN gdp_past USING (dataset_id, country, period_key)"""

BACKFILLED_YEAR = f"""
WITH known AS (SELECT * FROM gdp_past WHERE period_key = '2020'),
fetched AS (
    SELECT * FROM ({API_VALUES}) WHERE gdp_year = 2020
    QUALIFY code = max(code) OVER (PARTITION BY dataset_id, country)
)
SELECT dataset_id, country, gdp_usd_billion, 'stored' AS origin FROM known
UNION ALL
SELECT dataset_id, country, round_even(gdp_usd_billion * 100, 0) / 100, 'backfilled'
FROM (SELECT dataset_id, country FROM gdp_past UNION SELECT dataset_id, country FROM gdp_current)
LEFT JOIN fetched USING (dataset_id, country)
WHERE dataset_id NOT IN (SELECT dataset_id FROM known)"""

PERIOD_WITH_MISSING_COUNTRIES = """
WITH known AS (SELECT * FROM gdp_past WHERE period_key = '2024-1')
SELECT dataset_id, country, gdp_usd_billion, false AS is_new FROM known
UNION ALL
SELECT DISTINCT dataset_id, country, NULL::DOUBLE, true
FROM gdp_current ANTI JOIN known USING (dataset_id, country)"""

WIDE_HISTORY = """
SELECT * FROM gdp_past
PIVOT (first(gdp_usd_billion) FOR period_key IN (
    '2020' AS gdp_2020, '2021' AS gdp_2021, '2022-1' AS gdp_2022_1, '2022-2' AS gdp_2022_2,
    '2023-1' AS gdp_2023_1, '2023-2' AS gdp_2023_2, '2024-1' AS gdp_2024_1,
    '2024-2' AS gdp_2024_2))"""

PERIOD_CATALOG = f"""
SELECT dataset_id, period_key, regexp_full_match(period_key, '[0-9]{{4}}(-[12])?') AS is_valid,
       CASE WHEN is_valid THEN try_cast(period_key[:4] AS INT) END AS period_year,
       CASE WHEN is_valid THEN try_cast(period_key[6:] AS INT) END AS period_half,
       count(*) AS countries, count({_FINITE_GDP}) AS with_value
FROM gdp_past GROUP BY dataset_id, period_key"""

RELEASE_CHANGES = f"""
WITH latest AS (
    SELECT dataset_id, max(period_key) AS period_key FROM gdp_past
    WHERE regexp_full_match(period_key, '[0-9]{{4}}-[12]')
      AND dataset_id IN (SELECT dataset_id FROM gdp_current)
    GROUP BY 1
),
sides AS (
    SELECT dataset_id, country, period_key, {_FINITE_GDP} AS gdp, true AS is_old
    FROM gdp_past JOIN latest USING (dataset_id, period_key)
    UNION ALL
    SELECT dataset_id, country, period_key, {_FINITE_GDP}, false
    FROM ({_DEDUPLICATED_CURRENT_ROWS}) JOIN latest USING (dataset_id)
)
SELECT dataset_id, country, period_key, max(gdp) FILTER (is_old) AS old_gdp,
       max(gdp) FILTER (NOT is_old) AS new_gdp,
       CASE WHEN bool_and(is_old) THEN 'removed' WHEN count(*) = 1 THEN 'added'
            WHEN old_gdp IS NOT DISTINCT FROM new_gdp THEN 'same' ELSE 'changed' END AS outcome
FROM sides GROUP BY 1, 2, 3"""
