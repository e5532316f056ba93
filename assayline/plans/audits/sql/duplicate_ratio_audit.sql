WITH counts(table_name, total_rows, distinct_keys) AS (
    SELECT 'bronze_production', count(*), count(DISTINCT (period, country_id)) FROM bronze_production
    UNION ALL SELECT 'production_revisions', count(*), count(DISTINCT (period, country_id)) FROM production_revisions
    UNION ALL SELECT 'bronze_exchange', count(*), count(DISTINCT (series_id, data_referencia)) FROM bronze_exchange
    UNION ALL SELECT 'rate_feed', count(*), count(DISTINCT (series_id, date_text)) FROM rate_feed
)
SELECT *, total_rows / nullif(distinct_keys, 0) AS ratio, total_rows // nullif(distinct_keys, 0) AS multiple,
    total_rows <> distinct_keys AS has_duplicates
FROM counts
