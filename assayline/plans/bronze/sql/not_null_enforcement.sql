WITH marked AS (
    SELECT series_id, list_filter([
        if(data_referencia IS NULL, 'data_referencia', ''),
        if(valor_cambio IS NULL, 'valor_cambio', ''),
        if(source_system IS NULL, 'source_system', ''),
        if(ingestion_timestamp IS NULL, 'ingestion_timestamp', ''),
        if(source_url IS NULL, 'source_url', ''),
        if(trust_tier IS NULL, 'trust_tier', ''),
        if(is_carried_forward IS NULL, 'is_carried_forward', '')
    ], lambda name: name <> '') AS missing
    FROM bronze_exchange
)
SELECT
    series_id,
    count(*) AS rows_offered,
    count(*) FILTER (len(missing) > 0) AS rows_violating,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(missing)))), ','), '') AS null_columns,
    rows_violating = 0 AS accepted,
    if(accepted, rows_offered, 0) AS rows_written
FROM marked
GROUP BY series_id
