SELECT series_id, data_referencia, valor_cambio, ingestion_timestamp,
    count(*) OVER same_key AS copies, count(DISTINCT valor_cambio) OVER same_key > 1 AS values_differ
FROM bronze_exchange
WHERE data_referencia IS NOT NULL AND valor_cambio IS NOT NULL
WINDOW same_key AS (PARTITION BY series_id, data_referencia)
QUALIFY row_number() OVER (same_key ORDER BY ingestion_timestamp DESC NULLS LAST, valor_cambio DESC) = 1
