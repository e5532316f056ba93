SELECT series_id, data_referencia, valor_cambio, source_system, received_at AS ingestion_timestamp, source_url,
    trust_tier, line_id
FROM $typed_lines JOIN series_catalog USING (series_id)
WHERE data_referencia IS NOT NULL AND valor_cambio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, data_referencia ORDER BY received_at DESC, line_id DESC) = 1
