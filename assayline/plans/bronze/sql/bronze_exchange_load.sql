SELECT series_id, data_referencia, valor_cambio, source_system, fetched_at AS ingestion_timestamp,
    download.source_url, trust_tier, false AS is_carried_forward
FROM $accepted_downloads AS download
JOIN $landing_folder_read USING (download_id)
JOIN series_catalog USING (series_id)
WHERE NOT is_gap
QUALIFY row_number() OVER (PARTITION BY series_id, data_referencia ORDER BY fetched_at DESC, download_id DESC) = 1
