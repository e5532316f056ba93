WITH lines AS (FROM $landing_folder_read),
pairs AS (
    SELECT download_id, series_id,
        lag(download_id) OVER (PARTITION BY series_id ORDER BY fetched_at, download_id) AS previous_download_id
    FROM $accepted_downloads
    QUALIFY previous_download_id IS NOT NULL
),
spans AS (SELECT download_id, min(data_referencia) AS earliest, max(data_referencia) AS latest FROM lines GROUP BY 1),
sides AS (
    SELECT pairs.*, data_referencia,
        max(valor_cambio) FILTER (lines.download_id = previous_download_id) AS old_value,
        max(valor_cambio) FILTER (lines.download_id = pairs.download_id) AS new_value
    FROM pairs, unnest([pairs.download_id, previous_download_id]) AS side(id)
    JOIN lines ON lines.download_id = side.id
    GROUP BY ALL
)
SELECT download_id, data_referencia, series_id, previous_download_id,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'withdrawn' ELSE 'revised' END AS change_type,
    old_value, new_value
FROM sides JOIN spans USING (download_id)
WHERE data_referencia BETWEEN earliest AND latest AND old_value IS DISTINCT FROM new_value
