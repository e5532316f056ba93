WITH counts AS (
    SELECT
        download_id,
        count(*) AS lines,
        count(data_referencia) AS dated,
        count(valor_cambio) AS numbered,
        count(DISTINCT data_referencia) FILTER (NOT is_gap) AS dates,
        min(data_referencia) FILTER (NOT is_gap) AS earliest,
        max(data_referencia) FILTER (NOT is_gap) AS latest
    FROM $landing_folder_read
    GROUP BY download_id
)
SELECT
    download_id,
    series_id,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN series_catalog.series_id IS NULL THEN 'unknown_series'
        WHEN lines IS NULL THEN 'empty'
        WHEN dated < lines THEN 'bad_date'
        WHEN dates < numbered THEN 'repeated_date'
        ELSE 'accepted'
    END AS status,
    if(status = 'accepted', lines, NULL) AS raw_rows,
    if(status = 'accepted', lines - numbered, NULL) AS gap_rows,
    if(status = 'accepted', numbered, NULL) AS valid_rows,
    if(status = 'accepted', earliest, NULL) AS first_date,
    if(status = 'accepted', latest, NULL) AS last_date
FROM rate_downloads LEFT JOIN counts USING (download_id) LEFT JOIN series_catalog USING (series_id)
