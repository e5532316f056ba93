SELECT
    download_id,
    series_id,
    fields AS header_fields,
    lag(fields) OVER (PARTITION BY series_id ORDER BY fetched_at, download_id) AS previous_fields,
    CASE
        WHEN previous_fields IS NULL THEN 'first'
        WHEN len(previous_fields) <> len(fields) THEN 'width'
        WHEN previous_fields <> fields THEN 'names'
        ELSE 'none'
    END AS drift
FROM $export_lines JOIN rate_downloads USING (download_id)
WHERE line_no = 1
