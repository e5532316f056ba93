WITH attempts AS (
    SELECT series_id, count(*) OVER own AS attempts, fetched_at AS last_fetched_at, status AS last_status,
        max(fetched_at) FILTER (status = 'accepted') OVER own AS last_accepted_at, max(last_date) OVER own AS last_date
    FROM $download_validation JOIN rate_downloads USING (download_id, series_id)
    WINDOW own AS (PARTITION BY series_id)
    QUALIFY row_number() OVER (own ORDER BY fetched_at DESC, download_id DESC) = 1
)
SELECT series_id, coalesce(attempts, 0) AS downloads, last_fetched_at, last_status, last_accepted_at, last_date,
    renamed_to IS NULL AND last_status IS DISTINCT FROM 'accepted' AS fetch_again
FROM series_catalog LEFT JOIN attempts USING (series_id)
