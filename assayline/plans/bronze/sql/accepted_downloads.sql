SELECT download_id, series_id, source_url, fetched_at
FROM rate_downloads
WHERE download_id IN (SELECT download_id FROM $download_validation WHERE status = 'accepted')
