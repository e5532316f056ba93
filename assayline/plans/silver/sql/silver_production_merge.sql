SELECT * EXCLUDE (build, in_batch, month_no, record_id) REPLACE (
    if(bool_or(in_batch) OVER (PARTITION BY country_id), silver_timestamp, '2026-08-01T00:00:00') AS silver_timestamp
)
FROM $silver_builds
WHERE build = 'revised'
