SELECT scope, country AS country_id, failed_checks, max_period, regimes_found, regimes_missing, total_rows,
    distinct_keys, total_rows // nullif(distinct_keys, 0) AS multiple, total_rows <> distinct_keys AS needs_rebuild
FROM $build_verdicts
WHERE build = 'raw'
