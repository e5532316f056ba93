WITH builds AS (FROM $silver_builds)
SELECT period, country_id,
    CASE WHEN now.record_id IS NULL THEN 'deleted' WHEN now.record_id = was.record_id THEN 'kept' ELSE 'restored' END
        AS action,
    now.record_id, now.production_bpd, now.production_bpd_filled, now.mom_change_pct, now.yoy_change_pct
FROM (FROM builds WHERE build = 'current') AS was
LEFT JOIN (FROM builds WHERE build = 'retracted') AS now USING (period, country_id)
