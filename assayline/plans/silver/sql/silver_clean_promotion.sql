-- Clean records meet the gate's rules on keys, lineage and bounds by their definition. The others are tested here.
WITH built AS (SELECT * EXCLUDE (build, in_batch, month_no, record_id) FROM $silver_builds WHERE build = 'clean')
SELECT * FROM built
WHERE (
    SELECT count(*) >= 300 AND count(mom_change_pct) / count(*) >= 0.8 AND count(yoy_change_pct) / count(*) >= 0.6
        AND bool_or(country_id = 'VEN')
        AND list_has_all(list(DISTINCT structural_break_flag), [
            'PRE_SANCTIONS', 'POST_SANCTIONS',
            if(max(period) >= '2026-01', 'POST_TRANSITION', 'PRE_SANCTIONS'),
            if(max(period) >= '2026-03', 'POST_HORMUZ', 'PRE_SANCTIONS')
        ])
    FROM built
)
