WITH builds AS (
    SELECT *, [production_bpd, production_bpd_filled, mom_change_pct, yoy_change_pct] AS compared FROM $silver_builds
)
SELECT
    period,
    country_id,
    if(earlier.build IS NULL, 'insert', 'update') AS change_type,
    later.in_batch,
    earlier.production_bpd_filled AS old_filled,
    later.production_bpd_filled AS new_filled,
    earlier.yoy_change_pct AS old_yoy_pct,
    later.yoy_change_pct AS new_yoy_pct
FROM (FROM builds WHERE build = 'revised') AS later
LEFT JOIN (FROM builds WHERE build = 'current') AS earlier USING (period, country_id)
WHERE earlier.build IS NULL OR list_bool_or(list_transform(
    list_zip(earlier.compared, later.compared),
    lambda pair: (pair[1] IS NULL) <> (pair[2] IS NULL) OR abs(pair[1] - pair[2]) > 0.000001
))
