WITH panel AS (FROM $panel)
SELECT
    own.country_id,
    own.period,
    own.production_bpd,
    own.production_bpd - last_month.production_bpd AS mom_change_bpd,
    CASE WHEN last_month.production_bpd > 0
        THEN 100 * (own.production_bpd - last_month.production_bpd) / last_month.production_bpd END AS mom_change_pct,
    CASE WHEN last_year.production_bpd > 0
        THEN 100 * (own.production_bpd - last_year.production_bpd) / last_year.production_bpd END AS yoy_change_pct,
    coalesce(own.month_no - lag(own.month_no, 12) OVER (PARTITION BY own.country_id ORDER BY own.period) <> 12, false)
        AS yoy_base_shifted
FROM panel AS own
LEFT JOIN panel AS last_month ON last_month.country_id = own.country_id AND last_month.month_no = own.month_no - 1
LEFT JOIN panel AS last_year ON last_year.country_id = own.country_id AND last_year.month_no = own.month_no - 12
