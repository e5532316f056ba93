WITH monitored AS (
    SELECT country_id, period, production_bpd, if(country_id = 'VEN', production_bpd_filled, production_bpd) AS filled
    FROM $panel
    WHERE country_id IN ('VEN', 'BRA', 'COL', 'IRN', 'SAU')
), bases AS (
    SELECT *, lag(filled) OVER history AS one_back, lag(filled, 12) OVER history AS twelve_back
    FROM monitored
    WINDOW history AS (PARTITION BY country_id ORDER BY period)
)
SELECT country_id, period, production_bpd, filled AS production_bpd_filled,
    production_bpd IS NULL AND filled IS NOT NULL AS is_interpolated,
    CASE WHEN one_back > 0 THEN 100 * (filled - one_back) / one_back END AS mom_filled_pct,
    CASE WHEN twelve_back > 0 THEN 100 * (filled - twelve_back) / twelve_back END AS yoy_filled_pct
FROM bases
