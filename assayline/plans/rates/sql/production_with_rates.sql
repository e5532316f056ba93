WITH official AS (
    SELECT country_id, series_id, data_referencia AS rate_date, valor_cambio
    FROM $best_rate_by_trust_tier
    WHERE trust_tier = 'primario_oficial'
)
SELECT panel.country_id, period, production_bpd, series_id, rate_date, valor_cambio,
    (last_day(period_date) - rate_date)::INTEGER AS rate_age_days
FROM $panel AS panel
ASOF LEFT JOIN official ON official.country_id = panel.country_id AND last_day(period_date) >= rate_date
