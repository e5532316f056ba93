SELECT country_id, data_referencia, series_id, trust_tier, valor_cambio, count(*) OVER same_day AS sources,
    100 * (max(valor_cambio) OVER same_day - min(valor_cambio) OVER same_day) / min(valor_cambio) OVER same_day AS spread_pct
FROM $current_rates JOIN series_catalog USING (series_id)
WHERE country_id IS NOT NULL
WINDOW same_day AS (PARTITION BY country_id, data_referencia)
QUALIFY row_number() OVER (
    same_day ORDER BY list_position(['primario_oficial', 'secundario', 'mercado'], trust_tier) NULLS LAST, series_id
) = 1
