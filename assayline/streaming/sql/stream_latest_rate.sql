SELECT series_id, data_referencia, valor_cambio, lag(data_referencia) OVER days AS previous_date,
    lag(valor_cambio) OVER days AS previous_value, 100 * (valor_cambio - previous_value) / previous_value AS change_pct
FROM $current_rates
WINDOW days AS (PARTITION BY series_id ORDER BY data_referencia)
QUALIFY lead(data_referencia) OVER days IS NULL
