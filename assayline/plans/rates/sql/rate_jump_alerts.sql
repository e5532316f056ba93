WITH neighbours AS (
    SELECT *, lag(valor_cambio) OVER days AS previous_value, lag(valor_cambio, 2) OVER days AS two_back,
        lead(valor_cambio) OVER days AS next_value
    FROM $current_rates
    WINDOW days AS (PARTITION BY series_id ORDER BY data_referencia)
)
SELECT series_id, data_referencia, valor_cambio, previous_value, valor_cambio / previous_value AS ratio, CASE
    WHEN two_back IS NOT NULL AND greatest(two_back, valor_cambio) < 2 * least(two_back, valor_cambio) THEN 'recovery'
    WHEN next_value IS NULL THEN 'unconfirmed'
    WHEN greatest(next_value, previous_value) < 2 * least(next_value, previous_value) THEN 'spike'
    ELSE 'shift'
END AS kind
FROM neighbours
WHERE greatest(previous_value, valor_cambio) >= 2 * least(previous_value, valor_cambio)
