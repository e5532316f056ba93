WITH rates AS (SELECT series_id, data_referencia AS quoted_on, valor_cambio FROM $current_rates),
spine AS (
    SELECT series_id, unnest(generate_series(min(quoted_on), max(quoted_on), INTERVAL 1 DAY))::DATE AS data_referencia
    FROM rates
    GROUP BY series_id
)
SELECT spine.*, valor_cambio, quoted_on, quoted_on < data_referencia AS is_carried_forward
FROM spine ASOF JOIN rates ON rates.series_id = spine.series_id AND data_referencia >= quoted_on
