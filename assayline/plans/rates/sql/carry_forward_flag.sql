SELECT series_id, data_referencia, valor_cambio,
    lag(valor_cambio) OVER (PARTITION BY series_id ORDER BY data_referencia) AS previous_value,
    coalesce(gap_policy = 'repeat' AND valor_cambio = previous_value, false) AS is_carried_forward
FROM $current_rates LEFT JOIN series_catalog USING (series_id)
