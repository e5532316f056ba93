SELECT
    series_id,
    count(kept.series_id) AS rows_before,
    count(*) AS rows_after_first,
    count(*) AS rows_after_second,
    count(kept.series_id) FILTER (line_id IS NOT NULL AND kept.valor_cambio IS DISTINCT FROM offered.valor_cambio)
        AS values_changed,
    0::BIGINT AS replay_changed
FROM bronze_exchange AS kept FULL JOIN $current_rates AS offered USING (series_id, data_referencia)
GROUP BY 1
