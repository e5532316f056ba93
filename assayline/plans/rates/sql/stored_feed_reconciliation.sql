WITH kept AS (SELECT series_id, data_referencia, valor_cambio AS stored_value FROM $bronze_duplicate_repair),
fed AS (SELECT series_id, data_referencia, valor_cambio AS feed_value FROM $current_rates),
spans AS (SELECT series_id, min(data_referencia) AS earliest, max(data_referencia) AS latest FROM kept GROUP BY 1)
SELECT series_id, data_referencia, stored_value, feed_value,
    CASE WHEN feed_value IS NULL THEN 'only_stored' WHEN stored_value IS NULL THEN 'only_feed' ELSE 'differs' END AS finding
FROM kept FULL JOIN fed USING (series_id, data_referencia) JOIN spans USING (series_id)
WHERE data_referencia BETWEEN earliest AND latest AND stored_value IS DISTINCT FROM feed_value
