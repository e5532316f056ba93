SELECT DISTINCT line_id, series_id, data_referencia, valor_cambio, CASE
    WHEN series_id IS NULL THEN 'no_series'
    WHEN data_referencia IS NULL THEN 'bad_date'
    WHEN valor_cambio IS NULL THEN 'gap'
    ELSE 'ok'
END AS status
FROM $typed_lines
