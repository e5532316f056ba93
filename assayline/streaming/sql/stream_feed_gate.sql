SELECT
    received_day,
    source_system,
    count(*) AS total_lines,
    count(*) - count(valor_cambio) AS gap_lines,
    count(*) - count(data_referencia) AS bad_date_lines,
    count(*) FILTER (valor_cambio <= 0 OR isinf(valor_cambio)) AS implausible_lines,
    count(*) FILTER (received_day - data_referencia > 7) AS late_lines,
    source_system IS NOT NULL AND bad_date_lines = 0 AND implausible_lines = 0 AS passed
FROM (SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS received_day FROM $typed_lines)
LEFT JOIN series_catalog USING (series_id)
GROUP BY received_day, source_system
