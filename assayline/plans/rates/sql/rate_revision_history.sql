WITH marked AS (
    SELECT *, valor_cambio IS DISTINCT FROM lag(valor_cambio) OVER arrival AS begins
    FROM (SELECT DISTINCT * FROM $rate_lines)
    WINDOW arrival AS (PARTITION BY series_id, data_referencia ORDER BY received_at, line_id)
), numbered AS (
    SELECT *, (count(*) FILTER (begins) OVER (
        PARTITION BY series_id, data_referencia ORDER BY received_at, line_id
    ))::INTEGER AS version
    FROM marked
), versions AS (
    SELECT series_id, data_referencia, version, valor_cambio, count(*) AS deliveries, min(received_at) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY series_id, data_referencia ORDER BY version) AS valid_to,
    valid_to IS NULL AS is_current
FROM versions
