WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY data_referencia)
        - row_number() OVER (PARTITION BY series_id, valor_cambio ORDER BY data_referencia) AS run
    FROM $current_rates
)
SELECT series_id, min(data_referencia) AS start_date, max(data_referencia) AS end_date, valor_cambio,
    count(*) AS rate_days, coalesce(gap_policy = 'gap', false) AS against_policy
FROM runs LEFT JOIN series_catalog USING (series_id)
GROUP BY series_id, valor_cambio, run, gap_policy
HAVING count(*) >= 5
