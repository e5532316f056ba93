WITH relabelled AS (
    SELECT * REPLACE (coalesce(current_id, series_id) AS current_id)
    FROM $current_rates LEFT JOIN $series_rename_resolution USING (series_id)
)
SELECT current_id, data_referencia, valor_cambio, series_id AS published_as, count(*) OVER same_day AS ids_quoting
FROM relabelled
WINDOW same_day AS (PARTITION BY current_id, data_referencia)
QUALIFY row_number() OVER (same_day ORDER BY received_at DESC, line_id DESC) = 1
