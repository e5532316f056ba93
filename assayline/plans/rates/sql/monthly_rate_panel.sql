WITH monthly AS (
    SELECT series_id, month_no, left(data_referencia::VARCHAR, 7) AS period, count(*) AS rate_days,
        avg(valor_cambio) AS mean_rate, min(valor_cambio) AS min_rate, max(valor_cambio) AS max_rate,
        arg_max(valor_cambio, data_referencia) AS close_rate
    FROM $current_rates
    GROUP BY ALL
)
SELECT
    own.* EXCLUDE month_no,
    100 * (own.close_rate - last_month.close_rate) / last_month.close_rate AS mom_change_pct,
    100 * (own.close_rate - last_year.close_rate) / last_year.close_rate AS yoy_change_pct,
    CASE
        WHEN own.period < '2019-01' THEN 'PRE_SANCTIONS'
        WHEN own.period < '2026-01' THEN 'POST_SANCTIONS'
        WHEN own.period < '2026-03' THEN 'POST_TRANSITION'
        ELSE 'POST_HORMUZ'
    END AS structural_break_flag
FROM monthly AS own
LEFT JOIN monthly AS last_month ON last_month.series_id = own.series_id AND last_month.month_no = own.month_no - 1
LEFT JOIN monthly AS last_year ON last_year.series_id = own.series_id AND last_year.month_no = own.month_no - 12
