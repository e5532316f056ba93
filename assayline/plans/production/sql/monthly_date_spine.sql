WITH panel AS (FROM $panel),
spine AS (
    SELECT country_id, unnest(generate_series(DATE '2009-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS period_date
    FROM (SELECT DISTINCT country_id FROM panel)
)
SELECT country_id, strftime(period_date, '%Y-%m') AS period, period_date, production_bpd,
    CASE WHEN panel.period IS NULL THEN 'absent' WHEN production_bpd IS NULL THEN 'blank' ELSE 'reported' END AS status
FROM spine LEFT JOIN panel USING (country_id, period_date)
