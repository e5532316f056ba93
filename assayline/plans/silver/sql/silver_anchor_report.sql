SELECT coalesce(structural_break_flag, 'all') AS structural_break_flag, avg(production_bpd_filled) AS media_bpd,
    count(period) AS meses, count(*) FILTER (is_interpolated) AS interpolated,
    100 * interpolated / count(*) AS interpolated_pct
FROM $silver_production_load AS silver
WHERE country_id = 'VEN'
GROUP BY ROLLUP (silver.structural_break_flag)
HAVING count(*) > 0
