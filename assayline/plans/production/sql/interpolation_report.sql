SELECT country_id, count(*) AS months, count(*) FILTER (is_interpolated) AS interpolated,
    count(*) - count(production_bpd_filled) AS unfilled, 100 * interpolated / count(*) AS interpolated_pct,
    country_id = 'VEN' AS is_anchor
FROM $panel
GROUP BY country_id
