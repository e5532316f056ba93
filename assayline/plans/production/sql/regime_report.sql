SELECT country_id, structural_break_flag, avg(production_bpd_filled) AS media_bpd, count(*) AS meses,
    country_id = 'VEN' AS is_anchor
FROM $panel
GROUP BY country_id, structural_break_flag
