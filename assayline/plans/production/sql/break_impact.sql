SELECT
    break_id,
    note.country_id,
    note.period,
    count(production_bpd) FILTER (panel.month_no < note.month_no) AS months_before,
    count(production_bpd) FILTER (panel.month_no >= note.month_no) AS months_after,
    avg(production_bpd) FILTER (panel.month_no < note.month_no) AS mean_before,
    avg(production_bpd) FILTER (panel.month_no >= note.month_no) AS mean_after,
    CASE WHEN mean_before > 0 THEN 100 * (mean_after - mean_before) / mean_before END AS change_pct
FROM $usable_breaks AS note
LEFT JOIN $panel AS panel
    ON panel.country_id = note.country_id AND panel.month_no BETWEEN note.month_no - 12 AND note.month_no + 11
GROUP BY break_id, note.country_id, note.period
