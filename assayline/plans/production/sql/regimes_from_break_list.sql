SELECT
    panel.country_id,
    panel.period,
    production_bpd,
    count(DISTINCT note.period)::INTEGER AS regime_number,
    max(note.period) AS regime_start,
    last(note.event ORDER BY note.period, break_id) AS event,
    coalesce(max(note.period) = panel.period, false) AS is_structural_break
FROM $panel AS panel
LEFT JOIN $usable_breaks AS note ON note.country_id = panel.country_id AND note.period <= panel.period
GROUP BY panel.country_id, panel.period, production_bpd
