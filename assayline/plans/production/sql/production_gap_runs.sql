SELECT country_id, min(period) AS start_period, max(period) AS end_period, count(*)::INTEGER AS months,
    (count(*) FILTER (is_absent))::INTEGER AS absent_months, value_before, value_after,
    value_before IS NOT NULL AND value_after IS NOT NULL AS fillable
FROM $calendar_neighbours
WHERE production_bpd IS NULL
GROUP BY country_id, month_before, value_before, value_after
