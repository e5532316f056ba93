SELECT country_id, period, production_bpd, coalesce(production_bpd, linear) AS production_bpd_filled,
    production_bpd IS NULL AND linear IS NOT NULL AS is_interpolated
FROM $calendar_neighbours
