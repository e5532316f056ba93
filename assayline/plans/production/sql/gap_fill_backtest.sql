WITH estimates AS (
    SELECT country_id, production_bpd, (value_before + value_after) / 2 AS midpoint, linear, value_before AS carry_forward
    FROM $calendar_neighbours
    WHERE production_bpd > 0 AND linear IS NOT NULL
), errors AS (
    SELECT country_id, method, 100 * abs(estimate - production_bpd) / production_bpd AS miss
    FROM estimates UNPIVOT (estimate FOR method IN (midpoint, linear, carry_forward))
)
SELECT country_id, method, count(*) AS months_tested, avg(miss) AS mean_error_pct, median(miss) AS median_error_pct
FROM errors
GROUP BY ALL
