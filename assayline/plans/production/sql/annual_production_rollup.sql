WITH monthly AS (
    SELECT *, production_bpd_filled * day(last_day(period_date)) AS produced
    FROM $panel
    WHERE production_bpd_filled IS NOT NULL
)
SELECT ['country_year', 'country', 'year', 'total'][grouping(country_id, year) + 1] AS level, country_id, year,
    count(*) AS months, sum(produced) AS barrels, coalesce(sum(produced) FILTER (is_interpolated), 0) AS interpolated_barrels
FROM monthly
GROUP BY CUBE (country_id, year)
HAVING count(*) > 0
