WITH panel AS (FROM $panel),
means AS (
    SELECT own.country_id, own.period, count(other.period) AS months_in_window,
        CASE WHEN months_in_window >= 6 THEN avg(other.production_bpd) END AS mean_12m
    FROM panel AS own
    LEFT JOIN (FROM panel WHERE production_bpd BETWEEN 0 AND 20000000) AS other
        ON other.country_id = own.country_id AND other.month_no BETWEEN own.month_no - 11 AND own.month_no
    GROUP BY own.country_id, own.period
)
SELECT *, max(mean_12m) OVER (PARTITION BY country_id ORDER BY period) AS peak_12m,
    100 * mean_12m / nullif(peak_12m, 0) AS pct_of_peak
FROM means
