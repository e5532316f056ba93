-- The fit is on the excess over the least figure, which keeps its precision where figures are nearly equal.
WITH kept AS (
    SELECT *, production_bpd - min(production_bpd) OVER (PARTITION BY country_id, structural_break_flag) AS excess
    FROM $panel
    WHERE production_bpd BETWEEN 0 AND 20000000
)
SELECT country_id, structural_break_flag, count(*) AS months, avg(production_bpd) AS mean_bpd,
    regr_slope(excess, month_no) AS slope_bpd, CASE WHEN max(excess) > 0 THEN regr_r2(excess, month_no) END AS r_squared
FROM kept
GROUP BY country_id, structural_break_flag
HAVING count(*) >= 2
