WITH produced AS (
    SELECT country_id, structural_break_flag, count(*) AS months,
        sum(production_bpd_filled * day(last_day(period_date))) AS barrels,
        list_position(['PRE_SANCTIONS', 'POST_SANCTIONS', 'POST_TRANSITION', 'POST_HORMUZ'], structural_break_flag) AS nth
    FROM $panel
    WHERE production_bpd_filled BETWEEN 0 AND 20000000
    GROUP BY country_id, structural_break_flag
), shares AS (
    SELECT *, 100 * barrels / nullif(sum(barrels) OVER (PARTITION BY nth), 0) AS share_pct FROM produced
)
SELECT own.country_id, own.structural_break_flag, own.months, own.barrels, own.share_pct,
    own.share_pct - earlier.share_pct AS share_change_points
FROM shares AS own LEFT JOIN shares AS earlier ON earlier.country_id = own.country_id AND earlier.nth = own.nth - 1
