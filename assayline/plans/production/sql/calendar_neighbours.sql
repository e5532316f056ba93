-- Every month of each country's span, with the nearest figures strictly before and after it and their distances.
WITH panel AS (FROM $panel),
known AS (FROM panel WHERE production_bpd IS NOT NULL),
spine AS (SELECT country_id, unnest(generate_series(min(month_no), max(month_no))) AS month_no FROM panel GROUP BY 1)
SELECT
    spine.country_id,
    printf('%04d-%02d', spine.month_no // 12, spine.month_no % 12 + 1) AS period,
    own.period IS NULL AS is_absent,
    own.production_bpd,
    earlier.month_no AS month_before,
    earlier.production_bpd AS value_before,
    later.production_bpd AS value_after,
    value_before + (value_after - value_before) * (spine.month_no - earlier.month_no)
        / (later.month_no - earlier.month_no) AS linear
FROM spine
LEFT JOIN panel AS own ON own.country_id = spine.country_id AND own.month_no = spine.month_no
ASOF LEFT JOIN known AS earlier ON earlier.country_id = spine.country_id AND spine.month_no > earlier.month_no
ASOF LEFT JOIN known AS later ON later.country_id = spine.country_id AND spine.month_no < later.month_no
