WITH measures AS (
    SELECT
        count(*) AS volume,
        count(*) - count(period) AS nulls_period,
        count(*) - count(country_id) AS nulls_country_id,
        count(*) - count(structural_break_flag) AS nulls_structural_break_flag,
        count(*) - count(silver_timestamp) AS nulls_silver_timestamp,
        count(*) - count(source) AS nulls_source,
        min(production_bpd) AS min_production,
        max(production_bpd) AS max_production,
        (count(*) FILTER (structural_break_flag = 'PRE_SANCTIONS') = 0)::INTEGER
            + (count(*) FILTER (structural_break_flag = 'POST_SANCTIONS') = 0)::INTEGER
            + if(max(period) >= '2026-01' AND NOT bool_or(structural_break_flag = 'POST_TRANSITION'), 1, 0)
            + if(max(period) >= '2026-03' AND NOT bool_or(structural_break_flag = 'POST_HORMUZ'), 1, 0) AS regimes,
        count(*) - count(DISTINCT [period, country_id]) AS duplicates,
        count(mom_change_pct) / nullif(count(*), 0) AS mom_coverage,
        count(yoy_change_pct) / nullif(count(*), 0) AS yoy_coverage
    FROM $silver_production_load
), results AS (
    SELECT check_name, observed, coalesce(CASE check_name
        WHEN 'volume' THEN observed >= 300
        WHEN 'min_production' THEN observed >= 0
        WHEN 'max_production' THEN observed <= 20000000
        WHEN 'mom_coverage' THEN observed >= 0.8
        WHEN 'yoy_coverage' THEN observed >= 0.6
        ELSE observed = 0
    END, false) AS passed
    FROM (SELECT COLUMNS(*)::DOUBLE FROM measures) UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))
)
SELECT *, bool_and(passed) OVER () AS gate_passed FROM results
