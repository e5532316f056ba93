-- What the gate finds in each build of Silver, and in each of its countries.
WITH measures AS (
    SELECT build, if(grouping(country_id) = 1, 'table', 'country') AS scope, country_id AS country,
        max(period) AS max_period,
        list_sort(list(DISTINCT structural_break_flag)) AS regimes_found,
        count(*) AS total_rows,
        count(DISTINCT [period, country_id]) AS distinct_keys,
        count(*) FILTER (country_id = 'VEN') > 0 AS has_anchor,
        sum(production_bpd_filled) AS total_bpd,
        [
            if(count(period) < count(*), 'nulls_period', NULL),
            if(count(country_id) < count(*), 'nulls_country_id', NULL),
            if(count(source) < count(*), 'nulls_source', NULL),
            if(min(production_bpd) >= 0, NULL, 'min_production'),
            if(max(production_bpd) <= 20000000, NULL, 'max_production'),
            if(count(mom_change_pct) / count(*) >= 0.8, NULL, 'mom_coverage'),
            if(count(yoy_change_pct) / count(*) >= 0.6, NULL, 'yoy_coverage')
        ] AS failed
    FROM $silver_builds
    GROUP BY build, ROLLUP (country_id)
), regimes AS (
    SELECT *, list_sort(list_filter(
        ['PRE_SANCTIONS', 'POST_SANCTIONS', if(max_period >= '2026-01', 'POST_TRANSITION', NULL),
            if(max_period >= '2026-03', 'POST_HORMUZ', NULL)],
        lambda label: NOT list_contains(regimes_found, label)
    )) AS regimes_missing
    FROM measures
)
SELECT * EXCLUDE (failed), list_sort(list_distinct(failed || [
    if(scope = 'table' AND total_rows < 300, 'volume', NULL),
    if(len(regimes_missing) > 0, 'regimes', NULL),
    if(total_rows > distinct_keys, 'duplicates', NULL)
])) AS failed_checks
FROM regimes
UNION ALL BY NAME
SELECT build, 'table' AS scope, []::VARCHAR[] AS regimes_found, ['POST_SANCTIONS', 'PRE_SANCTIONS'] AS regimes_missing,
    0 AS total_rows, 0 AS distinct_keys, false AS has_anchor,
    ['max_production', 'min_production', 'mom_coverage', 'regimes', 'volume', 'yoy_coverage'] AS failed_checks
FROM unnest(['raw', 'clean', 'clean_revised', 'all_clean']) AS empty(build) ANTI JOIN measures USING (build)
