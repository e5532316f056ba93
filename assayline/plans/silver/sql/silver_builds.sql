-- Silver rows of several sources: every stored record, the newest per key, the clean among those, the revised, the
-- clean with all or with the clean revisions, and the newest outside a retracted load.
WITH records AS (FROM $typed_records),
keyed AS (FROM records WHERE country_id IS NOT NULL AND period_date IS NOT NULL),
judged AS (
    SELECT *, source IS NOT NULL AND coalesce(production_bpd BETWEEN 0 AND 20000000, true) AS is_clean FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY in_batch, country_id, period ORDER BY ingestion_timestamp DESC, record_id DESC
    ) = 1
), sources AS (
    SELECT *, 'raw' AS build FROM records WHERE NOT in_batch
    UNION ALL
    SELECT *, 'current' FROM keyed WHERE NOT in_batch
    QUALIFY row_number() OVER (PARTITION BY country_id, period ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
    UNION ALL
    SELECT *, 'clean' FROM keyed
    WHERE NOT in_batch AND record_id IN (SELECT record_id FROM $silver_row_quarantine WHERE status = 'clean')
    QUALIFY row_number() OVER (PARTITION BY record_id) = 1
    UNION ALL
    SELECT *, 'revised' FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY country_id, period ORDER BY in_batch DESC, ingestion_timestamp DESC, record_id DESC
    ) = 1
    UNION ALL
    SELECT * EXCLUDE (is_clean) FROM judged, unnest(['clean_revised', 'all_clean']) AS builds(build)
    WHERE is_clean OR in_batch AND build = 'clean_revised'
    QUALIFY row_number() OVER (PARTITION BY build, country_id, period ORDER BY in_batch DESC) = 1
    UNION ALL
    SELECT *, 'retracted' FROM keyed
    WHERE NOT in_batch
        AND (source IS DISTINCT FROM 'ministry_return' OR strftime(ingestion_timestamp, '%Y-%m') <> '2026-03')
    QUALIFY row_number() OVER (PARTITION BY country_id, period ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY build, country_id ORDER BY period NULLS FIRST, ingestion_timestamp, record_id
    ) AS row_no
    FROM sources
), neighbours AS (
    SELECT *,
        lag(production_bpd) OVER history AS one_back,
        lag(production_bpd, 12) OVER history AS twelve_back,
        lag(production_bpd IGNORE NULLS) OVER history AS earlier,
        lead(production_bpd IGNORE NULLS) OVER history AS later
    FROM numbered
    WINDOW history AS (PARTITION BY build, country_id ORDER BY row_no)
)
SELECT
    build,
    in_batch,
    month_no,
    record_id,
    period,
    period_date,
    CASE WHEN regexp_full_match(period[1:4], ' *[+-]?\d+ *') THEN period[1:4]::INTEGER END AS year,
    CASE WHEN regexp_full_match(period[6:7], ' *[+-]?\d+ *') THEN period[6:7]::INTEGER END AS month,
    country_id,
    country_name,
    production_bpd,
    production_bpd / 1000 AS production_tbpd,
    coalesce(production_bpd, (earlier + later) / 2) AS production_bpd_filled,
    production_bpd IS NULL AND production_bpd_filled IS NOT NULL AS is_interpolated,
    production_bpd - one_back AS mom_change_bpd,
    CASE WHEN one_back > 0 THEN (production_bpd - one_back) / one_back * 100 END AS mom_change_pct,
    CASE WHEN twelve_back > 0 THEN (production_bpd - twelve_back) / twelve_back * 100 END AS yoy_change_pct,
    CASE
        WHEN period < '2019-01' THEN 'PRE_SANCTIONS'
        WHEN period < '2026-01' THEN 'POST_SANCTIONS'
        WHEN period < '2026-03' THEN 'POST_TRANSITION'
        ELSE 'POST_HORMUZ'
    END AS structural_break_flag,
    period IN ('2019-01', '2026-01', '2026-03') AS is_structural_break,
    ingestion_timestamp AS bronze_timestamp,
    '2026-09-01T00:00:00' AS silver_timestamp,
    source
FROM neighbours
