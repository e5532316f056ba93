WITH months AS (
    SELECT DISTINCT country_id, period,
        first_value(production_bpd) OVER versions AS first_bpd,
        last_value(production_bpd) OVER versions AS last_bpd,
        last_value(epoch(ingestion_timestamp)) OVER versions - first_value(epoch(ingestion_timestamp)) OVER versions
            AS seconds_apart
    FROM $typed_records
    WHERE NOT in_batch AND country_id IS NOT NULL AND period_date IS NOT NULL
    WINDOW versions AS (
        PARTITION BY country_id, period ORDER BY ingestion_timestamp, record_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT
    country_id,
    count(*) AS months,
    count(*) FILTER (first_bpd <> last_bpd) AS revised,
    count(*) FILTER (first_bpd IS NOT NULL AND last_bpd IS NULL) AS withdrawn,
    count(*) FILTER (first_bpd IS NULL AND last_bpd IS NOT NULL) AS supplied_late,
    median((last_bpd - first_bpd) / first_bpd * 100) FILTER (first_bpd <> last_bpd AND first_bpd > 0)
        AS median_revision_pct,
    max(seconds_apart / 86400) FILTER (first_bpd IS DISTINCT FROM last_bpd) AS longest_wait_days
FROM months
GROUP BY country_id
