WITH measures AS (
    SELECT year(period_date)::INTEGER AS year, country_id, count(*) AS total_rows,
        count(DISTINCT [period]) AS distinct_periods, count(*) - count(source) AS null_source_rows,
        min(production_bpd) AS min_bpd, max(production_bpd) AS max_bpd
    FROM $typed_records
    WHERE NOT in_batch
    GROUP BY ALL
)
SELECT *, coalesce(
    year IS NOT NULL AND country_id IS NOT NULL AND total_rows = distinct_periods AND null_source_rows = 0
    AND min_bpd >= 0 AND max_bpd <= 20000000,
    false
) AS passed
FROM measures
