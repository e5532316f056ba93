WITH kept AS (
    SELECT *
    FROM $typed_records
    JOIN unnest([DATE '2024-07-01', DATE '2025-07-01', DATE '2026-07-01']) AS dates(as_of)
        ON ingestion_timestamp AT TIME ZONE 'UTC' < as_of
    WHERE NOT in_batch AND country_id IS NOT NULL AND period_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY as_of, country_id, period ORDER BY ingestion_timestamp DESC, record_id DESC
    ) = 1
)
SELECT as_of, country_id, period, production_bpd, coalesce(
    production_bpd,
    (lag(production_bpd IGNORE NULLS) OVER history + lead(production_bpd IGNORE NULLS) OVER history) / 2
) AS production_bpd_filled, ingestion_timestamp AS bronze_timestamp
FROM kept
WINDOW history AS (PARTITION BY as_of, country_id ORDER BY period)
