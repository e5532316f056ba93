SELECT
    series_id,
    count(*) AS total_rows,
    count(DISTINCT [data_referencia]) AS distinct_dates,
    count(*) - count(source_system) AS null_source_system,
    count(*) - count(ingestion_timestamp) AS null_ingestion_timestamp,
    count(*) - count(trust_tier) AS null_trust_tier,
    count(*) FILTER (data_referencia IS NULL OR valor_cambio IS NULL) AS critical_null_rows,
    count(*) FILTER (is_carried_forward) AS carried_rows,
    min(data_referencia) AS first_date,
    max(data_referencia) AS last_date,
    min(valor_cambio) AS min_value,
    max(valor_cambio) AS max_value,
    coalesce(
        total_rows = distinct_dates
        AND null_source_system + null_ingestion_timestamp + null_trust_tier + critical_null_rows + carried_rows = 0
        AND first_date <= DATE '2025-01-01' AND min_value > 0 AND max_value / min_value < 100,
        false
    ) AS passed
FROM bronze_exchange
GROUP BY series_id
