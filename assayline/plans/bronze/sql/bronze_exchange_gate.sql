WITH measures AS (
    SELECT
        series_id,
        0::DOUBLE AS idempotent,
        (3 * count(*) - count(source_system) - count(ingestion_timestamp) - count(trust_tier))::DOUBLE AS metadata,
        (count(*) - count(DISTINCT [data_referencia]))::DOUBLE AS unique_key,
        (min(data_referencia) - DATE '2025-01-01')::DOUBLE AS coverage,
        (count(*) FILTER (data_referencia IS NULL OR valor_cambio IS NULL))::DOUBLE AS critical_nulls,
        CASE WHEN min(valor_cambio) > 0 THEN max(valor_cambio) / min(valor_cambio) END AS plausible_range,
        (count(*) FILTER (is_carried_forward))::DOUBLE AS not_carried_forward
    FROM $bronze_exchange_merge
    GROUP BY series_id
), results AS (
    SELECT series_id, check_name, observed, coalesce(
        CASE check_name WHEN 'coverage' THEN observed <= 0 WHEN 'plausible_range' THEN observed < 100 ELSE observed = 0 END,
        false
    ) AS passed
    FROM measures UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(* EXCLUDE series_id)))
)
SELECT *, bool_and(passed) OVER (PARTITION BY series_id) AS gate_passed FROM results
