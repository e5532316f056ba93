WITH kept AS (
    FROM bronze_exchange
    WHERE data_referencia IS NOT NULL AND valor_cambio IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, data_referencia
        ORDER BY ingestion_timestamp DESC NULLS LAST, valor_cambio DESC, source_system DESC NULLS LAST,
            source_url DESC NULLS LAST, trust_tier DESC NULLS LAST, is_carried_forward DESC NULLS LAST
    ) = 1
)
SELECT
    series_id,
    data_referencia,
    valor_cambio,
    coalesce(kept.source_system, listed.source_system) AS source_system,
    ingestion_timestamp,
    coalesce(kept.source_url, listed.source_url) AS source_url,
    coalesce(kept.trust_tier, listed.trust_tier) AS trust_tier,
    if(gap_policy = 'gap', false, is_carried_forward) AS is_carried_forward
FROM kept LEFT JOIN series_catalog AS listed USING (series_id)
