WITH offered AS (
    FROM (SELECT DISTINCT * FROM production_revisions)
    QUALIFY period IS NULL OR country_id IS NULL
        OR row_number() OVER (PARTITION BY period, country_id ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
)
SELECT unnest(if(offered.record_id IS NULL, kept, offered))
FROM bronze_production AS kept FULL JOIN offered ON kept.period = offered.period AND kept.country_id = offered.country_id
