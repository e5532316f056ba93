SELECT record_id, period, country_id, production_bpd, CASE
    WHEN period IS NULL OR country_id IS NULL THEN 'null_key'
    WHEN period_date IS NULL THEN 'bad_period'
    WHEN row_number() OVER (PARTITION BY period, country_id ORDER BY ingestion_timestamp DESC, record_id DESC) > 1
        THEN 'superseded'
    WHEN source IS NULL THEN 'null_source'
    WHEN production_bpd < 0 THEN 'negative'
    WHEN production_bpd > 20000000 THEN 'too_large'
    ELSE 'clean'
END AS status
FROM (SELECT DISTINCT * FROM $typed_records WHERE NOT in_batch)
