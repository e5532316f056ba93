SELECT DISTINCT record_id, unit, bpd_factor IS NOT NULL AS unit_known,
    figure * coalesce(bpd_factor, 1) AS production_bpd, figure * coalesce(bpd_factor, 1) / 1000 AS production_tbpd
FROM $typed_records LEFT JOIN unit_factors USING (unit)
WHERE NOT in_batch
