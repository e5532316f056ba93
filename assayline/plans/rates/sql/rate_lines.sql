SELECT *
FROM $typed_lines
WHERE series_id IS NOT NULL AND data_referencia IS NOT NULL AND valor_cambio > 0 AND isfinite(valor_cambio)
