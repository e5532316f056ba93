WITH texts AS (
    SELECT download_id, trim(fields[1], ' ') AS date_text, trim(fields[2], ' ') AS value_text
    FROM $export_lines
    WHERE line_no > 1
)
SELECT
    download_id,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
        THEN try_cast(date_text AS DATE) END AS data_referencia,
    CASE WHEN regexp_full_match(value_text, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
        THEN try_cast(value_text AS DOUBLE) END AS valor_cambio,
    valor_cambio IS NULL AS is_gap
FROM texts
