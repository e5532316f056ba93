SELECT
    *,
    CASE WHEN regexp_full_match(date_text, ' *\d{4}-\d\d-\d\d *') AND trim(date_text) >= '0001'
        THEN try_cast(trim(date_text) AS DATE) END AS data_referencia,
    CASE WHEN regexp_full_match(value_text, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *')
        THEN try_cast(trim(value_text) AS DOUBLE) END AS valor_cambio
FROM rate_feed
