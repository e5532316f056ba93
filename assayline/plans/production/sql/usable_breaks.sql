SELECT *, try_cast(period[1:4] AS INTEGER) * 12 + try_cast(period[6:7] AS INTEGER) - 1 AS month_no
FROM structural_breaks
WHERE country_id IS NOT NULL AND regexp_full_match(period, '\d{4}-(0[1-9]|1[0-2])') AND period >= '0001'
