SELECT *, year(data_referencia) * 12 + month(data_referencia) - 1 AS month_no
FROM $rate_lines
QUALIFY row_number() OVER (PARTITION BY series_id, data_referencia ORDER BY received_at DESC, line_id DESC) = 1
