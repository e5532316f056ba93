SELECT count(*) AS total_rows, min(period) AS min_period, max(period) AS max_period,
    count(*) FILTER (country_id = 'VEN') AS anchor_rows, total_rows > 0 AND anchor_rows > 0 AS passed
FROM bronze_production
