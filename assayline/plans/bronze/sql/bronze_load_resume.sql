WITH batched AS (
    SELECT *, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m') AS batch_month FROM $accepted_downloads
), offered AS (
    SELECT batch_month, batch_month = min(batch_month) OVER (PARTITION BY series_id, data_referencia) AS is_new
    FROM batched JOIN $landing_folder_read USING (download_id)
    WHERE NOT is_gap
    GROUP BY batch_month, series_id, data_referencia
), batches AS (
    SELECT batch_month, count(*) AS downloads FROM batched GROUP BY batch_month
)
SELECT batch_month, downloads, count(*) FILTER (is_new) AS rows_inserted, count(*) FILTER (NOT is_new) AS rows_updated,
    (sum(rows_inserted) OVER (ORDER BY batch_month))::BIGINT AS table_rows
FROM batches LEFT JOIN offered USING (batch_month)
GROUP BY batch_month, downloads
