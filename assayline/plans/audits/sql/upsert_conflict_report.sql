WITH actions AS (
    SELECT period, country_id, source_rows, count(record_id) AS target_rows,
        CASE WHEN target_rows = 0 THEN 'insert' WHEN source_rows = 1 THEN 'update' ELSE 'conflict' END AS action
    FROM (SELECT period, country_id, count(*) AS source_rows FROM production_revisions GROUP BY ALL)
    LEFT JOIN bronze_production USING (period, country_id)
    GROUP BY period, country_id, source_rows
)
SELECT *, bool_and(action <> 'conflict') OVER () AS merge_allowed FROM actions
