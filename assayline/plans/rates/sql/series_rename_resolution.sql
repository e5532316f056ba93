WITH RECURSIVE settled AS (
    SELECT series_id, if(renamed_to IS NULL, series_id, NULL) AS current_id, if(renamed_to IS NULL, 0, NULL) AS hops
    FROM series_catalog
    WHERE renamed_to IS NULL OR renamed_to NOT IN (SELECT series_id FROM series_catalog)
    UNION ALL
    SELECT former.series_id, current_id, hops + 1
    FROM series_catalog AS former JOIN settled ON former.renamed_to = settled.series_id
)
SELECT series_id, CASE
    WHEN settled.series_id IS NULL THEN 'loop'
    WHEN hops IS NULL THEN 'dangling'
    WHEN hops = 0 THEN 'current'
    ELSE 'renamed'
END AS status, current_id, hops
FROM series_catalog LEFT JOIN settled USING (series_id)
