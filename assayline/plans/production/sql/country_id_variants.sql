WITH records AS (SELECT *, upper(trim(country_id, ' ')) AS family FROM bronze_production WHERE country_id IS NOT NULL),
ids AS (SELECT family, country_id, count(*) AS records FROM records GROUP BY ALL),
names AS (
    SELECT family, first(country_name ORDER BY uses DESC, country_name) AS main_name
    FROM (SELECT family, country_name, count(*) AS uses FROM records WHERE country_name IS NOT NULL GROUP BY ALL)
    GROUP BY family
)
SELECT country_id, records,
    first_value(country_id) OVER (PARTITION BY family ORDER BY records DESC, country_id) AS main_id,
    main_name, country_id <> main_id AS is_variant
FROM ids LEFT JOIN names USING (family)
