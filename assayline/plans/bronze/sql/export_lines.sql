-- The lines of each body that are not blank, numbered from 1 (the header), with their fields unquoted.
WITH bodies AS (
    SELECT download_id, list_filter(
        string_split(replace(regexp_replace(body, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)), chr(10)),
        lambda line: trim(line, ' ') <> ''
    ) AS lines
    FROM rate_downloads
    WHERE http_status < 400
), numbered AS (
    SELECT download_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM bodies
)
SELECT download_id, line_no, list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: if(regexp_full_match(field, '"(?:[^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
) AS fields
FROM numbered
