WITH first_lines AS (
    SELECT DISTINCT
        file_id,
        landed_at,
        string_split(path, '/')[-1] AS file_name,
        try(decode(unhex(regexp_extract(hex(content), '^((?:..)*?)(?:0D)?(?:0A|$)', 1)))) AS header
    FROM landed_file
    WHERE starts_with(path, 'input_csv_key/') AND ends_with(path, '.csv')
)
SELECT
    file_name,
    header,
    count(*) AS file_count,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at,
    row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, header) = 1 AS is_usual
FROM first_lines WHERE header <> ''
GROUP BY file_name, header
