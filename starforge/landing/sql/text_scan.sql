SELECT
    path,
    file_id,
    count(*) OVER (PARTITION BY path) AS versions,
    CASE WHEN try(decode(content)) IS NULL THEN 'invalid_text' ELSE 'ok' END AS status,
    try(decode(content)) AS text
FROM (SELECT DISTINCT * FROM landed_file WHERE ends_with(path, 'txt'))
QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1
