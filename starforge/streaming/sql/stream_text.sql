SELECT
    file_id,
    path,
    CASE
        WHEN NOT ends_with(path, 'txt') THEN 'wrong_type'
        WHEN try(decode(content)) IS NULL THEN 'invalid_text'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN try(decode(content)) END AS text
FROM (SELECT DISTINCT * FROM landed_file)
