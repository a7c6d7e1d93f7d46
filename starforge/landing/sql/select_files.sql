SELECT DISTINCT
    file_id,
    path,
    regexp_extract(path, '([^/]*)[.]csv$', 1) AS table_name,
    octet_length(content) AS size_bytes
FROM landed_file
WHERE starts_with(path, 'processed_csv_key/')
    AND regexp_matches(path, '/(dim|fact)_[A-Za-z0-9_]+[.]csv$')
