SELECT
    file_id,
    starts_with(path, 'input_csv_key/') AND ends_with(path, '.csv')
        OR starts_with(path, 'input_parquet_key/') AND ends_with(path, '.parquet') AS consumed,
    CASE WHEN consumed THEN regexp_replace(path, '^input_', 'processed_') ELSE path END
        AS final_path,
    octet_length(content) AS size_bytes,
    sha256(content) AS sha256
FROM (SELECT DISTINCT * FROM landed_file)
