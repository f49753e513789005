SELECT file_id, source_file, strlen(content) AS size_bytes, sha256(content) AS file_checksum,
       nullif(min(file_id) OVER (PARTITION BY content), file_id) AS repeat_of
FROM landing_files
WHERE content IS NOT NULL
