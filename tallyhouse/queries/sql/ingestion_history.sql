SELECT file_checksum, count(*) AS attempts, count(*) FILTER (status = 'loaded') AS loads,
       coalesce(sum(rows_int) FILTER (status = 'loaded'), 0)::BIGINT AS rows_loaded,
       last(status ORDER BY run_at, id) AS last_status,
       last(source_file ORDER BY run_at, id) AS last_source_file,
       max(run_at) AS last_run_at,
       CASE loads WHEN 0 THEN 'never_loaded' WHEN 1 THEN 'loaded_once'
                  ELSE 'loaded_again' END AS verdict
FROM ingestion_log
WHERE file_checksum IS NOT NULL
GROUP BY file_checksum
