-- uses: upload_files
SELECT table_name, count(*) FILTER (loadable) AS files_loaded, count(*) FILTER (NOT loadable) AS files_broken,
    coalesce(sum(row_count) FILTER (loadable), 0)::BIGINT AS row_count,
    coalesce(list_unique(flatten(list(header) FILTER (loadable))), 0)::INT AS column_count,
    max(landed_at) AS last_landed_at
FROM upload_files
WHERE table_name IS NOT NULL
GROUP BY table_name
