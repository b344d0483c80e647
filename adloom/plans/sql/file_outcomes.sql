-- The ingest report without the wording of its errors.
-- uses: upload_files
SELECT file_path, table_name, loadable AS loaded, if(loadable, row_count, NULL) AS row_count
FROM upload_files
WHERE table_name IS NOT NULL
