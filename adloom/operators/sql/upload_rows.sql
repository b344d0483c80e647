-- One row per record of the loadable uploads, with its texts and numbers by column name.
-- uses: upload_cells
SELECT file_path, table_name, record_no,
    map_from_entries(list((column_name, value))) AS texts,
    map_from_entries(list((column_name, number))) AS numbers
FROM upload_cells
GROUP BY ALL
