-- The records of files without a fault, numbered per kind of file.
-- uses: export_rows, file_faults
SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY delivery_id, line_no) AS serial
FROM export_rows ANTI JOIN file_faults USING (delivery_id, file_name)
