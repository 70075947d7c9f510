-- The places that make a file unfit to load, whatever the other files of its delivery hold.
-- uses: export_field_faults, export_duplicate_ids, export_values
SELECT delivery_id, file_name, line_no FROM export_field_faults
UNION
SELECT delivery_id, file_name, line_no
FROM export_values JOIN export_duplicate_ids USING (file_name)
WHERE column_name = 'Id' AND as_text = record_id
