-- uses: export_values
SELECT delivery_id, file_name, line_no, column_name, as_text AS missing_id
FROM export_values child
WHERE column_name IN ('PATIENT', 'ENCOUNTER') AND as_text IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM export_values parent
    WHERE parent.delivery_id = child.delivery_id
        AND parent.file_name = lower(child.column_name) || 's.csv'
        AND parent.column_name = 'Id'
        AND parent.as_text = child.as_text
)
