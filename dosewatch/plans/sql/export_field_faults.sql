-- uses: export_values, export_headers, loaded_columns
SELECT delivery_id, file_name, line_no, column_name,
    CASE
        WHEN raw IS NULL THEN if(required, 'missing', NULL)
        WHEN length(as_text) > max_length THEN 'too_long'
        WHEN (kind = 'date' AND as_date IS NULL)
            OR (kind = 'timestamp' AND as_timestamp IS NULL)
            OR (kind = 'number' AND as_number IS NULL)
            OR (kind = 'int' AND as_int IS NULL)
            OR (kind = 'money' AND as_money IS NULL) THEN 'unreadable'
    END AS fault
FROM export_values
WHERE fault IS NOT NULL
UNION ALL
SELECT delivery_id, file_name, 1, column_name, 'no_column'
FROM (SELECT DISTINCT delivery_id, file_name FROM export_lines)
JOIN loaded_columns USING (file_name)
ANTI JOIN export_headers USING (delivery_id, file_name, column_name)
