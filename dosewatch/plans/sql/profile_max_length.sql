-- uses: stored_columns, stored_cells
SELECT table_name, column_name, max(length(value))::INTEGER AS max_length
FROM stored_columns LEFT JOIN stored_cells USING (table_name, column_name)
WHERE data_type = 'VARCHAR'
GROUP BY ALL
