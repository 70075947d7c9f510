-- uses: stored_columns, stored_cells, row_counts
SELECT table_name, column_name, count(DISTINCT value) AS distinct_count,
    distinct_count = 1 AND count(value) = row_count AS is_constant
FROM stored_columns
JOIN row_counts USING (table_name)
LEFT JOIN stored_cells USING (table_name, column_name)
WHERE data_type = 'VARCHAR'
GROUP BY table_name, column_name, row_count
