-- uses: stored_columns, stored_cells, row_counts
SELECT table_name, column_name, row_count, row_count - count(value) AS null_count,
    100 * null_count / nullif(row_count, 0) AS null_percent
FROM stored_columns
JOIN row_counts USING (table_name)
LEFT JOIN stored_cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
