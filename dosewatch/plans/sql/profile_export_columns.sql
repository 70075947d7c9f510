-- uses: export_headers, export_cells
SELECT file_name, column_name, count(line_no) AS records,
    count(line_no) - count(raw) AS null_count, count(DISTINCT raw) AS distinct_count,
    max(length(raw))::INTEGER AS max_length, distinct_count = 1 AND null_count = 0 AS is_constant
FROM export_headers LEFT JOIN export_cells USING (delivery_id, file_name, column_name)
GROUP BY file_name, column_name
