-- The first position of each name in a file's header.
-- uses: export_fields
SELECT delivery_id, file_name, field AS column_name, min(position) AS position
FROM export_fields
WHERE line_no = 1
GROUP BY ALL
