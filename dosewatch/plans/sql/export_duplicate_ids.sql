-- uses: export_values
SELECT file_name, as_text AS record_id, count(*) AS occurrences,
    count(DISTINCT delivery_id) AS deliveries, min(delivery_id) AS first_delivery_id,
    first(line_no ORDER BY delivery_id, line_no) AS first_line_no
FROM export_values
WHERE column_name = 'Id' AND as_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
